"""Toxicity of documents by a chain of linear classifiers.

Kinds of unwanted text go together, so the categories are predicted one after
another and each model also sees the probabilities of the categories before
it.  While it is fitted, those come from models that have not seen the row
(out-of-fold predictions), as they will when it is applied.

A document is described by which telling word forms occur in it: whole words,
beginnings and endings, so inflected and compounded forms of an insult count
in any language.  The forms that tell the categories apart best are chosen on
a bounded sample of labelled documents, and all documents are then scored in
one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.hashing import blocks, find_words, mix, substring_hashes
from tillstar.llm.linear import fit_logistic, sigmoid
from tillstar.llm.samples import SAMPLE_ROWS, labelled_sample
from tillstar.llm.tables import read_table

# Word forms chosen per category.
FORMS = 400
FOLDS = 4
# Probability from which a text counts as one of the category.
REJECTED_FROM = 0.5
# Forms must occur in this many sampled documents, or they say nothing.
MIN_DOCUMENTS = 4
_BEGINNINGS, _ENDING = (4, 5, 6, 7, 8), 3


def word_forms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, form) pairs of a block, one kind of form after another; a form is a 64-bit hash."""
    words = find_words(data, offsets)
    text, size = words.text, words.end - words.start
    yield text, mix(words.hash + np.uint64(1))
    for kind, length in enumerate((*_BEGINNINGS, -_ENDING), 2):
        long = size >= abs(length)
        start, end = words.start[long], words.end[long]
        part = (start, start + length) if length > 0 else (end + length, end)
        yield text[long], mix(substring_hashes(words.prefix, *part) + np.uint64(kind))


def _lower_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    return blocks(pc.utf8_lower(texts))


@dataclass
class Chain:
    """Categories in order, the known word forms (sorted) and a weight vector per category."""

    categories: list[str]
    forms: np.ndarray
    weights: list[np.ndarray]

    def present(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which known forms each text of a block holds."""
        found = np.zeros((len(offsets) - 1, len(self.forms)), np.float32)
        if not len(self.forms):
            return found
        # Most words hold no known form: a small table by the top bits rules them out.
        maybe = np.zeros(1 << 20, bool)
        maybe[self.forms >> np.uint64(44)] = True
        for text, form in word_forms(data, offsets):
            near = np.flatnonzero(maybe[form >> np.uint64(44)])
            text, form = text[near], form[near]
            place = np.minimum(np.searchsorted(self.forms, form), len(self.forms) - 1)
            known = self.forms[place] == form
            found[text[known], place[known]] = 1
        return found

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        inputs = found
        for weights in self.weights:
            inputs = np.column_stack([inputs, sigmoid(inputs @ weights[:-1] + weights[-1])])
        return inputs[:, found.shape[1]:]


def fit_chain(found: np.ndarray, marks: np.ndarray) -> list[np.ndarray]:
    """A weight vector per column of `marks`, each fitted with out-of-fold probabilities of those before."""
    fold, weights, inputs = np.arange(len(found)) % FOLDS, [], found
    constant = np.ones((len(found), 1), found.dtype)
    for mark in marks.T:
        design = np.hstack([inputs, constant])
        weights.append(fit_logistic(design, mark))
        unseen = np.empty(len(found), found.dtype)
        for k in range(FOLDS):
            own = fit_logistic(design[fold != k], mark[fold != k])
            unseen[fold == k] = sigmoid(design[fold == k] @ own)
        inputs = np.column_stack([inputs, unseen])
    return weights


def train_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, Column],
                sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Choose telling word forms and fit the chain on at most `sample_rows` labelled documents.

    `categories` maps each name, in chain order, to a condition on a row of
    `labels`.  Rows for which one is null are left out.  Without any labelled
    document every probability is next to 0.
    """
    names = list(categories)
    marks = labels.select("doc_id", *(c.cast("int").alias(f"mark{i}") for i, c in enumerate(categories.values()))).dropna()
    sample = labelled_sample(docs, marks, sample_rows).drop("doc_id").repartition(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    columns = [f"mark{i}" for i in range(len(names))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.column_stack([batch[c].to_numpy() for c in columns])
            for first, _, data, offsets in _lower_blocks(batch["text"]):
                for text, form in word_forms(data, offsets):
                    # One row per document and form, then sums per form.
                    order = np.lexsort((text, form))
                    text, form = text[order], form[order]
                    new = np.ones(len(form), bool)
                    new[1:] = (form[1:] != form[:-1]) | (text[1:] != text[:-1])
                    text, form = text[new], form[new]
                    heads = np.flatnonzero(np.append(True, form[1:] != form[:-1])) if len(form) else np.zeros(0, int)
                    if len(heads):
                        sums = np.add.reduceat(np.column_stack([np.ones(len(text), int), own[first + text]]), heads)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(form[heads].view(np.int64)), *map(pa.array, sums.T.astype(np.int64))],
                            names=["form", "documents", *columns])

    total = sample.agg(F.count("*").alias("documents"), *(F.sum(c).alias(c) for c in columns)).first()
    n = total["documents"]
    if not n:
        return Chain(names, np.zeros(0, np.uint64), [np.append(np.zeros(i), -50.0) for i in range(len(names))])
    counts = (
        sample.mapInArrow(count, "form long, documents long, " + ", ".join(f"{c} long" for c in columns))
        .groupBy("form").agg(*(F.sum(c).alias(c) for c in ["documents", *columns]))
        .where(F.col("documents") >= MIN_DOCUMENTS))
    forms: set[int] = set()
    for c in columns:
        # How far the form's share of marked documents lies from the overall share, in standard errors.
        share = total[c] / n
        distance = F.abs(F.col(c) - F.col("documents") * share) / F.sqrt(
            F.col("documents") * (share * (1 - share) + 1e-9) * (1 - F.col("documents") / (n + 1)))
        forms |= {r.form for r in counts.orderBy(distance.desc(), "form").limit(FORMS).select("form").collect()}
    chain = Chain(names, np.sort(np.array(sorted(forms), np.int64).view(np.uint64)), [])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in _lower_blocks(batch["text"]):
                held = [np.flatnonzero(row) for row in chain.present(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][first:end] for c in columns), pa.array(held, pa.list_(pa.int64()))], names=[*columns, "held"])

    rows = sample.mapInArrow(describe, ", ".join(f"{c} int" for c in columns) + ", held array<long>").toArrow()
    found = np.zeros((len(rows), len(chain.forms)), np.float32)
    for i, held in enumerate(rows["held"].to_pylist()):
        found[i, held] = 1
    chain.weights = fit_chain(found, np.column_stack([rows[c].to_numpy() for c in columns]))
    return chain


def category_probabilities(docs: DataFrame, chain: Chain) -> DataFrame:
    """`doc_id` and one probability column per category of the chain.

    A null text is scored as an empty one, repeated rows are scored row by
    row, an empty table gives an empty result, and columns other than `doc_id`
    and `text` are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in _lower_blocks(batch["text"]):
                found = chain.probabilities(chain.present(data, offsets)).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:end], *(pa.array(p) for p in found.T)], names=["doc_id", *chain.categories])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, " + ", ".join(f"`{c}` double" for c in chain.categories))


def without_category(docs: DataFrame, chain: Chain, category: str, limit: float = REJECTED_FROM) -> DataFrame:
    """The rows of `docs`, all columns, whose text reaches less than `limit` in one category."""
    column = chain.categories.index(category)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = [chain.probabilities(chain.present(data, offsets))[:, column] < limit
                   for _, _, data, offsets in _lower_blocks(batch["text"])]
            if low:
                yield batch.filter(pa.array(np.concatenate(low)))

    return docs.mapInArrow(keep, docs.schema)


def document_chain(spark: SparkSession, docs: DataFrame, source_dir: str) -> Chain:
    """The chain fitted on the corpus's labels: junk first, then toxic text."""
    labels = read_table(spark, source_dir, "labels")
    return train_chain(docs, labels, {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1})


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probabilities of every document's categories and whether it is rejected as toxic."""
    docs = read_table(spark, source_dir, "documents")
    return category_probabilities(docs, document_chain(spark, docs, source_dir)).withColumn(
        "is_toxic", F.col("toxic") >= REJECTED_FROM)
