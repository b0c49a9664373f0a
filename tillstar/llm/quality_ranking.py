"""Quality scores learned from preferences between pairs of documents.

A Bradley-Terry model gives every document a strength; the chance that one
document is preferred to another is the logistic function of the difference.
Strength is linear in measures of the text, so the model is fitted by
logistic loss on differences of measures over pairs of a good and a bad
document.  The strength below which the labelled share of bad documents lies
becomes the border, which a score of 0.5 marks.

Only the text is measured: how repetitive it is and what characters it is
made of.  Every text is measured once.  The model is then fitted on the
measures of all labelled documents: Newton's method needs only sums over the
pairs, which tasks add up, so no step collects the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.hashing import blocks, prefix_sums
from tillstar.llm.linear import sigmoid
from tillstar.llm.quality_rules import measure
from tillstar.llm.tables import read_table, written

# Documents of the rarer kind that each labelled document is compared with, on average.
PARTNERS = 20
PENALTY = 1e-4
NEWTON_STEPS = 25
# Steps of strength by which the border is told.
BORDER_STEP = 1e-3
_CHARACTERS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>{}=", ".,;:", "!?", "|"]
_MEMBERS = np.zeros((len(_CHARACTERS), 256), bool)
for _row, _chars in zip(_MEMBERS, _CHARACTERS, strict=True):
    _row[list(_chars.encode())] = True


def text_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of measures per text of a block."""
    found, size = measure(data, offsets), np.diff(offsets)
    words = np.maximum(found["n_words"], 1)
    shares = [np.diff(prefix_sums(member[data].astype(np.int64))[offsets]) / np.maximum(size, 1) for member in _MEMBERS]
    # A text of a few words says little about itself, so its shares weigh less.
    trust = found["n_words"] / (found["n_words"] + 10)
    return np.column_stack([
        np.log1p(found["n_words"]) / 10, found["ngram_share"], found["line_share"], found["n_repeat_words"] / words,
        *(trust * np.sqrt(share) for share in shares)])


MEASURES = [f"m{i}" for i in range(4 + len(_CHARACTERS))]
_MEASURE_TYPES = ", ".join(f"{m} double" for m in MEASURES)


def text_measure_rows(docs: DataFrame) -> DataFrame:
    """`doc_id` and the measures of every row's text."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:end], *map(pa.array, text_measures(data, offsets).T)], names=["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, {_MEASURE_TYPES}")


def strength(weights: np.ndarray) -> Column:
    """The strength of a row of measures."""
    return reduce(add, (F.col(m) * float(w) for m, w in zip(MEASURES, weights, strict=True)))


def _preference_sums(pairs: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """(loss, slope, curvature) of the mean logistic loss over all pairs, with the ridge penalty."""
    size = len(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 + size + size * size)
        for batch in batches:
            gaps = np.column_stack([batch[m].to_numpy() for m in MEASURES])
            margin = gaps @ weights
            wrong = sigmoid(-margin)
            bend = gaps.T @ (gaps * (wrong * (1 - wrong))[:, None])
            total += np.concatenate([[len(gaps), np.logaddexp(0, -margin).sum()], -(wrong @ gaps), bend.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

    count, loss, *rest = np.sum(pairs.mapInArrow(add_up, "sums array<double>").toArrow()["sums"].to_pylist(), axis=0)
    slope, bend = np.array(rest[:size]) / count, np.array(rest[size:]).reshape(size, size) / count
    return (loss / count + PENALTY / 2 * float(weights @ weights), slope + PENALTY * weights, bend + PENALTY * np.eye(size))


def fit_preferences(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """(weights of the measures, border between good and bad strengths) from all rows (doc_id, quality, measures).

    Rows are dealt into cells by a hash, and in each cell every good document
    is preferred to every bad one.  There are so many cells that one holds
    about `PARTNERS` documents of the rarer kind, so pairs grow with the rows.
    """
    counts = {r.quality: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return np.zeros(len(MEASURES)), 0.0
    cells = max(1, min(counts.values()) // PARTNERS)
    dealt = labelled.withColumn("cell", F.pmod(F.xxhash64("doc_id", *MEASURES), F.lit(cells)))
    good, bad = (dealt.where(F.col("quality") == q).select("cell", *MEASURES) for q in (1, 0))
    bad = bad.select("cell", *(F.col(m).alias(f"bad_{m}") for m in MEASURES))
    pairs = written(good.join(bad, "cell").select(*((F.col(m) - F.col(f"bad_{m}")).cast("float").alias(m) for m in MEASURES)),
                    "preferences")

    weights = np.zeros(len(MEASURES))
    loss, slope, bend = _preference_sums(pairs, weights)
    for _ in range(NEWTON_STEPS):
        step = np.linalg.solve(bend, slope)
        found = _preference_sums(pairs, weights - step)
        while found[0] > loss and np.abs(step).max() > 1e-6:
            step /= 2
            found = _preference_sums(pairs, weights - step)
        gain, weights = loss - found[0], weights - step
        loss, slope, bend = found
        if gain < 1e-7:
            break

    # As many of all labelled documents lie below the border as are bad.
    level = F.floor(strength(weights) / BORDER_STEP)
    levels = labelled.groupBy(level.alias("level")).count().orderBy("level").toArrow()
    below = np.cumsum(levels["count"].to_numpy())
    return weights, float((levels["level"].to_numpy()[np.searchsorted(below, counts[0])] + 1) * BORDER_STEP)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id`, a quality `score` from 0 to 1, and `predicted` (1 from 0.5 on).

    `labels` holds `doc_id` and `quality` (1 good, 0 bad); all of them are
    used but null ones.  If all labels are alike there is nothing to prefer
    and every score is 0.5.  A null text is scored as an empty one, repeated
    rows are scored row by row but say no more than one when the model is
    fitted, an empty table gives an empty result, and other columns are not
    read.
    """
    measures = written(text_measure_rows(docs), "measures")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
    weights, border = fit_preferences(written(measures.join(known, "doc_id").distinct(), "labelled"))
    score = 1 / (1 + F.exp(F.lit(border) - strength(weights)))
    return measures.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels.

    The third for which `held_out` is true stays unseen, to measure accuracy on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    return quality_scores(read_table(spark, source_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
