"""Token counts of documents, for budgets and context limits, without encoding them.

A tokenizer encodes every pre-token alone, and natural text repeats few
pre-tokens often.  So each distinct pre-token's pieces are counted once, the
counts are joined to the pre-token frequencies of every document, and the
products are summed.  No document's ids are ever made.

The join runs inside each task against the vocabulary of the rows it reads.
A shuffle join on pre-tokens would move the whole corpus to avoid counting a
frequent word once per task, which costs next to nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.pretokens import pretokenizer, tokenizer_file
from tillstar.llm.tables import read_table

# Distinct pre-tokens a task remembers, about 100 MB; beyond it the task starts a new vocabulary.
VOCABULARY_SIZE = 500_000
# Documents whose new pre-tokens are counted in one call.
_TOGETHER = 256


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """`doc_id`, `n_bytes` (UTF-8), `n_tokens` and whether they exceed `limit`.

    Counts are those of the tokenizer itself without begin and end tokens; a
    special token written in a text counts as one.  A null text counts as
    empty, repeated rows are counted row by row, an empty table gives an empty
    result, and columns other than `doc_id` and `text` are not read.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces = pretokenizer(tokenizer_json), {}
        for batch in batches:
            texts, totals = pc.fill_null(batch["text"], ""), []
            for first in range(0, len(texts), _TOGETHER):
                frequencies = [Counter(tokenizer.split(t)) for t in texts[first:first + _TOGETHER].to_pylist()]
                if len(pieces) > VOCABULARY_SIZE:
                    pieces.clear()
                new = list({w for f in frequencies for w in f if w not in pieces})
                pieces.update(zip(new, tokenizer.count(new), strict=True))
                totals += [sum(n * pieces[w] for w, n in f.items()) for f in frequencies]
            n_tokens = pa.array(totals, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(texts).cast(pa.int64()), n_tokens, pc.greater(n_tokens, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of every document by the byte-level tokenizer."""
    return token_counts(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
