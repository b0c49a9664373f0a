"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is fitted on at most.
SAMPLE_ROWS = 10_000


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """`text` and the label columns of at most `rows` labelled documents.

    The sample is drawn by a hash of `doc_id`, so it is the same in every run.
    It is small enough to broadcast, which leaves the documents in place.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
