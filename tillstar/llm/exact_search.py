"""Exact top-k search by inner product with segment statistics at several resolutions.

A vector is cut into segments, and each segment is described by its mean and
its deviation.  The distance of two vectors is at least that of their
descriptions, whatever the segments hold, so their inner product is at most
the product of the descriptions.  The search goes from few long segments to
many short ones.  At each resolution the exact scores of the most promising
vectors give the score to beat, and vectors that cannot reach it drop out.
Exact scores of all that survive decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import read_table
from tillstar.llm.vector_blocks import best, matrix, meet, same_width, whole_rows

# Components of a vector in one segment, from coarse to fine.
SEGMENT_LENGTHS = (16, 4, 2)
# Pairs whose exact scores are computed at once.
_PAIRS = 65_536


def descriptions(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that their product bounds the inner product."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(padded), -1, length)
    return np.hstack([segments.mean(2), segments.std(2)]) * np.sqrt(length)


def surviving_scores(queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray, k: int,
                     lengths: tuple[int, ...] = SEGMENT_LENGTHS) -> np.ndarray:
    """Inner products of whole-number vectors, with -inf for pairs that cannot be among a query's k best.

    Pairs outside `allowed` are left out.  Products are exact up to 2**53.
    """
    alive = allowed.copy()
    reached = np.full(len(queries), -np.inf)
    # More than the rounding error of the bounds.
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(vectors, axis=1).max(initial=0))
    look = min(4 * k, len(vectors))
    for length in lengths:
        bound = descriptions(queries, length) @ descriptions(vectors, length).T + slack
        bound[~alive] = -np.inf
        promising = np.argpartition(-bound, look - 1, axis=1)[:, :look]
        exact = np.einsum("qd,qkd->qk", queries, vectors[promising])
        exact[np.take_along_axis(bound, promising, 1) == -np.inf] = -np.inf
        if look >= k:
            reached = np.maximum(reached, -np.partition(-exact, k - 1, axis=1)[:, k - 1])
        alive &= bound >= reached[:, None]
    scores = np.full(alive.shape, -np.inf)
    query, vector = np.nonzero(alive)
    for first in range(0, len(query), _PAIRS):
        q, v = query[first:first + _PAIRS], vector[first:first + _PAIRS]
        scores[q, v] = np.einsum("ij,ij->i", queries[q], vectors[v])
    return scores


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k highest inner products with other vectors.

    Both tables hold `vec_id` and `embedding`; every component x counts as
    floor(scale * x), so scores are whole numbers.  Ties go to the smaller id,
    and all candidates are returned if there are fewer than k.  Rows without an
    id or a vector, or with a component that is null or not finite, take no
    part; of rows that repeat an id the smallest counts; a shorter vector counts
    as filled up with zeros.  Empty tables give an empty result, and other
    columns are not read.
    """
    def prepare(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return block["vec_id"].to_numpy(), np.floor(matrix(block["embedding"]) * scale)

    def search(block: tuple[np.ndarray, np.ndarray], asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, own = block[0], asked["vec_id"].to_numpy()
        wanted, held = same_width(np.floor(matrix(asked["embedding"]) * scale), block[1])
        scores = surviving_scores(wanted, held, own[:, None] != ids, k)
        query, vector = best(scores, ids, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[query]), pa.array(ids[vector]), pa.array(scores[query, vector].astype(np.int64))],
            names=["query_id", "vec_id", "score"])

    found = meet(whole_rows(vectors), whole_rows(queries), prepare, search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_top_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 highest-scoring other embeddings of every fiftieth one."""
    vectors = read_table(spark, source_dir, "embeddings")
    return top_scores(vectors, vectors.where(F.col("vec_id") % 50 == 0))
