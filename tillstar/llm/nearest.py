"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector is centred, scaled to length one and rotated at random; only the
signs of its coordinates are kept, one bit each, beside three correction
numbers.  From those the inner product with any query can be estimated, and
the rotation bounds the error with high probability whatever the data look
like.  The vectors with the best estimates are scored first; then only those
whose upper bound reaches the k-th best score found so far.

Queries and vectors meet in blocks of bounded size.  Each meeting yields the
best k of its block for each query, and the best of all blocks remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import read_table, written

NEIGHBOURS = 20
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 1_024
# Width of the error bound in standard errors.
CONFIDENCE = 2.5
# Queries whose estimates a task holds at once.
_TOGETHER = 128


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) that have a direction: no nulls, no infinite parts, not all zero.

    Vectors of another length than most are left out too, and of rows that
    repeat an id the smallest counts.
    """
    parts = F.col("embedding")
    sound = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & parts.isNotNull()
        & ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(parts, lambda x: x != 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    usual = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sound.where(F.size("embedding") == (usual["size"] if usual else 0))


class Codes:
    """The rotation and centre that all vectors of a table share."""

    def __init__(self, centre: np.ndarray, seed: int = 17):
        self.centre = centre
        self.width = -(-len(centre) // 8) * 8  # whole bytes of signs
        self.rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(self.width, self.width)))[0][:len(centre)]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(packed signs, corrections) of each vector: distance to the centre, fit of the code, product with the centre."""
        rest = vectors - self.centre
        length = np.linalg.norm(rest, axis=1)
        turned = rest @ self.rotation
        fit = np.abs(turned).sum(1) / np.sqrt(self.width) / np.maximum(length, 1e-300)
        return np.packbits(turned > 0, axis=1), np.column_stack([length, np.maximum(fit, 1e-6), vectors @ self.centre])

    def bounds(self, queries: np.ndarray, signs: np.ndarray, corrections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(estimated inner product, error bound) of every query and every coded vector."""
        length, fit, centred = corrections.astype(np.float32).T
        rest = queries - self.centre
        estimate = (rest @ self.rotation).astype(np.float32) @ signs.T
        estimate *= length / fit / np.float32(np.sqrt(self.width))
        estimate += centred
        estimate += (queries @ self.centre - self.centre @ self.centre)[:, None].astype(np.float32)
        spread = length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit * np.float32(CONFIDENCE / np.sqrt(max(self.width - 1, 1)))
        return estimate, np.linalg.norm(rest, axis=1)[:, None].astype(np.float32) * spread


def best_in_block(codes: Codes, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  packed: np.ndarray, corrections: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query ids, vector ids, scores) of the k best vectors of one block for each query."""
    signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
    for first in range(0, len(queries), _TOGETHER):
        own_ids, own = query_ids[first:first + _TOGETHER], queries[first:first + _TOGETHER]
        estimate, error = codes.bounds(own, signs, corrections)
        estimate[own_ids[:, None] == ids] = -np.inf
        # The k-th best of the most promising vectors is a score that all nearest ones reach.
        first_look = np.argpartition(-estimate, min(3 * k, len(ids)) - 1, axis=1)[:, :3 * k]
        exact = np.einsum("qd,qkd->qk", own, vectors[first_look])
        exact[np.take_along_axis(estimate, first_look, 1) == -np.inf] = -np.inf
        enough = min(k, exact.shape[1]) - 1
        reached = -np.partition(-exact, enough, axis=1)[:, enough]
        own_row = exact == -np.inf
        estimate += error
        np.put_along_axis(estimate, first_look, np.where(own_row, -np.inf, np.inf).astype(np.float32), 1)
        query, vector = np.nonzero(estimate >= np.maximum(reached, np.finfo(np.float32).min)[:, None].astype(np.float32))
        score = np.concatenate([np.einsum("ij,ij->i", own[query[a:a + 65536]], vectors[vector[a:a + 65536]])
                                for a in range(0, len(query), 65536)] or [np.zeros(0)])
        order = np.lexsort((ids[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield own_ids[query[keep]], ids[vector[keep]], score[keep]


def _blocks(rows: DataFrame, size: int, codes: Codes | None) -> tuple[DataFrame, int]:
    """One row per block of about `size` vectors, as raw arrays, and the number of blocks."""
    count = -(-rows.count() // size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(b["vec_id"].to_numpy(), pc.list_flatten(b["embedding"]).to_numpy().reshape(len(b), -1)) for b in batches if len(b)]
        if found:
            ids, vectors = (np.concatenate(x) for x in zip(*found, strict=True))
            packed, corrections = codes.encode(vectors.astype(np.float64)) if codes else (np.zeros(0, np.uint8), np.zeros(0))
            arrays = ids.astype(np.int64), vectors.astype(np.float64), packed, corrections
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
                names=["block", "ids", "vectors", "packed", "corrections"])

    blocks = rows.repartition(max(count, 1)).mapInArrow(
        pack, "block int, ids binary, vectors binary, packed binary, corrections binary")
    return written(blocks, "blocks"), count


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k nearest vectors other than its own row.

    Both tables hold `vec_id` and `embedding`.  Nearness is the inner product
    in double precision, ties go to the smaller id, and if there are fewer
    than k candidates all are returned.  Vectors without a direction take no
    part, of rows that repeat an id the smallest counts, empty tables give an
    empty result, and other columns are not read.
    """
    spark = vectors.sparkSession
    sound, asked = usable(vectors), usable(queries)
    means = sound.select(F.posexplode("embedding")).groupBy("pos").agg(F.avg(F.col("col").cast("double")).alias("mean")).orderBy("pos")
    centre = np.array([r["mean"] for r in means.collect()])
    schema = "query_id long, vec_id long, score double"
    if not len(centre):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = Codes(centre)
    data, data_blocks = _blocks(sound, VECTOR_BLOCK, codes)
    groups, query_blocks = _blocks(asked.where(F.size("embedding") == len(centre)), QUERY_BLOCK, None)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                view = lambda name, kind: np.frombuffer(batch[name][row].as_buffer(), kind)
                ids, query_ids = view("ids", np.int64), view("query_ids", np.int64)
                for found in best_in_block(
                        codes, query_ids, view("queries", np.float64).reshape(len(query_ids), -1),
                        ids, view("vectors", np.float64).reshape(len(ids), -1),
                        view("packed", np.uint8).reshape(len(ids), -1), view("corrections", np.float64).reshape(len(ids), -1), k):
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["query_id", "vec_id", "score"])

    # Every block of vectors meets every block of queries: the query set is searched in all rows.
    meetings = data.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(max(query_blocks, 1) - 1))))
    groups = groups.select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    pairs = meetings.join(groups, "query_block").repartition(max(data_blocks * query_blocks, 1))
    best = pairs.mapInArrow(meet, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
