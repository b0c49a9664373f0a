"""Hard negatives for contrastive training, mined with a secondary-sort shuffle.

For an anchor, its positives are the vectors of its own label that score
highest.  A hard negative of a positive has another label and scores almost as
high: inside a window given as shares of the positive's score.

Every pair becomes a key (anchor, descending score, kind, id).  The shuffle
deals the keys by anchor and sorts them, so a task reads each anchor's pairs
from the best down: a positive opens its window, and negatives are given out to
the windows they fall into.  No anchor's pairs are ever held together.

Before the shuffle, each block of vectors drops the pairs that others of the
same block push out of every window.  The windows are known by then, as the
positives are found first in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.vector_blocks import best, matrix, meet, same_width, whole_rows

POSITIVES, NEGATIVES = 5, 10
# The window of a positive, in percent of its score.
LOWEST, HIGHEST = 30, 90
_POSITIVE, _NEGATIVE = 0, 1

Key = tuple[int, int, int, int]


def windows(pairs: Iterator[tuple[Key, None]], positives: int = POSITIVES, negatives: int = NEGATIVES,
            lowest: int = LOWEST, highest: int = HIGHEST) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(anchor, positive, rank, negative, positive score, negative score) from sorted keys."""
    current, opened, found = None, 0, []
    for (anchor, falling, kind, other), _ in pairs:
        if anchor != current:
            current, opened, found = anchor, 0, []
        score = -falling
        if kind == _POSITIVE:
            if opened < positives:
                opened += 1
                found.append([other, score, 0])
            continue
        for window in found:
            positive, reference, given = window
            if given < negatives and lowest * reference <= 100 * score <= highest * reference:
                window[2] += 1
                yield anchor, positive, given + 1, other, reference, score


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: float = 256.0) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor and positive.

    Both tables hold `vec_id`, `embedding` and `label`; the anchors are rows of
    `vectors`.  A score is the inner product of vectors whose components x count
    as floor(scale * x); higher scores come first, ties by smaller id.  A
    positive without a vector in its window gives no row.  Rows with a null in
    these columns or with a component that is null or not finite take no part;
    of rows that repeat an id the smallest counts; a shorter vector counts as
    filled up with zeros.  Empty tables give an empty result, and other columns
    are not read.
    """
    spark = vectors.sparkSession
    rows, asked = whole_rows(vectors, "label"), whole_rows(anchors, "label")

    def prepare(block: pa.Table) -> tuple[np.ndarray, ...]:
        return block["vec_id"].to_numpy(), block["label"].to_numpy(), np.floor(matrix(block["embedding"]) * scale)

    def scored(block: tuple[np.ndarray, ...], group: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """(anchor ids, scores, whether labels agree); an anchor's score with itself is -inf."""
        own = group["vec_id"].to_numpy()
        a, b = same_width(np.floor(matrix(group["embedding"]) * scale), block[2])
        scores = a @ b.T
        scores[own[:, None] == block[0]] = -np.inf
        return own, scores, group["label"].to_numpy()[:, None] == block[1]

    def pairs(own: np.ndarray, ids: np.ndarray, scores: np.ndarray, row: np.ndarray, column: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(own[row]), pa.array(ids[column]), pa.array(scores[row, column].astype(np.int64))],
            names=["anchor", "other", "score"])

    def search_positives(block: tuple[np.ndarray, ...], group: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, scores, same = scored(block, group)
        yield pairs(own, block[0], scores, *best(np.where(same, scores, -np.inf), block[0], positives))

    def search_negatives(block: tuple[np.ndarray, ...], group: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, scores, same = scored(block, group)
        references = matrix(group["references"])
        count = np.array([len(r) for r in group["references"]])
        chosen = []
        for number in range(references.shape[1]):
            reference = references[:, number, None]
            inside = ~same & (100 * scores >= lowest * reference) & (100 * scores <= highest * reference)
            inside &= (number < count)[:, None]
            chosen.append(np.stack(best(np.where(inside, scores, -np.inf), block[0], negatives)))
        if chosen:
            yield pairs(own, block[0], scores, *np.unique(np.hstack(chosen), axis=1))

    schema = "anchor long, other long, score long"
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "other")
    near = meet(rows, asked, prepare, search_positives, schema).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place")
    references = near.groupBy(F.col("anchor").alias("vec_id")).agg(F.collect_list("score").alias("references"))
    far = meet(rows, asked.join(references, "vec_id"), prepare, search_negatives, schema)

    keyed = near.withColumn("kind", F.lit(_POSITIVE)).unionByName(far.withColumn("kind", F.lit(_NEGATIVE)))
    keys = keyed.select("anchor", (-F.col("score")).alias("falling"), "kind", "other").rdd.map(lambda r: (tuple(r), None))
    # The factor spreads anchors whose ids share a divisor with the number of partitions.
    ordered = keys.repartitionAndSortWithinPartitions(
        int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: key[0] * 0x9E3779B97F4A7C15 >> 32)
    return spark.createDataFrame(
        ordered.mapPartitions(lambda part: windows(part, positives, negatives, lowest, highest)),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
