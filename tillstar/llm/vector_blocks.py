"""Meeting a set of query vectors with every vector of a table, block by block.

Vectors are dealt into blocks of bounded size by a hash of their id, and each
block receives a copy of every query.  A task holds one block at a time, and
the queries stream past it.  So a vector is shuffled once, and no task's memory
grows with either table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds on the vectors in a block.  Fewer blocks mean fewer copies of the queries,
# but every shuffle partition should get a block if there are vectors enough.
LEAST_ROWS, MOST_ROWS = 512, 32_768
# Queries whose scores with a whole block are held at once.
TOGETHER = 32


def whole_rows(vectors: DataFrame, *columns: str) -> DataFrame:
    """`vec_id`, `embedding` and the given columns of the rows that hold a usable vector.

    Left out are rows in which one of these columns is null or a component is
    null or not finite.  Of rows that repeat an id the smallest counts.
    """
    kept = ["embedding", *columns]
    sound = F.lit(True)
    for name in ["vec_id", *kept]:
        sound = sound & F.col(name).isNotNull()
    rows = vectors.where(sound & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return rows.groupBy("vec_id").agg(F.min(F.struct(*kept)).alias("row")).select("vec_id", *[f"row.{c}" for c in kept])


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as the rows of a matrix of doubles; shorter lists are filled with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    filled = np.zeros((len(lengths), lengths.max(initial=0)))
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = flat
    return filled


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest scores above -inf in each row, highest first, ties to the smaller id."""
    reached = np.full(len(scores), -np.inf)
    if k < scores.shape[1]:
        reached = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    row, column = np.nonzero((scores >= reached[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """(block, whether they are queries, rows) of the successive runs in a sorted batch."""
    block, asked = batch["block"].to_numpy(), batch["asked"].to_numpy(zero_copy_only=False)
    edges = np.flatnonzero((np.diff(block) != 0) | (asked[1:] != asked[:-1])) + 1
    for first, end in zip([0, *edges], [*edges, len(block)], strict=True):
        if end > first:
            yield int(block[first]), bool(asked[first]), batch.slice(first, end - first)


def meet(vectors: DataFrame, queries: DataFrame, prepare: Callable[[pa.Table], object],
         search: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """The rows that `search` yields for every block of vectors and every group of queries.

    Both tables hold `vec_id`, which is unique, and `embedding`; queries may
    hold more columns.  `prepare` turns a block into what `search` needs, once.
    """
    count, partitions = vectors.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-count // MOST_ROWS), min(-(-count // LEAST_ROWS), partitions), 1)
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("asked", F.lit(False))
    copies = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asked", F.lit(True))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, ready = [], None, None
        for batch in batches:
            for number, asked, rows in _runs(batch):
                if not asked:
                    held = held + [rows] if number == block else [rows]
                    block, ready = number, None
                elif number == block:  # another number belongs to a block without vectors
                    if ready is None:
                        ready, held = prepare(pa.Table.from_batches(held)), []
                    for first in range(0, len(rows), TOGETHER):
                        yield from search(ready, rows.slice(first, TOGETHER))

    together = dealt.unionByName(copies, allowMissingColumns=True)
    return together.repartition("block").sortWithinPartitions("block", "asked").mapInArrow(stream, schema)
