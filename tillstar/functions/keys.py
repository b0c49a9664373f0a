"""Dense, repeatable surrogate keys and size-checked broadcasts.

A global `row_number()` numbers rows in a single task.  That is fine for a
catalogue of a few hundred rows but not for customers, so `dense_key` numbers
rows in parallel: range-partition by the natural key, sort inside each
partition, take each row's position in its partition, and add the number of
rows in all earlier partitions.  The partitioned, positioned rows are
checkpointed to the shared checkpoint folder first, so both passes see the
same partitioning even if an executor is lost and tasks are re-run.  Keys
depend only on the natural-key order, so they are the same however the input
is partitioned.
"""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row position inside the partition in the lower 33 bits.
_POSITION_BITS = 33

# Largest side we broadcast after counting it; anything bigger is joined by
# shuffle so memory never depends on data volume.
BROADCAST_MAX_ROWS = 100_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster this must be set (spark.checkpoint.dir, a shared folder).
    Only a local-mode session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tillstar-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def dense_key(df: DataFrame, order_col: str, key_col: str, partitions: int | None = None) -> DataFrame:
    """Add `key_col` = 1..n in ascending `order_col` (which must be unique)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (
        df.repartitionByRange(n, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    idx = F.col("_pos") - F.shiftleft(part, _POSITION_BITS)
    positioned = positioned.withColumn("_part", part).withColumn("_idx", idx)
    # One row per partition: bounded by the partition count we chose.
    offsets = (
        positioned.groupBy("_part").agg(F.max("_idx").alias("_last"))
        .withColumn("_offset", F.coalesce(
            F.sum(F.col("_last") + 1).over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_part", "_offset")
    )
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(key_col, (F.col("_offset") + F.col("_idx") + 1).cast("int"))
        .drop("_pos", "_part", "_idx", "_offset")
    )


# Rows that one task is given at most, on average, where `spread` is told how many there are.
PARTITION_ROWS = 1_000_000


def spread(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """`df` dealt out by its keys to as many partitions as the session sets for shuffles.

    Left to itself, Spark merges partitions up to a size in compressed bytes,
    so what one task sorts and groups in memory grows with the table.  Joins
    and aggregations by these keys keep the partitions made here.  No key
    may hold a large share of the rows.

    With `rows`, the most that `df` can have, a large table gets more
    partitions than the session sets, so a task's share stops growing.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, math.ceil(rows / PARTITION_ROWS)), *keys)


def small_dense_key(df: DataFrame, order_cols, key_col: str) -> DataFrame:
    """`key_col` = 1..n by `order_cols` for a small, bounded table (one task)."""
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    return df.withColumn(key_col, F.row_number().over(w).cast("int"))


# Outcomes of the checks made for the current star, with the plan, by its hash and the limit.
_CHECKED: dict[tuple[str, int, int], tuple[DataFrame, bool]] = {}


def forget_sizes() -> None:
    """Have every side counted again; a new star calls this, as tables may have grown since the last."""
    _CHECKED.clear()


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast `df` only after counting it; otherwise leave it to a shuffle join.

    The count stops after max_rows + 1 rows.  A plan that one star joins in
    several places is counted once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    known, small = _CHECKED.get(key, (None, False))
    if known is None or not known.sameSemantics(df):
        small = df.limit(max_rows + 1).count() <= max_rows
        _CHECKED[key] = df, small
    return F.broadcast(df) if small else df
