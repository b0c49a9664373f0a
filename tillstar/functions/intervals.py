"""For points in time, the latest of the intervals that cover them.

Pairing every point with every interval of the same key is quadratic for a key
that holds many of both, such as a shared account.  So each interval is cut
into blocks of 1, 2, 4, ... seconds, each beginning at a multiple of its length,
of which an interval needs few.  A point lies in one block of each length, and
an interval covers it exactly if one of its blocks is among them.  Blocks and
points meet by equality, and of all intervals with the same block only the
latest is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import seconds_between

# The longest blocks hold 2**20 seconds, about 12 days; longer intervals take several.
LONGEST = 20
_EPOCH = "1970-01-01 00:00:00"


def _second(ts: Column) -> Column:
    return seconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def _halved(number: Column, level: Column) -> Column:
    """number / 2**level, rounded down."""
    return F.call_function("shiftright", number, level)


def cut_into_blocks(intervals: DataFrame, first: str, last: str) -> DataFrame:
    """One row for each block of an interval of seconds, with the columns `level` and `number`.

    An interval that ends before it begins has none.
    """
    # A block of an interval is at most as long as the interval.
    longest = F.least(F.ceil(F.log2(F.col(last) - F.col(first) + 2)).cast("int"), F.lit(LONGEST))
    levels = intervals.where(F.col(last) >= F.col(first)).withColumn("level", F.explode(F.sequence(F.lit(0), longest)))
    size = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("level"))
    ends = levels.withColumn("low", _halved(F.col(first) + size - 1, F.col("level"))).withColumn(
        "high", _halved(F.col(last) + 1, F.col("level"))).where("low < high")
    # Two neighbours make up a longer block unless the first has an odd number.
    odd = F.array(F.when(F.col("low") % 2 != 0, F.col("low")), F.when(F.col("high") % 2 != 0, F.col("high") - 1))
    whole = F.sequence("low", F.col("high") - 1)
    return ends.withColumn("number", F.explode(F.when(F.col("level") == LONGEST, whole).otherwise(odd))).where(
        "number IS NOT NULL").drop("low", "high")


def latest_cover(points: DataFrame, intervals: DataFrame, key: str, point_id: str, at: str, start: str, end: str,
                 tie: str, *keep: str) -> DataFrame:
    """`points` with a column `cover`: the latest interval of the same key that covers each, else NULL.

    An interval covers its first and last second; both must be present.  The
    latest is that with the highest `start`, then the highest `tie`; `cover`
    holds these two and the columns in `keep`.  `point_id` is unique, and points
    without a key have no cover.
    """
    timed = intervals.where(F.col(key).isNotNull()).select(
        key, F.struct(start, tie, *keep).alias("cover"), _second(F.col(start)).alias("_first"), _second(F.col(end)).alias("_last"))
    latest = cut_into_blocks(timed, "_first", "_last").groupBy(key, "level", "number").agg(F.max("cover").alias("cover"))
    # The columns of a point travel with its shortest block only.
    spread = points.select(key, point_id, F.struct(*points.columns).alias("_point"), _second(F.col(at)).alias("_at"),
                           F.explode(F.sequence(F.lit(0), F.lit(LONGEST))).alias("level")).select(
        key, point_id, "level", _halved(F.col("_at"), F.col("level")).alias("number"),
        F.when(F.col("level") == 0, F.col("_point")).alias("_point"))
    met = spread.join(latest, [key, "level", "number"], "left").where(F.col("_point").isNotNull() | F.col("cover").isNotNull())
    return met.groupBy(point_id).agg(F.first("_point", ignorenulls=True).alias("_point"), F.max("cover").alias("cover")) \
        .select("_point.*", "cover")
