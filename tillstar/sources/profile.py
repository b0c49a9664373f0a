"""A profile of every source column, which shows missing and damaged values at a glance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.columns import union_all
from tillstar.sources.reader import Sources


def _text(c: str, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return F.col(c).cast("string")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """(table, column, rows, nulls, distinct_values, min_value, max_value) of each column.

    Repeated rows count, and distinct values are exact.  Numbers and times
    compare by value and text by its bytes; the extremes are given as text.

    The table is read twice: once for counts and extremes, and once for the
    distinct values of all columns, of which each task keeps one copy each
    before the shuffle.  In one pass, the extremes of text columns would have
    all values of all columns sorted.
    """
    fields = df.schema.fields
    distinct = df.agg(F.struct(*[F.count_distinct(f.name).alias(f.name) for f in fields]))
    extremes = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count(f.name).alias("present"), F.min(f.name).alias("low"), F.max(f.name).alias("high")).alias(f.name) for f in fields])
    extremes = extremes.withColumn("_distinct", distinct.scalar())
    columns = F.array(*[F.struct(
        F.lit(f.name).alias("column"), F.col("rows"), (F.col("rows") - F.col(f"{f.name}.present")).alias("nulls"),
        F.col(f"_distinct.{f.name}").alias("distinct_values"), _text(f"{f.name}.low", f.dataType).alias("min_value"),
        _text(f"{f.name}.high", f.dataType).alias("max_value")) for f in fields])
    return extremes.select(F.explode(columns).alias("c")).select(F.lit(table).alias("table"), "c.*")


def source_profile(sources: Sources) -> DataFrame:
    """The profile of every column of every source table."""
    return union_all(column_profile(df, table) for table, df in sources.items())
