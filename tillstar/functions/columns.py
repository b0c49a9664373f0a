"""Column expressions used across the warehouse.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts) -> Column:
    """yyyyMMdd of a date or timestamp as an INT, computed arithmetically."""
    c = col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def year_month(ts) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(col(ts), "yyyy-MM")



def seconds_between(start, end) -> Column:
    """Whole seconds from `start` to `end` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def div_double(num, den) -> Column:
    """num / den as a double; NULL when the denominator is 0 or NULL."""
    n, d = col(num), col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def int_div(a, b) -> Column:
    """Spark's exact integral division (`a div b`), truncating toward zero."""
    return F.call_function("div", col(a), col(b))


def round_ratio(num, den, places: int, scale: int = 1) -> Column:
    """Round num * scale / den half away from zero to `places` decimals, exactly.

    `num` and `den` must be exact (integers or decimals with at most six
    places).  The rounding uses integral division of decimals, so a true half
    such as 0.05 is never seen as 0.04999... and the result does not depend on
    double rounding.  NULL when the denominator is 0 or NULL.
    """
    n, d = col(num), col(den)
    an = F.abs(n.cast("decimal(28,6)")) * F.lit(scale * 10 ** places)
    ad = F.abs(d.cast("decimal(28,6)"))
    quotient = int_div(an * 2 + ad, ad * 2)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -quotient).otherwise(quotient)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10 ** places)))


def total_or_member(value, grouping_flag, label: str) -> Column:
    """The total label where a cube left the column out, else the member.

    A real member spelled like the label would be indistinguishable from a
    total, so it raises an error instead.
    """
    v = col(value)
    return (
        F.when(col(grouping_flag) == 1, F.lit(label))
        .when(v == F.lit(label), F.raise_error(F.lit(f"a member is named like the total label '{label}'")).cast("string"))
        .otherwise(v)
    )


def check_not_label(value, label: str) -> Column:
    """The value itself, raising an error when it equals the total label."""
    v = col(value)
    return F.when(v == F.lit(label), F.raise_error(
        F.lit(f"a member is named like the total label '{label}'")).cast("string")).otherwise(v)


def any_of(conditions) -> Column:
    conditions = list(conditions)
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)



def union_all(frames) -> DataFrame:
    """Union of many DataFrames, combined pairwise.

    PySpark analyses each union eagerly; pairing keeps that work proportional
    to n log n instead of growing quadratically along a long chain.
    """
    frames = list(frames)
    while len(frames) > 1:
        paired = [a.unionByName(b) for a, b in zip(frames[0::2], frames[1::2])]
        if len(frames) % 2:
            paired.append(frames[-1])
        frames = paired
    return frames[0]


def map_label(value, labels: dict, default=None) -> Column:
    """Translate codes through a small constant mapping; others fall back.

    `default` None means the code is its own label.
    """
    v = col(value)
    expr = None
    for code, label in labels.items():
        expr = (F.when(v == F.lit(code), F.lit(label)) if expr is None
                else expr.when(v == F.lit(code), F.lit(label)))
    fallback = v if default is None else F.lit(default)
    return expr.otherwise(fallback) if expr is not None else fallback


def sql_literal(value, data_type) -> str:
    """A Python value as a typed Spark SQL literal."""
    from pyspark.sql import types as T

    type_sql = data_type.simpleString()
    if value is None:
        return f"CAST(NULL AS {type_sql})"
    if isinstance(data_type, T.BooleanType):
        return "TRUE" if value else "FALSE"
    if isinstance(data_type, T.StringType):
        text = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{text}'"
    if isinstance(data_type, (T.DateType, T.TimestampNTZType, T.TimestampType)):
        return f"CAST('{value}' AS {type_sql})"
    return f"CAST({value!s} AS {type_sql})"


def constant_table(spark, rows, schema) -> DataFrame:
    """A small table of literal rows, planned as an inline relation.

    Unlike `createDataFrame` on Python rows, the planner knows its size, so
    joins against it are broadcast instead of shuffling the other side, and
    no Python process is involved in scanning it.
    """
    from pyspark.sql import types as T

    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    fields = schema.fields
    names = ", ".join(f"`{f.name}`" for f in fields)
    if not rows:
        cols = ", ".join(f"{sql_literal(None, f.dataType)} AS `{f.name}`" for f in fields)
        return spark.sql(f"SELECT {cols} WHERE FALSE")
    values = ", ".join(
        "(" + ", ".join(sql_literal(v, f.dataType) for v, f in zip(row, fields)) + ")"
        for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
