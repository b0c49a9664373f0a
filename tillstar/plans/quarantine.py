"""Load the facts from sources that hold bad rows: set those aside and publish the rest.

A row that cannot be loaded, or that would break a constraint of its fact, is
written whole to a quarantine folder with every reason that applies.  The facts
are built from all other rows, so each source row is either published or set
aside.  A version counts as published once its marker follows the last table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import DEFAULT, Params
from tillstar.functions.columns import union_all
from tillstar.functions.keys import checked_broadcast
from tillstar.operators.facts import distinct_orders
from tillstar.operators.star import Star
from tillstar.plans.warehouse import PUBLISHED, read_table, write_table
from tillstar.sources import files
from tillstar.sources.reader import Sources
from tillstar.sources.schemas import DIMENSIONS, SOURCE_SCHEMAS

UNRESOLVED, OUTSIDE_CALENDAR, BAD_VALUE, ORDER_NOT_LOADED = "unresolved", "outside_calendar", "bad_value", "order_not_loaded"

# The source of each fact, and its timestamps that the calendar must hold.
FACT_SOURCES = {
    "fact_sales_order": ("sales_order", ("order_date",)),
    "fact_sales_item": ("sales_order_item", ()),
    "fact_payment": ("payment", ("paid_at",)),
    "fact_shipment": ("shipment", ("shipped_at", "delivered_at")),
    "fact_web_session": ("web_session", ("started_at",)),
    "fact_nps": ("nps_response", ("responded_at",)),
}


class RowsSetAside(RuntimeError):
    """Some source rows were not loaded; the report and the quarantine folder say which and why."""


def _own_faults(star: Star, table: str, timestamps: tuple[str, ...]) -> dict[str, Column]:
    """Reasons that a row gives by itself, without a look at other tables."""
    outside = F.lit(False)
    for c in timestamps:
        outside = outside | (F.col(c).isNotNull() & ~star.in_period(c))
    faults = {OUTSIDE_CALENDAR: outside}
    if table == "sales_order_item":
        faults[BAD_VALUE] = ~F.coalesce(F.col("quantity") > 0, F.lit(False))
    if table == "nps_response":
        faults[BAD_VALUE] = ~F.coalesce(F.col("score").between(0, 10), F.lit(False))
    return faults


def _missing(rows: DataFrame, known: DataFrame, column: str, flag: str) -> DataFrame:
    """`rows` with a flag for values of `column` that are not among the distinct values `known`."""
    hits = known.select(F.col(column).alias("_known"))
    return rows.join(hits, F.col(column) == F.col("_known"), "left").withColumn(flag, F.col("_known").isNull()).drop("_known")


def judged_rows(star: Star, table: str, orders: DataFrame) -> DataFrame:
    """The rows of a fact's source with an array `reasons`, empty for rows that load.

    `orders` holds the order_id of the orders that loaded; for sales_order itself,
    of those that resolve whatever their date.
    """
    timestamps = next(ts for source, ts in FACT_SOURCES.values() if source == table)
    rows = star.src[table]
    if table == "sales_order":
        rows = distinct_orders(rows)
    elif table == "web_session":
        rows = rows.dropDuplicates(["session_id"])
    reasons = _own_faults(star, table, timestamps)
    if "order_id" in rows.columns:
        rows = _missing(rows, orders, "order_id", "_no_order")
        reasons[UNRESOLVED if table == "sales_order" else ORDER_NOT_LOADED] = F.col("_no_order")
    if table == "sales_order_item":
        rows = _missing(rows, checked_broadcast(star.dim_product.select("product_id")), "product_id", "_no_product")
        reasons[UNRESOLVED] = F.col("_no_product")
    if table == "nps_response":
        rows = _missing(rows, F.broadcast(star.dim_channel.select("channel_id")), "channel_id", "_no_channel")
        reasons[UNRESOLVED] = F.col("_no_channel")
    listed = F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for reason, broken in sorted(reasons.items())]))
    return rows.select(*[f.name for f in SOURCE_SCHEMAS[table].fields], listed.alias("reasons"))


def quarantined_load(spark: SparkSession, sources: Sources, target_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Publish the star without bad rows; return (table, id, reason) of every row set aside.

    Under `target_dir` a new version folder gets the dimensions, the facts, and
    in `quarantine/<source>` the whole rows set aside with their `reasons`.
    """
    version = os.path.join(target_dir, "v-" + files.run_id())
    quarantine = os.path.join(version, "quarantine")
    star, built = Star(spark, sources, params), {}

    def publish(name: str, df: DataFrame) -> None:
        write_table(df, os.path.join(version, name), name)
        built[name] = read_table(spark, os.path.join(version, name), name)

    try:
        for name in DIMENSIONS:
            publish(name, star.table(name))
        star = Star(spark, sources, params, tables=dict(built))
        # Orders that resolve, those outside the calendar included, are kept until their rows are judged.
        resolved_path = os.path.join(version, "_resolved_orders")
        star.fact_sales_order.write.parquet(resolved_path)
        resolved = spark.read.parquet(resolved_path)
        publish("fact_sales_order", resolved.where(star.in_period("order_timestamp")))
        for fact, (source, timestamps) in FACT_SOURCES.items():
            orders = resolved if source == "sales_order" else built["fact_sales_order"]
            judged_rows(star, source, orders).where(F.size("reasons") > 0).write.parquet(os.path.join(quarantine, source))
            if fact not in built:
                # Rows without their order, product or channel drop out in the joins of the fact.
                sound = ~F.greatest(*_own_faults(star, source, timestamps).values(), F.lit(False))
                clean = sources.replace(**{source: sources[source].where(sound)})
                publish(fact, Star(spark, clean, params, tables=dict(built)).table(fact))
        files.remove_own_folder(spark, resolved_path)
    except Exception:
        files.remove_own_folder(spark, version)
        raise
    files.create_marker(spark, os.path.join(version, PUBLISHED))
    return set_aside(spark, version)


def set_aside(spark: SparkSession, version: str) -> DataFrame:
    """(table, id, reason) of the rows in a version's quarantine folder, exact repeats once."""
    found = []
    for source, _ in FACT_SOURCES.values():
        fields = SOURCE_SCHEMAS[source].fields
        rows = spark.read.parquet(os.path.join(version, "quarantine", source))
        found.append(rows.select(F.lit(source).alias("table"), F.col(fields[0].name).alias("id"), F.explode("reasons").alias("reason")))
    return union_all(found).distinct()


def run_quarantined_load(spark: SparkSession, sources: Sources, target_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Load as `quarantined_load` does, then raise if any row was set aside."""
    report = quarantined_load(spark, sources, target_dir, params)
    counts = report.groupBy("table", "reason").count().orderBy("table", "reason").collect()
    if counts:
        raise RowsSetAside("rows set aside: " + ", ".join(f"{r['count']} {r.table} {r.reason}" for r in counts))
    return report
