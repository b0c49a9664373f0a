"""Detail marts: aggregates of the star at a fixed grain.

Marts with a per-period total row compute it in the same pass with grouping
sets (Spark expands each input row once per set), so the total is recounted
rather than summed; that matters for distinct users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.columns import (
    check_not_label, constant_table, div_double, total_or_member,
)
from tillstar.operators.kpis import nps_counts, nps_unrounded, user_cells, users_column
from tillstar.operators.star import Star


def _orders_and_sales():
    return [F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast("double").alias("sales")]


def mart_sales_daily(star: Star) -> DataFrame:
    return star.calendar_sale_orders.groupBy("date", "month", "channel", "province") \
        .agg(*_orders_and_sales())


def mart_sales_province(star: Star) -> DataFrame:
    return star.calendar_sale_orders.groupBy("month", "channel", "province", "province_code") \
        .agg(*_orders_and_sales())


def mart_ticket_monthly(star: Star) -> DataFrame:
    agg = star.calendar_sale_orders.groupBy("month", "channel", "province").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("_s"))
    return agg.select("month", "channel", "province", "orders",
                      F.col("_s").cast("double").alias("sales"),
                      div_double("_s", "orders").alias("avg_ticket"))


def _active_users(star: Star, period_col: str) -> DataFrame:
    label = star.params.total_label
    each, total = (period_col, "source"), (period_col,)
    cells = user_cells(star, each, [each, total])
    agg = cells.groupingSets([list(each), list(total)], *each).agg(
        F.when(F.grouping("source") == 0, F.sum(users_column(each))).otherwise(F.sum(users_column(total)))
        .alias("active_users"),
        F.sum("sessions").alias("sessions"),
        F.grouping("source").alias("_g"))
    return agg.select(
        F.col(period_col).alias("period"),
        total_or_member("source", "_g", label).alias("source"),
        F.col("active_users").cast("bigint").alias("active_users"),
        F.col("sessions").cast("bigint").alias("sessions"))


def mart_active_users_daily(star: Star) -> DataFrame:
    return _active_users(star, "date")


def mart_active_users_monthly(star: Star) -> DataFrame:
    return _active_users(star, "month")


def _nps(star: Star, period_col: str) -> DataFrame:
    label = star.params.total_label
    agg = star.calendar_nps.groupingSets([[period_col, "channel"], [period_col]], period_col,
                                         "channel").agg(*nps_counts(),
                                                        F.grouping("channel").alias("_g"))
    return agg.select(F.col(period_col).alias("period"),
                      total_or_member("channel", "_g", label).alias("channel"),
                      "responses", "promoters", "passives", "detractors",
                      nps_unrounded().alias("nps"))


def mart_nps_daily(star: Star) -> DataFrame:
    return _nps(star, "date")


def mart_nps_monthly(star: Star) -> DataFrame:
    return _nps(star, "month")


def mart_product_rank_monthly(star: Star) -> DataFrame:
    """Product sales per month, channel and province, with the whole-month rank.

    The rank compares exact decimal sums over the month.  Each month's window
    holds one row per product name, bounded by the catalogue.
    """
    leaf = star.calendar_sale_items.groupBy("month", "channel", "province", "product",
                                            "category").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("line_total").alias("_s"))
    month_totals = leaf.groupBy("month", "product").agg(F.sum("_s").alias("_m"))
    w = Window.partitionBy("month").orderBy(F.col("_m").desc())
    ranks = month_totals.select("month", "product", F.rank().over(w).cast("int").alias("month_rank"))
    return leaf.join(ranks, ["month", "product"]).select(
        "month", "channel", "province", "product", "category", "units",
        F.col("_s").cast("double").alias("item_sales"), "month_rank")


def dashboard_filter_lists(star: Star) -> DataFrame:
    """Filter members for months, channels and provinces, each with the total label."""
    label = star.params.total_label
    months = star.dim_date.select(F.lit("month").alias("filter"),
                                  check_not_label("year_month", label).alias("member")).distinct()
    channels = star.dim_channel.select(F.lit("channel").alias("filter"),
                                       check_not_label("name", label).alias("member"))
    provinces = star.dim_province.select(F.lit("province").alias("filter"),
                                         check_not_label("name", label).alias("member"))
    totals = constant_table(star.spark, 
        [("month", label), ("channel", label), ("province", label)], "filter string, member string")
    return months.unionByName(channels).unionByName(provinces).unionByName(totals)
