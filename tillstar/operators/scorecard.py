"""Monthly KPI scorecard computed straight from the sources.

It deliberately bypasses the star (no dimension lookups, no load filters),
so comparing it with the star's KPIs catches load errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.config import Params
from tillstar.functions.columns import div_double, year_month
from tillstar.sources.reader import Sources


def monthly_scorecard(src: Sources, params: Params) -> DataFrame:
    sale_status = F.col("status").isin(*params.sale_statuses)
    orders = src.sales_order.where(sale_status).dropDuplicates(["order_id"]).select(
        "order_id", year_month("order_date").alias("month"), "total_amount")
    per_month_orders = orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales"))
    scores = src.nps_response.groupBy(year_month("responded_at").alias("month")).agg(
        F.count(F.lit(1)).alias("_r"), F.count_if(F.col("score") >= 9).alias("_p"),
        F.count_if(F.col("score") <= 6).alias("_d"))
    sessions = src.web_session.groupBy(year_month("started_at").alias("month")).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous_sessions"))
    names = src.product.select("product_id", F.col("name").alias("product"))
    product_sales = (src.sales_order_item.select("order_id", "product_id", "line_total")
                     .join(orders.select("order_id", "month"), "order_id")
                     .join(names, "product_id")
                     .groupBy("month", "product").agg(F.sum("line_total").alias("_s")))
    # Largest item sales first, then the smallest name: an aggregate, not a window.
    top = product_sales.groupBy("month").agg(
        F.min_by("product", F.struct((-F.col("_s")).alias("neg"), F.col("product")))
        .alias("top_product"))
    months = per_month_orders.join(scores, "month", "full")
    out = months.join(sessions, "month", "left").join(top, "month", "left")
    return out.select(
        "month",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("sales", F.lit(0)).cast("decimal(22,2)").alias("sales"),
        F.coalesce(div_double("sales", "orders"), F.lit(0.0)).alias("avg_ticket"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("anonymous_sessions", F.lit(0)).cast("bigint").alias("anonymous_sessions"),
        F.coalesce(div_double((F.col("_p") - F.col("_d")) * 100, F.col("_r")), F.lit(0.0))
        .alias("nps"),
        F.coalesce("top_product", F.lit("-")).alias("top_product"),
    )
