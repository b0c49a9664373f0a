"""Reconciliation: sources against the warehouse, marts against cubes.

Each report is a handful of aggregates combined with unions or one-row
joins; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import round_ratio
from tillstar.operators.star import Star

# Source table and the star view holding exactly the rows of its fact.
FACT_SOURCES = (
    ("sales_order", "order_view"),
    ("sales_order_item", "item_view"),
    ("payment", "payment_view"),
    ("shipment", "shipment_view"),
    ("web_session", "session_view"),
    ("nps_response", "answer_view"),
)


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def recon_row_counts(star: Star) -> DataFrame:
    """Source rows (repeats included) next to the rows of the fact loaded from them."""
    frames = []
    one = star.spark.range(1)
    for source, fact in FACT_SOURCES:
        src = _count(star.src[source], "source_rows")
        wh = _count(getattr(star, fact), "warehouse_rows")
        frames.append(one.select(F.lit(source).alias("table"),
                                 src.scalar().alias("source_rows"),
                                 wh.scalar().alias("warehouse_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def recon_amounts(star: Star) -> DataFrame:
    """Money in the sources minus money in the warehouse, for orders and lines."""
    def total(df, c):
        return df.agg(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)")).scalar()
    order_diff = total(star.src.sales_order, "total_amount") - total(star.order_view,
                                                                       "total_amount")
    item_diff = total(star.src.sales_order_item, "line_total") - total(star.item_view,
                                                                         "line_total")
    return star.spark.range(1).select(order_diff.cast("decimal(23,2)").alias("order_diff"),
                                      item_diff.cast("decimal(23,2)").alias("item_diff"))


def recon_order_balance(star: Star) -> DataFrame:
    """Orders whose subtotal differs from their lines, or whose total does not add up."""
    tol = star.params.money_tolerance
    lines = star.item_view.groupBy("order_id").agg(F.sum("line_total").alias("lines"))
    orders = star.order_view.select("order_id", "subtotal", "tax_amount", "shipping_fee",
                                          "total_amount")
    with_lines = orders.join(lines, "order_id", "left")
    bad_sub = F.col("lines").isNotNull() & (F.abs(F.col("subtotal") - F.col("lines")) > tol)
    bad_tot = F.abs(F.col("total_amount") - (F.col("subtotal") + F.col("tax_amount")
                                             + F.col("shipping_fee"))) > tol
    return with_lines.agg(F.count_if(bad_sub).alias("bad_subtotals"),
                          F.count_if(bad_tot).alias("bad_totals"))


def orders_by_status(star: Star) -> DataFrame:
    st = star.dim_order_status.select("status_key", "status", F.col("is_sale").alias("_s"))
    return (star.order_view.drop("is_sale").join(st, "status_key")
            .groupBy("status", F.col("_s").alias("is_sale"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("amount")))


def recon_unknown_members(star: Star) -> DataFrame:
    def n(df, c, case):
        return df.agg(F.count_if(F.col(c) == -1).alias("rows")).select(
            F.lit(case).alias("case"), F.col("rows").cast("bigint").alias("rows"))
    return (n(star.fact_sales_order, "store_key", "orders without store")
            .unionByName(n(star.fact_web_session, "customer_key", "anonymous web sessions"))
            .unionByName(n(star.fact_nps, "customer_key", "anonymous NPS")))


def recon_mart_sales(mart_ticket_monthly: DataFrame) -> DataFrame:
    """Headline sales, orders and ticket rolled up from the monthly ticket mart."""
    agg = mart_ticket_monthly.agg(F.sum("sales").alias("sales"),
                                  F.sum("orders").cast("bigint").alias("orders"))
    return agg.select("sales", "orders", F.when(F.col("orders") > 0, F.round(
        F.col("sales") / F.col("orders"), 2)).alias("avg_ticket"))


def recon_mart_nps(mart_nps_monthly: DataFrame, total_label: str) -> DataFrame:
    """Whole-period NPS from the stored monthly counts, total rows left out."""
    agg = mart_nps_monthly.where(F.col("channel") != total_label).agg(
        F.sum("promoters").alias("p"), F.sum("detractors").alias("d"),
        F.sum("responses").alias("r"))
    return agg.select(round_ratio(F.col("p") - F.col("d"), F.col("r"), 1, 100).alias("nps"))


def recon_cube_totals(cube_sales: DataFrame, cube_nps: DataFrame, cube_users: DataFrame,
                      cube_products: DataFrame, total_label: str) -> DataFrame:
    """The grand-total cells of the four cubes as (metric, value) rows."""
    def grand(df, dims):
        cond = F.lit(True)
        for d in dims:
            cond = cond & (F.col(d) == total_label)
        return df.where(cond)

    def rows(df, pairs):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value"))
            for name, expr in pairs])).alias("r")).select("r.metric", "r.value")

    s = grand(cube_sales, ["month", "channel", "province"])
    sales_rows = rows(s, [
        ("sales", F.col("sales")), ("orders", F.col("orders")),
        ("avg_ticket", F.round(F.col("avg_ticket"), 2)), ("net_sales", F.col("net_sales")),
        ("tax", F.col("tax")), ("shipping", F.col("shipping"))])
    n = grand(cube_nps, ["month", "channel"])
    nps_rows = rows(n, [("responses", F.col("responses")),
                        ("nps", round_ratio(F.col("promoters") - F.col("detractors"),
                                            F.col("responses"), 1, 100))])
    u = grand(cube_users, ["month", "source"])
    user_rows = rows(u, [("active_users", F.col("active_users")), ("sessions", F.col("sessions"))])
    p = grand(cube_products, ["month", "channel", "province"])
    product_rows = p.groupBy("product").agg(F.sum("units").alias("u")).select(
        F.concat(F.lit("units:"), F.col("product")).alias("metric"),
        F.col("u").cast("double").alias("value"))
    return sales_rows.unionByName(nps_rows).unionByName(user_rows).unionByName(product_rows)


def recon_table_diff(cube_sales: DataFrame, mart_ticket_monthly: DataFrame,
                     total_label: str) -> DataFrame:
    """Rows of the cube's leaf cells missing from the mart, and the reverse."""
    cols = ["month", "channel", "province", "orders", "sales"]
    a = cube_sales.where((F.col("month") != total_label) & (F.col("channel") != total_label)
                         & (F.col("province") != total_label)).select(*cols)
    b = mart_ticket_monthly.select(*cols)
    return (a.subtract(b).select(F.lit("cube").alias("side"), *cols)
            .unionByName(b.subtract(a).select(F.lit("mart").alias("side"), *cols)))
