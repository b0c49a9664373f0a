"""Headline KPI queries over the star.

A sale is an order whose status counts as a sale (PAID, FULFILLED); refunds
are excluded, not netted.  Ratios are always sums divided by counts, never
averages of averages.  Percentages are rounded half away from zero with exact
arithmetic (`round_ratio`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.columns import div_double, round_ratio, seconds_between
from tillstar.functions.keys import spread
from tillstar.operators.star import Star

SUM_MONEY = "decimal(22,2)"


def _money_sum(c: str, alias: str | None = None):
    return F.sum(c).cast(SUM_MONEY).alias(alias or c)


def sales_total(star: Star) -> DataFrame:
    """Sales, order count and average ticket over all sale orders."""
    agg = star.order_view.where(F.col("is_sale")).agg(
        _money_sum("total_amount", "sales"), F.count(F.lit(1)).alias("orders"))
    return agg.select("sales", "orders", div_double("sales", "orders").alias("avg_ticket"))


def sales_by_month_channel(star: Star) -> DataFrame:
    """Monthly sales per channel (calendar months only)."""
    return (star.calendar_sale_orders.groupBy("month", "channel")
            .agg(_money_sum("total_amount", "sales")))


def ticket_by_channel(star: Star) -> DataFrame:
    agg = star.sale_orders.groupBy("channel").agg(
        F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select("channel", div_double("s", "n").alias("avg_ticket"))


def active_users_by_month(star: Star) -> DataFrame:
    """Exact distinct active users, logged-in customers and sessions per month."""
    return _sessions_by_customer(star, ["month"]).groupBy("month").agg(
        (F.count("customer") + F.sum("visitors")).alias("active_users"),
        F.count("customer").alias("logged_in_customers"),
        F.sum("n").alias("sessions"),
    )


def _sessions_by_customer(star: Star, dims) -> DataFrame:
    """(*dims, customer, n, visitors): sessions of each customer in each cell of `dims`.

    A session without a customer is a user of its own, so nobody has to be
    told apart there: those of a cell are one row without a customer, which
    counts them as `visitors`.  Customers go by the number in their user key,
    which is faster to group and sort than the text.
    """
    user, logged_in = F.col("active_user_key"), F.col("is_logged_in")
    return star.calendar_sessions.groupBy(*dims, F.when(logged_in, F.substring(user, 2, 20).cast("bigint")).alias("customer")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(~logged_in, user)).alias("visitors"))


def users_column(dims) -> str:
    """Name of the column of `user_cells` that adds up to the distinct users of cells of `dims`."""
    return "_".join(["users", *dims])


def user_cells(star: Star, dims, totals) -> DataFrame:
    """One row per cell of `dims` with its sessions and additive counts of distinct users.

    For each subset of `dims` in `totals`, a user is counted only in the first
    of their cells that share the subset's values.  So the counts of any such
    cells add up to their distinct users, and totals need no user ids.  Each
    user's cells meet in one of many small partitions, which keeps a task's
    memory low however many users there are.
    """
    user = "customer"
    cells = spread(_sessions_by_customer(star, dims), user, rows=star.session_rows)
    counts = []
    for subset in totals:
        name = users_column(subset)
        place = F.row_number().over(Window.partitionBy(user, *subset).orderBy(*dims)) if len(subset) < len(dims) else F.lit(1)
        cells = cells.withColumn(name, place)
        customers = F.count_if((F.col(name) == 1) & F.col(user).isNotNull())
        counts.append((customers + F.sum("visitors")).alias(name))
    return cells.groupBy(*dims).agg(F.sum("n").alias("sessions"), *counts)


def nps_counts():
    cat = F.col("nps_category")
    return [
        F.count(F.lit(1)).alias("responses"),
        F.count_if(cat == "PROMOTER").alias("promoters"),
        F.count_if(cat == "PASSIVE").alias("passives"),
        F.count_if(cat == "DETRACTOR").alias("detractors"),
    ]


def nps_rounded(places: int = 1):
    return round_ratio(F.col("promoters") - F.col("detractors"), F.col("responses"), places,
                       scale=100)


def nps_unrounded():
    return div_double((F.col("promoters") - F.col("detractors")) * 100, F.col("responses"))


def nps_by_month(star: Star) -> DataFrame:
    agg = star.calendar_nps.groupBy("month").agg(*nps_counts())
    return agg.select("month", "responses", nps_rounded().alias("nps"))


def nps_by_channel(star: Star) -> DataFrame:
    ch = star.channel_names.drop("channel_code")
    agg = star.answer_view.join(ch, "channel_key").groupBy("channel").agg(*nps_counts())
    return agg.select("channel", "responses", nps_rounded().alias("nps"))


def nps_total(star: Star) -> DataFrame:
    agg = star.answer_view.where(star.in_period("responded_at")).agg(*nps_counts())
    return agg.select(nps_rounded().alias("nps"), "responses")


def sales_by_province(star: Star) -> DataFrame:
    return star.sale_orders.groupBy("province").agg(
        _money_sum("total_amount", "sales"), F.count(F.lit(1)).alias("orders"))


def product_month_sales(star: Star) -> DataFrame:
    """(month, product name, item_sales decimal, units) over sale lines in the calendar."""
    return star.calendar_sale_items.groupBy("month", "product").agg(
        _money_sum("line_total", "item_sales"), F.sum("quantity").alias("units"))


def product_rank_by_month(star: Star) -> DataFrame:
    """Products ranked by item sales within each month; ties share a rank.

    The window is partitioned by month and holds at most one row per product
    name, so its size is bounded by the catalogue, not by sales volume.
    """
    sums = product_month_sales(star)
    w = Window.partitionBy("month").orderBy(F.col("item_sales").desc())
    return sums.select("month", "product", "item_sales",
                       F.rank().over(w).cast("int").alias("rank"))


def web_conversion(star: Star) -> DataFrame:
    """Online sale orders per hundred sessions, per month present on both sides."""
    sessions = star.calendar_sessions.groupBy("month").agg(F.count(F.lit(1)).alias("sessions"))
    online = (star.calendar_sale_orders.where(F.col("channel_code") == "ONLINE")
              .groupBy("month").agg(F.count(F.lit(1)).alias("online_orders")))
    return sessions.join(online, "month").select(
        "month", "sessions", "online_orders",
        round_ratio(F.col("online_orders"), F.col("sessions"), 2, scale=100)
        .alias("conversion_pct"))


def cancel_refund_rates(star: Star) -> DataFrame:
    st = star.dim_order_status.select("status_key", "status")
    agg = star.named_orders.join(st, "status_key").groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "CANCELLED").alias("c"),
        F.count_if(F.col("status") == "REFUNDED").alias("r"))
    return agg.select("channel", round_ratio("c", "n", 1, 100).alias("cancelled_pct"),
                      round_ratio("r", "n", 1, 100).alias("refunded_pct"))


def delivery_time_by_province(star: Star) -> DataFrame:
    """Average delivery days per province over delivered shipments.

    The mean is taken over whole seconds and rounded exactly, so it never
    depends on floating-point summation order.
    """
    pr = star.province_names.drop("province_code")
    sh = star.shipment_view.where(F.col("status") == "DELIVERED").withColumn(
        "secs", seconds_between("shipped_at", "delivered_at"))
    agg = sh.join(pr, "province_key").groupBy("province").agg(
        F.sum("secs").alias("secs"), F.count("secs").alias("n_days"),
        F.count(F.lit(1)).alias("shipments"))
    return agg.select("province",
                      round_ratio(F.col("secs"), F.col("n_days") * 86400, 1).alias("avg_days"),
                      "shipments")


def sales_by_payment_method(star: Star) -> DataFrame:
    return star.sale_orders.groupBy(F.col("method_name").alias("method")).agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("total_amount", "sales"))


def _breakdown_aggs():
    return [_money_sum("subtotal", "net_sales"), _money_sum("tax_amount", "tax"),
            _money_sum("shipping_fee", "shipping"), _money_sum("total_amount", "sales")]


def _with_difference(df: DataFrame, *keys) -> DataFrame:
    diff = (F.col("sales") - F.col("net_sales") - F.col("tax") - F.col("shipping")) \
        .cast("decimal(23,2)")
    return df.select(*keys, "net_sales", "tax", "shipping", "sales", diff.alias("difference"))


def tax_breakdown_total(star: Star) -> DataFrame:
    agg = star.order_view.where(F.col("is_sale")).agg(*_breakdown_aggs())
    return _with_difference(agg)


def tax_breakdown_by_channel(star: Star) -> DataFrame:
    return _with_difference(star.sale_orders.groupBy("channel").agg(*_breakdown_aggs()), "channel")


def tax_breakdown_by_month(star: Star) -> DataFrame:
    return _with_difference(star.calendar_sale_orders.groupBy("month").agg(*_breakdown_aggs()),
                            "month")


def ticket_gross_net(star: Star) -> DataFrame:
    agg = star.sale_orders.groupBy("channel").agg(
        F.sum("total_amount").alias("g"), F.sum("subtotal").alias("s"),
        F.count(F.lit(1)).alias("n"))
    return agg.select("channel", div_double("g", "n").alias("gross_ticket"),
                      div_double("s", "n").alias("net_ticket"))


def avg_monthly_active_users(mart_active_users_monthly: DataFrame, total_label: str) -> DataFrame:
    return mart_active_users_monthly.where(F.col("source") == total_label).agg(
        F.avg(F.col("active_users").cast("double")).alias("avg_mau"))


def latest_product_ranks(mart_product_rank_monthly: DataFrame, n: int = 6) -> DataFrame:
    """First n (month, product) rows by month descending, rank, product.

    A top-k report: Spark plans it as TakeOrderedAndProject, keeping only n
    rows per task.
    """
    agg = mart_product_rank_monthly.groupBy("month", "product").agg(
        F.sum("item_sales").alias("s"), F.min("month_rank").alias("rank"))
    return (agg.select("month", "product", F.round(F.col("s"), 0).cast("bigint").alias("item_sales"),
                       F.col("rank").cast("int").alias("rank"))
            .orderBy(F.col("month").desc(), F.col("rank").asc(), F.col("product").asc())
            .limit(n))


def product_catalog(star: Star) -> DataFrame:
    return star.dim_product.select("product_key", "name", "category", "family", "list_price")
