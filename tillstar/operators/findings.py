"""Business findings: short aggregations that back the written analysis.

Growth, peaks, shares and mixes over the star.  Every percentage is an exact
ratio of sums rounded half away from zero.  Windows used here run over
already-aggregated rows (months, provinces, channels, devices), so their size
is bounded by the calendar or the catalogue, never by fact volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.columns import (
    check_not_label, div_double, round_ratio, seconds_between, total_or_member, year_month,
)
from tillstar.operators import kpis
from tillstar.operators.facts import distinct_orders, loaded_orders
from tillstar.operators.star import Star

MONEY_SUM = "decimal(22,2)"


def sales_yoy(star: Star, year: int = 2025, last_month: int = 9) -> DataFrame:
    """Sales in months 1..last_month of `year` against the same months a year before."""
    label = star.params.total_label
    ts = F.col("order_timestamp")
    in_months = F.month(ts) <= last_month
    cur = F.when((F.year(ts) == year) & in_months, F.col("total_amount"))
    prior = F.when((F.year(ts) == year - 1) & in_months, F.col("total_amount"))
    orders = star.sale_orders.where(in_months & F.year(ts).isin(year, year - 1))
    aggs = [F.coalesce(F.sum(cur), F.lit(0)).cast(MONEY_SUM).alias("sales_current"),
            F.coalesce(F.sum(prior), F.lit(0)).cast(MONEY_SUM).alias("sales_prior")]
    per_channel = orders.groupBy("channel").agg(*aggs)
    overall = orders.agg(*aggs).select(F.lit(label).alias("channel"), "sales_current",
                                       "sales_prior")
    both = per_channel.unionByName(overall)
    return both.select("channel", "sales_current", "sales_prior",
                       round_ratio(F.col("sales_current") - F.col("sales_prior"),
                                   F.col("sales_prior"), 1, 100).alias("growth_pct"))


def peak_month(star: Star, mart_users_monthly: DataFrame, avg_mau: DataFrame) -> DataFrame:
    """The best sales month against the monthly mean, with its active users."""
    label = star.params.total_label
    monthly = star.calendar_sale_orders.groupBy("month").agg(F.sum("total_amount").alias("s"))
    total = monthly.agg(F.sum("s")).scalar()
    months = monthly.agg(F.count(F.lit(1))).scalar()
    # One row per calendar month: the ordering window is bounded by the calendar.
    ranked = monthly.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("s").desc(), F.col("month").asc())))
    peak = ranked.where(F.col("_r") == 1).select(
        "month", "s", total.alias("tot"), months.alias("n"),
        avg_mau.agg(F.max("avg_mau")).scalar().alias("avg_mau"))
    users = mart_users_monthly.where(F.col("source") == label).select(
        F.col("period").alias("month"), F.col("active_users"))
    out = peak.join(users, "month", "left")
    return out.select(
        "month",
        F.col("s").cast("double").alias("sales"),
        div_double("tot", "n").alias("avg_monthly_sales"),
        round_ratio(F.col("s") * F.col("n") - F.col("tot"), F.col("tot"), 1, 100)
        .alias("sales_vs_avg_pct"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        F.col("avg_mau").alias("avg_monthly_active_users"))


def delivery_vs_nps(star: Star, cube_nps: DataFrame) -> DataFrame:
    """Per month and channel: NPS next to the mean delivery time of that month."""
    label = star.params.total_label
    leaf = cube_nps.where((F.col("month") != label) & (F.col("channel") != label))
    ch = star.channel_names.drop("channel_code")
    deliveries = (star.shipment_view
                  .where((F.col("status") == "DELIVERED") & F.col("shipped_at").isNotNull()
                         & F.col("delivered_at").isNotNull())
                  .join(ch, "channel_key")
                  .withColumn("month", star.month_of("delivered_date_key"))
                  .withColumn("secs", seconds_between("shipped_at", "delivered_at"))
                  .groupBy("month", "channel")
                  .agg(F.sum("secs").alias("secs"), F.count(F.lit(1)).alias("n")))
    return leaf.join(deliveries, ["month", "channel"], "left").select(
        "month", "channel", "responses",
        round_ratio(F.col("promoters") - F.col("detractors"), F.col("responses"), 1, 100)
        .alias("nps"),
        round_ratio(F.col("secs"), F.col("n") * 86400, 1).alias("avg_delivery_days"))


def payment_failures(star: Star) -> DataFrame:
    """Cancellation and failed-payment rates by channel and method, with subtotals."""
    label = star.params.total_label
    failed = star.payment_view.groupBy("order_id").agg(
        F.max(F.col("status") == "FAILED").alias("_failed"))
    st = star.dim_order_status.select("status_key", F.col("status").alias("_status"))
    orders = (star.named_orders.withColumn("method", F.col("method_name")).join(st, "status_key")
              .join(failed, "order_id", "left"))
    agg = orders.rollup("channel", "method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_status") == "CANCELLED").alias("_c"),
        F.count_if(F.coalesce(F.col("_failed"), F.lit(False))).alias("_f"),
        F.grouping("channel").alias("_gc"), F.grouping("method").alias("_gm"))
    return agg.select(total_or_member("channel", "_gc", label).alias("channel"),
                      total_or_member("method", "_gm", label).alias("method"),
                      "orders",
                      round_ratio("_c", "orders", 1, 100).alias("cancelled_pct"),
                      round_ratio("_f", "orders", 1, 100).alias("failed_payment_pct"))


def sales_share(star: Star) -> DataFrame:
    """Share of sales and ticket per province and per channel."""
    def by(col, name):
        agg = star.sale_orders.groupBy(col).agg(F.sum("total_amount").cast(MONEY_SUM).alias("sales"),
                                                F.count(F.lit(1)).alias("orders"))
        total = F.sum("sales").over(Window.partitionBy(F.lit(name)))
        return agg.select(F.lit(name).alias("by"), F.col(col).alias("member"), "sales", "orders",
                          round_ratio(F.col("sales"), total, 1, 100).alias("share_pct"),
                          div_double("sales", "orders").alias("avg_ticket"))
    return by("province", "province").unionByName(by("channel", "channel"))


def product_months_won(star: Star) -> DataFrame:
    """Per product name: units, item sales and months ranked first."""
    totals = star.calendar_sale_items.groupBy("product").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast(MONEY_SUM).alias("item_sales"))
    won = (kpis.product_rank_by_month(star).where(F.col("rank") == 1)
           .groupBy("product").agg(F.count(F.lit(1)).alias("months_won")))
    return totals.join(won, "product", "left").select(
        "product", "units", "item_sales",
        F.coalesce("months_won", F.lit(0)).cast("bigint").alias("months_won"))


def repeat_customer_rate(star: Star) -> DataFrame:
    """Share of identified buyers with two or more sale orders.

    Whether a buyer is a known customer needs no surrogate key, only a match,
    and orders are counted per customer before they meet the customers.
    """
    src = star.src
    orders = loaded_orders(src.sales_order, src.payment, src.postal_address, star.dim_province,
                           star.dim_channel, star.dim_order_status, retail_store=src.retail_store)
    per = (orders.where("is_sale").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
           .join(src.customer_account.select("customer_id"), "customer_id", "left_semi"))
    agg = per.agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
    return agg.select("buyers", "repeat_buyers",
                      round_ratio("repeat_buyers", "buyers", 1, 100).alias("repeat_rate_pct"))


def traffic_mix(star: Star) -> DataFrame:
    """Session share per device and the anonymous share, plus the total row.

    Sessions are read once; the total comes from the few device rows.
    """
    label = star.params.total_label
    s = star.calendar_sessions
    aggs = [F.count(F.lit(1)).alias("sessions"),
            F.count_if(~F.col("is_logged_in")).alias("_anon")]
    per = s.groupBy(check_not_label("device", label).alias("device")).agg(*aggs)
    both = per.select(F.explode(F.array("device", F.lit(label))).alias("device"), "sessions", "_anon") \
        .groupBy("device").agg(F.sum("sessions").alias("sessions"), F.sum("_anon").alias("_anon"))
    # One row per device: a window over all of them is small.
    both = both.withColumn("_all", F.max("sessions").over(Window.partitionBy(F.lit(1))))
    return both.select("device", "sessions",
                       round_ratio(F.col("sessions"), F.col("_all"), 1, 100).alias("share_pct"),
                       round_ratio("_anon", "sessions", 1, 100).alias("anonymous_pct"))


def weekend_share(star: Star) -> DataFrame:
    """Share of calendar sales made on Saturdays and Sundays."""
    o = star.calendar_sale_orders
    weekend = F.weekday("order_timestamp") >= 5
    agg = o.agg(F.sum(F.when(weekend, F.col("total_amount")).otherwise(F.lit(0)))
                .cast(MONEY_SUM).alias("weekend_sales"),
                F.sum("total_amount").cast(MONEY_SUM).alias("total_sales"))
    return agg.select("weekend_sales", "total_sales",
                      round_ratio("weekend_sales", "total_sales", 1, 100).alias("weekend_share_pct"))


def revenue_composition(star: Star) -> DataFrame:
    """Net sales, tax and shipping as shares of total sales."""
    agg = star.order_view.where(F.col("is_sale")).agg(
        F.sum("subtotal").alias("net_sales"), F.sum("tax_amount").alias("tax"),
        F.sum("shipping_fee").alias("shipping"), F.sum("total_amount").alias("sales"))
    parts = F.explode(F.array(*[F.struct(F.lit(c).alias("component"),
                                         F.col(c).cast(MONEY_SUM).alias("amount"))
                                for c in ("net_sales", "tax", "shipping")]))
    return agg.select(parts.alias("p"), "sales").select(
        "p.component", "p.amount", round_ratio(F.col("p.amount"), F.col("sales"), 2, 100)
        .alias("share_pct"))


def distinct_overcount(mart_users_daily: DataFrame, cube_users: DataFrame,
                       total_label: str) -> DataFrame:
    """Sum of daily distinct users against the true distinct count of the period."""
    daily = mart_users_daily.where(F.col("source") == total_label).agg(
        F.coalesce(F.sum("active_users"), F.lit(0)).cast("bigint")).scalar()
    distinct = cube_users.where((F.col("month") == total_label) & (F.col("source") == total_label)) \
        .agg(F.coalesce(F.max("active_users"), F.lit(0)).cast("bigint")).scalar()
    spark = mart_users_daily.sparkSession
    return spark.range(1).select(daily.alias("sum_daily_active_users"),
                                 distinct.alias("distinct_active_users")) \
        .select("sum_daily_active_users", "distinct_active_users",
                div_double("sum_daily_active_users", "distinct_active_users")
                .alias("overcount_ratio"))


def sales_by_store(star: Star) -> DataFrame:
    """Monthly sale orders, sales and ticket of each physical store."""
    stores = star.dim_store.where(F.col("store_id").isNotNull()).select(
        "store_id", F.col("name").alias("store"))
    agg = (star.calendar_sale_orders.where(F.col("store_id").isNotNull())
           .join(stores, "store_id")
           .groupBy("month", "store").agg(F.count(F.lit(1)).alias("orders"),
                                          F.sum("total_amount").cast(MONEY_SUM).alias("sales")))
    return agg.select("month", "store", "orders", "sales",
                      div_double("sales", "orders").alias("avg_ticket"))


def dispatch_on_time(star: Star, dispatch: DataFrame) -> DataFrame:
    """Share of paid online orders shipped by their dispatch due date, per month.

    `dispatch` holds (payment_id, order_id, dispatch_date); an order settled
    more than once is due on its earliest dispatch date.  Months follow the
    due date; orders not yet shipped count as late.  Cancelled orders are never
    shipped and orders due on or after the day of the extract may still be, so
    neither is judged.
    """
    open_orders = star.src.sales_order.where(F.upper(F.trim("status")) != "CANCELLED").select("order_id")
    due = (dispatch.groupBy("order_id").agg(F.min("dispatch_date").alias("due"))
           .where(F.col("due") < F.lit(str(star.params.snapshot)[:10]).cast("date"))
           .join(open_orders, "order_id", "left_semi"))
    shipped = star.src.shipment.groupBy("order_id").agg(
        F.min(F.to_date("shipped_at")).alias("shipped_day"))
    judged = due.join(shipped, "order_id", "left").withColumn(
        "on_time", F.coalesce(F.col("shipped_day") <= F.col("due"), F.lit(False)))
    agg = judged.groupBy(F.date_format("due", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("on_time").alias("on_time"))
    return agg.select("month", "orders", "on_time",
                      round_ratio("on_time", "orders", 1, 100).alias("on_time_pct"))


def carrier_delivery_time(star: Star, late_after_days: int = 7) -> DataFrame:
    """Deliveries per carrier and month: average days on the way and share that came late.

    Days run from dispatch to delivery.  A delivery is late when it comes more
    than `late_after_days` after the order was placed.  Months follow the
    delivery, and carriers are told apart exactly as stored.
    """
    placed = distinct_orders(star.src.sales_order).select("order_id", "order_date")
    late = seconds_between("order_date", "delivered_at") > late_after_days * 86_400
    delivered = star.fact_shipment.where((F.col("status") == "DELIVERED") & F.col("delivered_at").isNotNull())
    agg = delivered.join(placed, "order_id").groupBy(year_month("delivered_at").alias("month"), "carrier").agg(
        F.count(F.lit(1)).alias("shipments"), F.avg("delivery_days").alias("avg_days"), F.count_if(late).alias("late"))
    return agg.select("month", "carrier", "shipments", "avg_days",
                      div_double(F.col("late") * 100, "shipments").alias("late_pct"))
