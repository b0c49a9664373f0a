"""What customers do over time: profiles, returning buyers and the visits that led to orders.

Activity is summed per customer id before it meets the accounts.  A shared
account with many orders or visits is then one row, not a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.config import TRAFFIC_SOURCE_LABELS
from tillstar.functions.columns import div_double, map_label, year_month
from tillstar.functions.intervals import latest_cover
from tillstar.operators.dimensions import traffic_columns
from tillstar.operators.facts import nps_category
from tillstar.operators.star import Star

MONEY_SUM = "decimal(22,2)"
UNATTRIBUTED = "unattributed"
NO_PURCHASE = "none"


def _count(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)


def customer_profile(star: Star) -> DataFrame:
    """One row per customer with purchases, visits and survey answers of all their accounts.

    Accounts are one customer if their emails agree but for case and blanks
    around them; an account without an email is its own.  The customer goes by
    the smallest account id.  Activity of unknown customers counts for nobody.
    """
    src = star.src
    orders = star.loaded_orders.where("is_sale").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales"),
        F.min("order_date").alias("first_order_at"), F.max("order_date").alias("last_order_at"))
    visits = src.web_session.where(F.col("customer_id").isNotNull()).dropDuplicates(["session_id"]).groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("sessions"), F.max("started_at").alias("last_session_at"))
    answers = src.nps_response.where(F.col("customer_id").isNotNull()).join(
        F.broadcast(star.dim_channel.select("channel_id")), "channel_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("responses"), F.max(F.struct("responded_at", "nps_id", "score")).alias("last"))
    email = F.lower(F.trim("email"))
    # Accounts without an email are told apart by their id.
    same = F.when(email == "", F.col("customer_id").cast("string")).otherwise(email)
    accounts = src.customer_account.select("customer_id", (email == "").alias("alone"), same.alias("same"))
    for activity in (orders, visits, answers):
        accounts = accounts.join(activity, "customer_id", "left")
    merged = accounts.groupBy("alone", "same").agg(
        F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("accounts"), _count("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM).alias("sales"), F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"), _count("sessions"), F.max("last_session_at").alias("last_session_at"),
        _count("responses"), F.max("last").alias("last"))
    return merged.drop("alone", "same").withColumn("last_score", F.col("last.score")).drop("last")


def cohort_retention(star: Star) -> DataFrame:
    """Buyers grouped by the month of their first purchase and followed month by month.

    Windows hold the active months of one customer or of one cohort, so the
    calendar bounds them.
    """
    orders = star.loaded_orders.where(F.col("is_sale") & star.in_period("order_date"))
    monthly = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("sales")).join(
        star.src.customer_account.select("customer_id"), "customer_id", "left_semi")
    first = F.min("month").over(Window.partitionBy("customer_id"))
    followed = monthly.withColumn("first", first).groupBy(
        "first", F.months_between("month", "first").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("sales").cast(MONEY_SUM).alias("sales"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    return followed.withColumn("cohort_size", size).select(
        year_month("first").alias("cohort"), "months_since", "cohort_size", "customers", "orders", "sales",
        div_double(F.col("customers") * 100, "cohort_size").alias("retention_pct"))


def sales_by_traffic_source(star: Star) -> DataFrame:
    """Monthly online sales by the traffic source of the visit in which they were placed.

    An order belongs to the latest visit of its customer that was open at the
    time.  Orders placed outside all visits are 'unattributed', so each month
    adds up to its online sales.
    """
    online = F.broadcast(star.dim_channel.where("code = 'ONLINE'").select("channel_id"))
    orders = star.loaded_orders.where(F.col("is_sale") & star.in_period("order_date")).join(online, "channel_id").select(
        "order_id", "customer_id", "order_date", "total_amount")
    still_open = F.lit(str(star.params.period_end)).cast("timestamp_ntz")
    visits = star.src.web_session.select(
        "session_id", "customer_id", "started_at", F.coalesce("ended_at", still_open).alias("ended_at"),
        map_label(traffic_columns()[0], TRAFFIC_SOURCE_LABELS).alias("source_name"))
    placed = latest_cover(orders, visits, "customer_id", "order_id", "order_date", "started_at", "ended_at", "session_id", "source_name")
    return placed.groupBy(
        year_month("order_date").alias("month"), F.coalesce("cover.source_name", F.lit(UNATTRIBUTED)).alias("source")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("sales"))


def nps_by_experience(star: Star, after_delivery_days: int = 7, after_store_sale_days: int = 1) -> DataFrame:
    """Net Promoter Score by delivery time, carrier, province and order status of the purchase asked about.

    An answer is about the latest purchase of its customer in its channel whose
    survey had gone out by then.  Answers without one count under 'none', so
    each factor adds up to all answers.

    Answers and purchases are first reduced to one row per customer, channel and
    day.  A shared account is then no longer than the calendar, however many
    answers it gave.
    """
    parcels = star.src.shipment.groupBy("order_id").agg(
        F.max(F.struct("delivered_at", "shipment_id", "carrier")).alias("parcel"))
    delivered_on, ordered_on = F.to_date("parcel.delivered_at"), F.to_date("order_date")
    survey_day = F.when(F.col("parcel").isNull(), F.date_add(ordered_on, after_store_sale_days)).otherwise(
        F.date_add(delivered_on, after_delivery_days))
    who = ["channel_id", "customer_id"]
    purchases = (star.loaded_orders.where(F.col("status").isin("FULFILLED", "REFUNDED"))
                 .join(parcels, "order_id", "left").join(star.province_names, "province_key")
                 .select(*who, survey_day.alias("day"), F.struct(
                     "order_id", F.date_diff(delivered_on, ordered_on).cast("string").alias("delivery_days"),
                     F.col("parcel.carrier").alias("carrier"), "province", "status").alias("purchase"))
                 .where("day IS NOT NULL AND customer_id IS NOT NULL").groupBy(*who, "day").agg(F.max("purchase").alias("purchase")))
    category = lambda name: F.count_if(F.col("category") == name)
    answers = (star.src.nps_response.join(F.broadcast(star.dim_channel.select("channel_id")), "channel_id")
               .select(*who, F.to_date("responded_at").alias("day"), nps_category().alias("category"))
               .groupBy(*who, "day").agg(F.count("*").alias("responses"), category("PROMOTER").alias("promoters"),
                                         category("DETRACTOR").alias("detractors")))
    so_far = Window.partitionBy(*who).orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    matched = answers.unionByName(purchases, allowMissingColumns=True).withColumn(
        "purchase", F.last("purchase", ignorenulls=True).over(so_far)).where("responses IS NOT NULL")
    factors = F.array(*(F.struct(F.lit(f).alias("factor"), F.coalesce(F.col("purchase")[f], F.lit(NO_PURCHASE)).alias("value"))
                        for f in ("delivery_days", "carrier", "province", "status")))
    counts = ("responses", "promoters", "detractors")
    return matched.select(F.explode(factors).alias("of"), *counts).groupBy("of.factor", "of.value").agg(
        *(F.sum(c).alias(c) for c in counts)).withColumn(
        "nps", div_double((F.col("promoters") - F.col("detractors")) * 100, "responses"))
