"""Deterministic business rules of the retailer, as table operators.

Calendar flags, business-day arithmetic, order pricing, dispatch and survey
dates, order status at a point in time, and dormant customers.  They apply
the same rules the business uses to the extracts, so their results can be
compared against what was recorded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.config import Params
from tillstar.functions import calendar as cal
from tillstar.operators.facts import distinct_orders
from tillstar.operators.quality import orders_with_carry_out, tariff_of, ts
from tillstar.sources.reader import Sources


def commercial_calendar(spark: SparkSession, params: Params) -> DataFrame:
    """Each day of the period with business-day, newsletter, campaign and gift flags."""
    d = F.col("date")
    name, discount, free = cal.campaign_of(d, params)
    return cal.period_days(spark, params).select(
        "date",
        cal.is_business_day(d, params).alias("is_business_day"),
        cal.is_newsletter_day(d).alias("newsletter_day"),
        name.alias("campaign"),
        discount.alias("promo_discount"),
        free.alias("free_shipping"),
        cal.gift_window(d, params).alias("gift_window"),
    )


def add_business_days(src: Sources, params: Params, n: int = 3) -> DataFrame:
    """Due date n business days after each order's date."""
    orders = src.sales_order.select("order_id", F.to_date("order_date").alias("order_day")) \
        .dropDuplicates(["order_id"])
    return orders.withColumn("due_date", cal.business_days_after(F.col("order_day"), n, params))


def dispatch_day(paid_at: Column, params: Params, cutoff_hour: int = 13) -> Column:
    """The day of payment if that is a business day and early enough, else the next business day."""
    day = F.to_date(paid_at)
    same_day = cal.is_business_day(day, params) & (F.hour(paid_at) < cutoff_hour)
    return F.when(same_day, day).otherwise(cal.business_days_after(day, 1, params))


def dispatch_due_date(src: Sources, params: Params, cutoff_hour: int = 13) -> DataFrame:
    """Dispatch day of each settled payment of an online order."""
    online = src.sales_order.where(F.col("channel_id") == 1).select("order_id").distinct()
    pays = src.payment.where(F.col("paid_at").isNotNull()).join(online, "order_id", "left_semi") \
        .select("payment_id", "order_id", "paid_at")
    return pays.select("payment_id", "order_id",
                       dispatch_day(F.col("paid_at"), params, cutoff_hour).alias("dispatch_date"))


def price_orders(src: Sources, params: Params) -> DataFrame:
    """Recompute subtotal, tax, shipping fee and total of each order from its lines.

    Only orders that can owe a tariff are joined to their address; store and
    carry-out orders (which share a handful of store addresses and would skew
    that join) never enter it.
    """
    lines = src.sales_order_item.groupBy("order_id").agg(F.sum("line_total").alias("_lines"))
    orders = orders_with_carry_out(src).join(lines, "order_id", "left")
    subtotal = F.coalesce(F.col("_lines"), F.lit(0)).cast("decimal(22,2)")
    orders = orders.withColumn("subtotal", subtotal).withColumn(
        "tax", F.round(F.col("subtotal") * F.lit(params.tax_rate), 2).cast("decimal(22,2)"))
    free = ((F.col("channel_id") == 2) | F.col("carry_out")
            | (F.col("subtotal") >= F.lit(params.free_shipping_from))
            | cal.is_free_shipping_day(F.to_date("order_date"), params))
    zero_fee = orders.where(free).withColumn("shipping_fee", F.lit(0).cast("decimal(12,2)"))
    addr = src.postal_address.select(F.col("address_id").alias("shipping_address_id"),
                                     "province_id")
    tariffed = (orders.where(~free).join(addr, "shipping_address_id", "left")
                .withColumn("shipping_fee", tariff_of(F.col("province_id"), params))
                .drop("province_id"))
    both = zero_fee.unionByName(tariffed)
    return both.select("order_id", "subtotal", "tax", "shipping_fee",
                       (F.col("subtotal") + F.col("tax") + F.col("shipping_fee"))
                       .cast("decimal(23,2)").alias("total_amount"))


def order_status_as_of(src: Sources, as_of: dt.datetime) -> DataFrame:
    """Order, payment and shipment status as they stood at `as_of`."""
    t = ts(as_of)
    orders = distinct_orders(src.sales_order).where(F.col("order_date") <= t).select(
        "order_id", "order_date", "status")
    paid = src.payment.groupBy("order_id").agg(F.max("paid_at").alias("paid"))
    ship = src.shipment.groupBy("order_id").agg(
        F.max("shipped_at").alias("shipped"), F.max("delivered_at").alias("delivered"),
        F.max(F.lit(True)).alias("has_shipment"))
    o = orders.join(paid, "order_id", "left").join(ship, "order_id", "left")
    has_ship = F.coalesce(F.col("has_shipment"), F.lit(False))
    plus72 = F.col("order_date") + F.expr("INTERVAL 72 HOURS")
    cancelled_status = F.col("status") == "CANCELLED"
    failed = F.when(cancelled_status & F.col("paid").isNull(), plus72)
    cancelled = F.when(cancelled_status & F.col("paid").isNotNull(), plus72)
    refunded = F.when(F.col("status") == "REFUNDED", F.when(
        has_ship, F.col("delivered") + F.expr("INTERVAL 10 DAYS")).otherwise(
        F.col("paid") + F.expr("INTERVAL 10 DAYS")))

    def counts(c):
        return F.coalesce(c <= t, F.lit(False))

    state = (F.when(counts(failed), F.array(F.lit("CANCELLED"), F.lit("FAILED")))
             .when(~counts(F.col("paid")), F.array(F.lit("CREATED"), F.lit("PENDING")))
             .when(counts(cancelled), F.array(F.lit("CANCELLED"), F.lit("REFUNDED")))
             .when(counts(refunded), F.array(F.lit("REFUNDED"), F.lit("REFUNDED")))
             .when(~has_ship | counts(F.col("delivered")), F.array(F.lit("FULFILLED"), F.lit("PAID")))
             .otherwise(F.array(F.lit("PAID"), F.lit("PAID"))))
    shipment_status = F.when(
        has_ship & counts(F.col("paid")),
        F.when(counts(cancelled), F.lit("CANCELLED"))
        .when(counts(F.col("delivered")), F.lit("DELIVERED"))
        .when(counts(F.col("shipped")), F.lit("SHIPPED"))
        .otherwise(F.lit("READY")))
    return o.select("order_id", state.alias("_s"), shipment_status.alias("shipment_status")) \
        .select("order_id", F.col("_s")[0].alias("order_status"),
                F.col("_s")[1].alias("payment_status"), "shipment_status")


def survey_schedule(src: Sources, hour: int = 10, after_delivery_days: int = 7,
                    after_store_sale_days: int = 1) -> DataFrame:
    """When each eligible order's satisfaction survey goes out."""
    paid = src.payment.where(F.col("paid_at").isNotNull()).select("order_id").distinct()
    ship = src.shipment.groupBy("order_id").agg(F.min("delivered_at").alias("delivered"),
                                               F.max(F.lit(True)).alias("_has"))
    orders = (distinct_orders(src.sales_order).where(F.col("status") != "CANCELLED")
              .join(paid, "order_id", "left_semi").join(ship, "order_id", "left"))
    eligible = orders.where(F.col("_has").isNull() | F.col("delivered").isNotNull())
    day = F.when(F.col("_has").isNotNull(),
                 F.date_add(F.to_date("delivered"), after_delivery_days)).otherwise(
        F.date_add(F.to_date("order_date"), after_store_sale_days))
    at = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour))
    return eligible.select("order_id", at.alias("survey_at"))


def dormant_customers(src: Sources, as_of: dt.datetime, dormant_days: int = 120,
                      never_ordered_days: int = 180) -> DataFrame:
    """Customers with no recent order, or none at all since registering long ago."""
    t = ts(as_of)
    last = src.sales_order.groupBy("customer_id").agg(F.max("order_date").alias("last_order_at"))
    c = src.customer_account.select("customer_id", "created_at").join(last, "customer_id", "left")
    no_recent = F.col("last_order_at") < t - F.make_dt_interval(F.lit(dormant_days))
    never = F.col("last_order_at").isNull() & (
        F.col("created_at") < t - F.make_dt_interval(F.lit(never_ordered_days)))
    reason = F.when(no_recent, F.lit("no_recent_order")).when(never, F.lit("never_ordered"))
    return c.select("customer_id", "last_order_at", reason.alias("reason")).where(
        F.col("reason").isNotNull())
