"""Parcels on their way: what waits for dispatch and what is under way, day by day.

A parcel is in a state from one day to another.  Only the first day and the day
after the last are counted, per province, and summed along the calendar, so the
work does not grow with the time that parcels take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.keys import checked_broadcast
from tillstar.operators.rules import dispatch_day
from tillstar.operators.star import Star

STATES = ("awaiting", "overdue", "in_transit", "late")


def fulfilment_backlog(star: Star, late_after_days: int = 7) -> DataFrame:
    """Parcels awaiting dispatch, overdue, in transit and late at the end of each day, per province.

    Timestamps decide, not the recorded status; one that is missing has not
    happened yet, so a lost parcel stays in transit.  `overdue` parcels should
    have left by that day, and `late` ones were ordered more than
    `late_after_days` before it.  Cancelled parcels are left out, days without
    any parcel are not.
    """
    p = star.params
    first_day, end = F.lit(p.period_start), F.lit(p.period_end)
    paid = star.src.payment.groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))
    parcels = (star.src.shipment.where("status <> 'CANCELLED'").select("order_id", "shipped_at", "delivered_at")
               .join(star.loaded_orders.select("order_id", "order_date", "province_key"), "order_id")
               .join(paid, "order_id"))
    paid_on, shipped_on, delivered_on = (F.to_date(c) for c in ("paid_at", "shipped_at", "delivered_at"))
    left_on = F.least(shipped_on, delivered_on)
    late_on = F.date_add(F.to_date("order_date"), late_after_days + 1)

    def stay(state: str, since: Column, until: Column) -> Column:
        """From the day `since` up to the day before `until`, cut to the calendar."""
        return F.struct(F.lit(state).alias("state"), F.when(since.isNotNull(), F.greatest(since, first_day)).alias("since"),
                        F.least(until, end).alias("until"))

    stays = F.array(
        stay("awaiting", paid_on, left_on),
        stay("overdue", dispatch_day(F.col("paid_at"), p), left_on),
        stay("in_transit", shipped_on, delivered_on),
        stay("late", F.when(paid_on.isNotNull(), F.greatest(paid_on, late_on)), left_on),
        stay("late", F.when(shipped_on.isNotNull(), F.greatest(shipped_on, late_on)), delivered_on))
    changes = (parcels.select("province_key", F.explode(stays).alias("stay")).where("stay.since < stay.until")
               .select("province_key", "stay.state", F.explode(F.array(
                   F.struct(F.col("stay.since").alias("day"), F.lit(1).alias("change")),
                   F.struct(F.col("stay.until").alias("day"), F.lit(-1).alias("change")))).alias("at"))
               .groupBy("province_key", "at.day")
               .agg(*(F.sum(F.when(F.col("state") == s, F.col("at.change")).otherwise(0)).alias(s) for s in STATES)))
    provinces = star.dim_province.select("province_key", F.col("name").alias("province"))
    days = provinces.select("province", F.explode(F.sequence(first_day, F.lit(p.period_last_day))).alias("day"),
                            *(F.lit(0).cast("bigint").alias(s) for s in STATES))
    daily = (changes.where(F.col("day") < end).join(checked_broadcast(provinces), "province_key")
             .select("province", "day", *STATES).unionByName(days)
             .groupBy("province", "day").agg(*(F.sum(s).alias(s) for s in STATES)))
    # One province holds at most one row per calendar day here.
    so_far = Window.partitionBy("province").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "province", *(F.sum(s).over(so_far).alias(s) for s in STATES))
