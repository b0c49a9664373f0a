"""Daily sales of the coming weeks, from weekday patterns and the recent level.

Everything after the daily totals works on one row per channel and day, so the
windows here hold half a year of days, whatever the volume of orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import campaign_of, is_holiday
from tillstar.operators.star import Star

# Days that weekday patterns are learned from.
HISTORY = 26 * 7
# Days after which a past day counts half for the level of sales.
HALF_LIFE = 21


def sales_forecast(star: Star, first_day: dt.date | None = None, days: int = 30) -> DataFrame:
    """(channel, day, forecast, low, high) of each day from `first_day`, by default that after the period.

    Sales are expected to follow the mean of their weekday, scaled to the level
    of the last weeks.  Four of five past days lay between `low` and `high`.
    Campaign days are not learned from, and stores sell nothing on holidays.
    Only sales before `first_day` are used.  A channel without any is forecast
    as 0.
    """
    first_day = first_day or star.params.period_end
    start, last = first_day - dt.timedelta(days=HISTORY), first_day + dt.timedelta(days=days - 1)
    before = F.lit(str(first_day)).cast("timestamp_ntz")
    since = F.lit(str(start)).cast("timestamp_ntz")
    totals = star.calendar_sale_orders.where((F.col("order_timestamp") >= since) & (F.col("order_timestamp") < before)).groupBy(
        "channel_key", F.col("date").alias("day")).agg(F.sum("total_amount").cast("double").alias("sales"))
    spine = star.dim_channel.select("channel_key", "code", F.col("name").alias("channel"),
                                    F.explode(F.sequence(F.lit(start), F.lit(last))).alias("day"))
    day = F.col("day")
    campaign, _, _ = campaign_of(day, star.params)
    closed = (F.col("code") == "OFFLINE") & is_holiday(day, star.params)
    usual = (day < F.lit(first_day)) & F.col("campaign").isNull() & ~F.col("closed")
    known = spine.join(totals, ["channel_key", "day"], "left").withColumn("campaign", campaign).withColumn("closed", closed).withColumn(
        "sales", F.when(usual, F.coalesce("sales", F.lit(0.0))))
    channel = Window.partitionBy("channel_key")
    weight = F.when(F.col("sales").isNotNull(), F.pow(F.lit(0.5), F.date_diff(F.lit(first_day), day) / HALF_LIFE))
    level = F.try_divide(F.sum(weight * F.col("sales")).over(channel), F.sum(weight * F.col("usual_sales")).over(channel))
    expected = known.withColumn("usual_sales", F.avg("sales").over(Window.partitionBy("channel_key", F.weekday("day")))) \
        .withColumn("expected", F.coalesce(F.col("usual_sales") * level, F.lit(0.0)))
    reached = F.try_divide(F.col("sales"), F.col("expected"))
    spread = expected.withColumn("shares", F.percentile(reached, [0.1, 0.9]).over(channel))
    forecast = F.when(F.col("closed"), 0.0).otherwise(F.col("expected"))
    return spread.where(day >= F.lit(first_day)).select(
        "channel", "day", forecast.alias("forecast"), *[F.coalesce(forecast * F.col("shares")[i], F.lit(0.0)).alias(n) for i, n in enumerate(("low", "high"))])
