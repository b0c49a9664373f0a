"""What sales campaigns brought in, against the same weekdays before them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.columns import any_of, constant_table, div_double
from tillstar.operators.star import Star

ORDER_METRICS = ("online_orders", "online_sales", "store_orders", "store_sales")
METRICS = (*ORDER_METRICS, "sessions", "ad_sessions", "new_customers")
_VALUE = "decimal(38,2)"


def campaign_uplift(star: Star, weeks_before: int = 4) -> DataFrame:
    """Orders, sales, visits and new customers of each campaign, and what to expect without it.

    `expected` is the mean over the same days of the `weeks_before` weeks
    before.  Every campaign has every metric, also where nothing happened.
    Only the days that are compared are read.
    """
    campaigns = [(name, first, last) for name, first, last, *_ in star.params.campaigns]
    compared = [(name, first, weeks, first + dt.timedelta(days=i - 7 * weeks))
                for name, first, last in campaigns for i in range((last - first).days + 1) for weeks in range(weeks_before + 1)]
    spans = [(first - dt.timedelta(weeks=weeks), last + dt.timedelta(days=1) - dt.timedelta(weeks=weeks))
             for _, first, last in campaigns for weeks in range(weeks_before + 1)]
    moment = lambda day: F.lit(f"{day} 00:00:00").cast("timestamp_ntz")

    def on_compared_days(table: DataFrame, at: str) -> DataFrame:
        return table.where(any_of((F.col(at) >= moment(a)) & (F.col(at) < moment(b)) for a, b in spans)).withColumn(
            "day", F.to_date(at))

    def daily(table: DataFrame, **totals) -> DataFrame:
        """Totals per day, one row for each metric."""
        summed = table.groupBy("day").agg(*(total.cast(_VALUE).alias(name) for name, total in totals.items()))
        return summed.unpivot("day", list(totals), "metric", "value")

    orders = on_compared_days(star.loaded_orders.where("is_sale"), "order_date").join(
        F.broadcast(star.dim_channel.select("channel_id", "code")), "channel_id")
    online, amount = F.col("code") == "ONLINE", F.col("total_amount")
    visits = on_compared_days(star.src.web_session, "started_at").select("session_id", "day", "source").dropDuplicates(["session_id"])
    totals = daily(orders, **dict(zip(ORDER_METRICS, (
        F.count_if(online), F.sum(F.when(online, amount)), F.count_if(~online), F.sum(F.when(~online, amount))))))
    totals = totals.unionByName(daily(visits, sessions=F.count("*"), ad_sessions=F.count_if(F.col("source") == "ads")))
    totals = totals.unionByName(daily(on_compared_days(star.src.customer_account, "created_at"), new_customers=F.count("*")))

    days = constant_table(star.spark, compared, "campaign string, first_day date, weeks int, day date")
    found = totals.join(F.broadcast(days), "day").groupBy("campaign", "first_day", "metric").agg(
        F.sum(F.when(F.col("weeks") == 0, F.col("value"))).alias("during"),
        F.sum(F.when(F.col("weeks") > 0, F.col("value"))).alias("before"))
    every = constant_table(star.spark, [(name, first, m) for name, first, _ in campaigns for m in METRICS],
                           "campaign string, first_day date, metric string")
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return every.join(found, ["campaign", "first_day", "metric"], "left").select(
        "campaign", "first_day", "metric", number("during").alias("actual"), (number("before") / weeks_before).alias("expected")
    ).withColumn("uplift_pct", div_double((F.col("actual") - F.col("expected")) * 100, "expected"))
