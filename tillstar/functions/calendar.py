"""Calendar expressions: business days, holidays, campaigns and gift seasons.

All are column expressions over a DATE column, so no query is repeated to find
out which days it holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.config import Params
from tillstar.functions.columns import any_of


def is_holiday(d: Column, params: Params) -> Column:
    return any_of((F.month(d) == m) & (F.dayofmonth(d) == day) for m, day in params.holidays)


def is_business_day(d: Column, params: Params) -> Column:
    """Monday to Friday, except the fixed holidays of any year."""
    return (F.weekday(d) < 5) & ~is_holiday(d, params)


def third_sunday(year: Column, month: int) -> Column:
    """The third Sunday of `month` in `year` (the first Sunday after the 14th)."""
    return F.next_day(F.make_date(year, F.lit(month), F.lit(14)), "SU")


def campaign_of(d: Column, params: Params) -> tuple[Column, Column, Column]:
    """(campaign name, discount, free shipping) of a day from the campaign windows."""
    name = discount = free = None
    for cname, first, last, disc, ship in params.campaigns:
        cond = d.between(F.lit(first), F.lit(last))
        name = F.when(cond, F.lit(cname)) if name is None else name.when(cond, F.lit(cname))
        discount = (F.when(cond, F.lit(float(disc))) if discount is None
                    else discount.when(cond, F.lit(float(disc))))
        free = F.when(cond, F.lit(ship)) if free is None else free.when(cond, F.lit(ship))
    return name, discount.otherwise(F.lit(0.0)), free.otherwise(F.lit(False))


def is_free_shipping_day(d: Column, params: Params) -> Column:
    return campaign_of(d, params)[2]


def gift_window(d: Column, params: Params) -> Column:
    """Gift season of a day: the days before a third Sunday, and that Sunday."""
    expr = None
    for name, month, days in params.gift_windows:
        end = third_sunday(F.year(d), month)
        cond = d.between(F.date_sub(end, days), end)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def is_newsletter_day(d: Column) -> Column:
    """Second or fourth Tuesday of the month."""
    dom = F.dayofmonth(d)
    return (F.weekday(d) == 1) & (dom.between(8, 14) | dom.between(22, 28))


def business_days_after(d: Column, n: int, params: Params) -> Column:
    """The n-th business day strictly after `d` (n = 0: the day itself)."""
    if n == 0:
        return d
    # Days that hold n business days wherever they begin: five in seven, less the holidays.
    holidays = len(params.holidays) * (n // 200 + 1)
    enough = -(-7 * (n + holidays) // 5) + 2
    later = F.sequence(F.date_add(d, 1), F.date_add(d, enough))
    return F.get(F.filter(later, lambda day: is_business_day(day, params)), F.lit(n - 1))


def period_days(spark, params: Params) -> DataFrame:
    last = params.period_end - dt.timedelta(days=1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(params.period_start), F.lit(last))).alias("date"))
