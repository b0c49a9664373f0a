"""Sales forecasts on days that are held out, and on a made-up regular shop."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.fixtures import clean_rows, make_sources
from tillstar.operators.forecast import sales_forecast
from tillstar.operators.star import Star


def test_forecast_beats_the_same_weekday_of_last_week(spark):
    star = Star.from_dir(spark, data_dir("sf0.1"))
    sales = {(r.channel, r.date): float(r.sales) for r in star.calendar_sale_orders.groupBy("channel", "date").agg(
        F.sum("total_amount").alias("sales")).collect()}
    error = last_week = inside = days = 0
    for first in (dt.date(2025, 5, 20), dt.date(2025, 7, 1), dt.date(2025, 9, 1)):
        for r in sales_forecast(star, first).collect():
            actual = sales.get((r.channel, r.day), 0.0)
            ahead = (r.day - first).days
            error += abs(r.forecast - actual)
            last_week += abs(sales.get((r.channel, first - dt.timedelta(days=7 - ahead % 7)), 0.0) - actual)
            inside += r.low <= actual <= r.high
            days += 1
    assert days == 180
    assert error < 0.85 * last_week
    assert 0.65 < inside / days < 0.95


def test_a_regular_week_repeats(spark):
    order, payment = clean_rows()["sales_order"][1], clean_rows()["payment"][1]
    first, orders = dt.date(2025, 4, 28), []
    for back in range(1, 183):
        day = first - dt.timedelta(days=back)
        if day.weekday() < 6:
            amount = Decimal(100 * (day.weekday() + 1))
            orders.append((back, *order[1:4], dt.datetime.combine(day, dt.time(12)), *order[5:-1], amount))
    # An order after the first forecast day must not matter.
    orders.append((999, *order[1:4], dt.datetime(2025, 4, 28, 12), *order[5:-1], Decimal(10**6)))
    sources = make_sources(spark, sales_order=orders, payment=[(o[0], o[0], *payment[2:]) for o in orders])
    got = {(r.channel, r.day): r for r in sales_forecast(Star(spark, sources), first, 8).collect()}
    assert len(got) == 16
    for ahead in range(8):
        day = first + dt.timedelta(days=ahead)
        shop = got["Physical stores", day]
        expected = 0 if day == dt.date(2025, 5, 1) else 100 * (day.weekday() + 1) % 700
        assert abs(shop.forecast - expected) < 1e-6 and abs(shop.low - expected) < 1e-6
        assert got["Online shop", day].forecast == got["Online shop", day].high == 0
