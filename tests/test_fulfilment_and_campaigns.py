"""Backlog, campaigns and survey answers by purchase; all rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from tests.fixtures import T, clean_rows
from tests.test_customers import order_like, paid, star_of
from tillstar.operators import campaigns, customers, fulfilment

DAY = dt.date


def parcel(number, order, status="SHIPPED", shipped=None, delivered=None, carrier="Ruta"):
    return (number, order, carrier, None, status, shipped, delivered)


def test_parcels_count_in_each_state_from_day_to_day(spark):
    rows = clean_rows()
    order = rows["sales_order"][0]
    orders = [*rows["sales_order"], order_like(order, 5, at=T(2023, 12, 19)), order_like(order, 6, at=T(2024, 3, 1)),
              order_like(order, 7, at=T(2024, 3, 1)), order_like(order, 8, at=T(2024, 3, 1))]
    payments = [*rows["payment"], *paid([5, 7]), (6, 6, "CARD", "FAILED", Decimal("1.00"), None, None),
                (60, 6, "CARD", "PAID", Decimal("1.00"), T(2024, 3, 1, 13), None), (61, 6, "CARD", "PAID", Decimal("1.00"), T(2024, 3, 9), None),
                (8, 8, "CARD", "PAID", Decimal("1.00"), T(2024, 3, 1, 9), None)]
    parcels = [*rows["shipment"], parcel(5, 5, shipped=T(2023, 12, 20)), parcel(6, 6, "READY"), parcel(7, 7, "READY"),
               parcel(8, 8, "CANCELLED")]
    provinces = [(1, "Valle", "VAL"), (2, "Costa", "COS"), (3, "Valle", "LLA")]
    star = star_of(spark, province=provinces, sales_order=orders, payment=payments, shipment=parcels)
    got = {(r.day, r.province): tuple(r)[2:] for r in fulfilment.fulfilment_backlog(star).collect()}
    assert len(got) == 639 * 2 and {v for (_, p), v in got.items() if p == "Costa"} == {(0, 0, 0, 0)}
    # Parcel 5 left before the calendar and is lost; it is in transit and late on every day.
    expected = {
        DAY(2024, 1, 1): (0, 0, 1, 1), DAY(2024, 1, 5): (1, 1, 1, 1), DAY(2024, 1, 6): (0, 0, 2, 1), DAY(2024, 1, 8): (0, 0, 1, 1),
        DAY(2024, 2, 2): (1, 1, 1, 1), DAY(2024, 2, 9): (0, 0, 2, 1), DAY(2024, 2, 10): (0, 0, 2, 2),
        # Paid on a Friday after the cutoff: due on Monday.  Its second payment changes nothing.
        DAY(2024, 3, 1): (1, 0, 2, 2), DAY(2024, 3, 3): (1, 0, 2, 2), DAY(2024, 3, 4): (1, 1, 2, 2), DAY(2024, 3, 8): (1, 1, 2, 2),
        DAY(2024, 3, 9): (1, 1, 2, 3), DAY(2025, 9, 30): (1, 1, 2, 3)}
    assert {d: got[d, "Valle"] for d in expected} == expected


def test_campaigns_against_the_weeks_before(spark):
    order = clean_rows()["sales_order"][0]
    at = [T(2024, 5, 13), T(2024, 5, 15, 23, 59, 59), T(2024, 5, 16), T(2024, 5, 6), T(2024, 4, 15), T(2024, 4, 14, 23, 59, 59)]
    orders = [order_like(order, i, at=t) for i, t in enumerate(at, 1)]
    visits = [(i, None, T(2024, 11, 4), None, source, None) for i, source in enumerate(["ads", "Ads", None])]
    star = star_of(spark, sales_order=[*orders, orders[0]], payment=paid(range(1, 7)), web_session=[*visits, visits[0]])
    rows = campaigns.campaign_uplift(star).collect()
    got = {(r.first_day, r.metric): tuple(r)[3:] for r in rows}
    assert len(rows) == len(got) == 28
    busy = {k: v for k, v in got.items() if v != (0.0, 0.0, None)}
    assert busy == {
        (DAY(2024, 5, 13), "online_orders"): (2.0, 0.5, 300.0), (DAY(2024, 5, 13), "online_sales"): (31440.0, 7860.0, 300.0),
        (DAY(2024, 11, 4), "sessions"): (3.0, 0.0, None), (DAY(2024, 11, 4), "ad_sessions"): (1.0, 0.0, None)}


def test_answers_are_about_the_latest_surveyed_purchase(spark):
    rows = clean_rows()
    order = rows["sales_order"][0]
    # Order 6 is surveyed on the same day as order 1, order 7 later, and order 8 never arrived.
    orders = [*rows["sales_order"], order_like(order, 6, at=T(2024, 1, 3), status="REFUNDED"), order_like(order, 7), order_like(order, 8)]
    parcels = [*rows["shipment"], parcel(6, 6, delivered=T(2024, 1, 8), carrier="Sur"), parcel(60, 6, delivered=T(2024, 1, 8), carrier="Norte"),
               parcel(61, 6), parcel(7, 7, delivered=T(2024, 1, 20)), parcel(8, 8)]
    early, late = (20, 10, 1, 3, None, T(2024, 1, 14, 23)), (21, 10, 1, 3, None, T(2024, 1, 27))
    star = star_of(spark, sales_order=orders, payment=rows["payment"] + paid([6, 7, 8]), shipment=parcels,
                   nps_response=[*rows["nps_response"], early, late, (22, 10, 2, 9, None, T(2024, 1, 27))])
    got = {(r.factor, r.value): tuple(r)[2:] for r in customers.nps_by_experience(star).collect()}
    nobody = {"none": (5, 1, 2, -20.0)}
    store, first, last = (1, 1, 0, 100.0), (1, 1, 0, 100.0), (1, 0, 1, -100.0)
    expected = {
        "delivery_days": {"none": (6, 2, 2, 0.0), "5": first, "15": last}, "carrier": {"none": (6, 2, 2, 0.0), "Norte": first, "Ruta": last},
        "province": {**nobody, "Valle": (2, 1, 1, 0.0), "Costa": store},
        "status": {**nobody, "REFUNDED": first, "FULFILLED": (2, 1, 1, 0.0)}}
    assert got == {(f, v): counts for f, values in expected.items() for v, counts in values.items()}
