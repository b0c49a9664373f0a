"""Hand-computed figures on the small clean retailer."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import T, clean_rows, make_sources
from tillstar.config import DEFAULT
from tillstar.operators import cubes, findings, kpis, marts, reconcile, rules
from tillstar.operators.star import Star


def star_of(spark, **changes):
    return Star(spark, make_sources(spark, **changes))


def test_sales_and_ticket(spark):
    row = kpis.sales_total(star_of(spark)).first()
    assert float(row.sales) == 106470.0
    assert row.orders == 3
    assert row.avg_ticket == 35490.0


def test_sales_cube_has_eighteen_cells_and_the_grand_total(spark):
    cube = cubes.cube_sales(star_of(spark))
    assert cube.count() == 18
    total = cube.where((F.col("month") == "ALL") & (F.col("channel") == "ALL")
                       & (F.col("province") == "ALL")).first()
    assert total.orders == 3 and total.sales == 106470.0


def test_nps_of_ten_nine_eight_seven_six_is_twenty(spark):
    row = kpis.nps_total(star_of(spark)).first()
    assert row.responses == 5 and row.nps == 20.0
    cube = cubes.cube_nps(star_of(spark)).where(
        (F.col("month") == "ALL") & (F.col("channel") == "ALL")).first()
    assert (cube.promoters, cube.passives, cube.detractors) == (2, 2, 1)


def test_active_users_are_recounted_not_summed(spark):
    # One customer by ads and direct in January and ads in February; two
    # anonymous sessions by ads in January (all made up for the test).
    sessions = [
        (1, 10, T(2024, 1, 3, 10, 0, 0), T(2024, 1, 3, 10, 5, 0), "ads", "mobile"),
        (2, 10, T(2024, 1, 4, 10, 0, 0), T(2024, 1, 4, 10, 5, 0), "direct", "mobile"),
        (3, 10, T(2024, 2, 4, 10, 0, 0), None, "ads", "mobile"),
        (4, None, T(2024, 1, 5, 10, 0, 0), T(2024, 1, 5, 10, 5, 0), "ads", "desktop"),
        (5, None, T(2024, 1, 6, 10, 0, 0), T(2024, 1, 6, 10, 5, 0), "ads", None),
    ]
    star = star_of(spark, web_session=sessions)
    monthly = {(r.period, r.source): (r.active_users, r.sessions)
               for r in marts.mart_active_users_monthly(star).collect()}
    assert monthly[("2024-01", "Social ads")] == (3, 3)
    assert monthly[("2024-01", "Direct / newsletter")] == (1, 1)
    assert monthly[("2024-01", "ALL")] == (3, 4)
    cube = {(r.month, r.source): (r.active_users, r.sessions)
            for r in cubes.cube_active_users(star).collect()}
    assert cube[("ALL", "ALL")] == (3, 5)


def test_repeated_session_rows_count_once(spark):
    rows = clean_rows()["web_session"]
    star = star_of(spark, web_session=rows + rows[:2])
    total = cubes.cube_active_users(star).where(
        (F.col("month") == "ALL") & (F.col("source") == "ALL")).first()
    assert total.sessions == 4


def test_tied_products_share_a_rank(spark):
    lines = clean_rows()["sales_order_item"]
    # January: two products worth the same, and a third worth less.
    items = [lines[0], (21, 2, 101, 1, *lines[0][4:]), (22, 2, 102, 1, Decimal("5.00"), Decimal("0.00"), Decimal("5.00"))]
    jan = {r.product: r.rank for r in kpis.product_rank_by_month(star_of(spark, sales_order_item=items)).collect()}
    assert jan == {"Camp Stove": 1, "Trail Pack": 1, "Big Stove": 3}


def test_table_diff_shows_both_sides(spark):
    row = lambda month, orders: (month, "Online shop", "Valle", orders, 10.0)
    schema = "month string, channel string, province string, orders long, sales double"
    cube = spark.createDataFrame([row("2024-01", 1), row("2024-01", 1), row("2024-02", 2), row("ALL", 3)], schema)
    mart = spark.createDataFrame([row("2024-01", 1), row("2024-02", 3)], schema)
    got = sorted(tuple(r) for r in reconcile.recon_table_diff(cube, mart, "ALL").collect())
    assert got == [("cube", *row("2024-02", 2)), ("mart", *row("2024-02", 3))]
    assert reconcile.recon_table_diff(cube.where("orders = 1"), mart.where("orders = 1"), "ALL").count() == 0


def test_empty_input_keeps_the_grand_total_rows(spark):
    star = star_of(spark, sales_order=[], nps_response=[], web_session=[])
    sales = cubes.cube_sales(star).collect()
    assert len(sales) == 1 and sales[0].orders == 0 and sales[0].sales is None
    nps = cubes.cube_nps(star).collect()
    assert len(nps) == 1 and nps[0].responses == 0 and nps[0].nps is None
    users = cubes.cube_active_users(star).collect()
    assert len(users) == 1 and users[0].active_users == 0


def test_calendar_edges(spark):
    star = star_of(spark)
    days = {r.full_date: r for r in star.dim_date.collect()}
    assert len(days) == 639
    leap = days[dt.date(2024, 2, 29)]
    assert leap.date_key == 20240229 and leap.day_name == "Thursday"
    iso = days[dt.date(2024, 12, 30)]
    assert (iso.year, iso.week_of_year, iso.day_of_week) == (2024, 1, 1)


def test_dispatch_on_time_compares_shipping_day_with_due_day(spark):
    rows = clean_rows()
    # Order 1 is paid on a Friday before 13:00 and now ships that same day.
    shipments = [(1, 1, "Ruta", "TR1", "DELIVERED", T(2024, 1, 5, 18, 0, 0), T(2024, 1, 8, 18, 0, 0)),
                 rows["shipment"][1]]
    star = star_of(spark, shipment=shipments)
    got = {r.month: (r.orders, r.on_time, r.on_time_pct) for r in findings.dispatch_on_time(
        star, rules.dispatch_due_date(star.src, DEFAULT)).collect()}
    assert got == {"2024-01": (1, 1, 100.0), "2024-02": (1, 0, 0.0)}


def test_sales_by_store_counts_only_store_sales(spark):
    got = [tuple(r) for r in findings.sales_by_store(star_of(spark)).collect()]
    assert got == [("2024-01", "Store Two", 1, Decimal("36300.00"), 36300.0)]


def test_dispatch_on_time_leaves_out_cancelled_and_undue_orders(spark):
    rows = clean_rows()
    orders = [tuple(" cancelled" if c == 7 and o[0] == 1 else v for c, v in enumerate(o)) for o in rows["sales_order"]]
    star = star_of(spark, sales_order=orders)
    due = spark.createDataFrame([(1, 1, dt.date(2024, 1, 5)), (2, 3, DEFAULT.snapshot.date())],
                                "payment_id long, order_id long, dispatch_date date")
    assert findings.dispatch_on_time(star, due).collect() == []


def test_carrier_delivery_time_counts_late_after_seven_days(spark):
    placed = clean_rows()["sales_order"][0][4]
    week, second = dt.timedelta(days=7), dt.timedelta(seconds=1)
    shipments = [(1, 1, "Ruta", "TR1", "DELIVERED", placed, placed + week),
                 (2, 1, "Ruta", "TR2", "DELIVERED", placed + week, placed + week + second),
                 (3, 1, "ruta", "TR3", "DELIVERED", None, placed + week), (4, 1, "Ruta", "TR4", "SHIPPED", placed, None)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in findings.carrier_delivery_time(star_of(spark, shipment=shipments)).collect()}
    month = (placed + week).strftime("%Y-%m")
    assert got[month, "ruta", 1] == (None, 0.0)
    assert got[month, "Ruta", 2] == (pytest.approx((7 + 1 / 86400) / 2), 50.0)
