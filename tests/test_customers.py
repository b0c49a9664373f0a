"""Profiles, cohorts, traffic attribution and baskets, computed by hand or by brute force."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import T, clean_rows, make_sources
from tillstar.functions.intervals import latest_cover
from tillstar.operators import baskets, customers
from tillstar.operators.star import Star

POINTS = "point long, who long, at timestamp_ntz"
SPANS = "id long, who long, start timestamp_ntz, end timestamp_ntz, word string"


def star_of(spark, **changes):
    return Star(spark, make_sources(spark, **changes))


def order_like(row, order_id, **changes):
    """A copy of an order under another id with some columns changed by position name."""
    names = {"customer": 1, "at": 4, "status": 7}
    return tuple(order_id if i == 0 else next((v for k, v in changes.items() if names[k] == i), x) for i, x in enumerate(row))


def paid(order_ids):
    return [(i, i, "CARD", "PAID", Decimal("1.00"), None, None) for i in order_ids]


def test_latest_cover_equals_brute_force(spark):
    rng, base = random.Random(2), T(1969, 12, 30)
    moment = lambda span: base + dt.timedelta(seconds=rng.randrange(span))
    spans = []
    for i in range(400):
        start = moment(5_000_000 if i % 2 else 3_000)
        spans.append((i, rng.choice([1, 2, None]), start, start + dt.timedelta(seconds=rng.choice([-5, 0, 1, 7, 600, 90_000, 4_000_000])), f"w{i}"))
    spans += [(500, 1, spans[1][2], spans[1][3], "tie"), (501, 1, spans[1][2], None, "never ends")]
    points = [(i, rng.choice([1, 2, 3, None]), moment(5_000_000 if i % 2 else 3_000)) for i in range(400)]
    found = latest_cover(spark.createDataFrame(points, POINTS), spark.createDataFrame(spans, SPANS), "who", "point", "at",
                         "start", "end", "id", "word").collect()
    assert len(found) == 400
    for r in found:
        covering = [(s, i, w) for i, who, s, e, w in spans if r.who is not None and who == r.who and e is not None and s <= r.at <= e]
        assert (tuple(r.cover) if r.cover else None) == max(covering, default=None)


def test_a_shared_account_with_many_visits_and_orders(spark):
    # 400 million pairs, had they to be compared.
    at = F.make_dt_interval(secs=F.col("id") * 900)
    base = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    points = spark.range(20_000).select(F.col("id").alias("point"), F.lit(1).alias("who"), (base + at).alias("at"))
    spans = spark.range(20_000).select("id", F.lit(1).alias("who"), (base + at).alias("start"), (base + at + F.expr("interval 1 day")).alias("end"))
    found = latest_cover(points, spans, "who", "point", "at", "start", "end", "id")
    assert found.where("cover.id = point").count() == 20_000


def test_orders_go_to_the_latest_open_visit(spark):
    rows = clean_rows()
    order, at = rows["sales_order"][0], T(2024, 1, 5, 11, 0, 0)
    orders = [order, order, order_like(order, 5, at=T(2024, 1, 9)), order_like(order, 6, customer=11), order_like(order, 7, status="CREATED"),
              rows["sales_order"][1]]
    visits = [(1, 10, T(2024, 1, 5, 10), None, "ads", None), (2, 10, T(2024, 1, 5, 10, 30), at, "organic", None),
              (3, 10, T(2024, 1, 5, 10, 30), at, "newsletter", None), (3, 10, T(2024, 1, 5, 10, 30), at, "newsletter", None),
              (4, 10, T(2024, 1, 5, 10, 40), T(2024, 1, 5, 10, 59, 59), "direct", None), (5, None, T(2024, 1, 5, 10, 50), None, "ads", None)]
    star = star_of(spark, sales_order=orders, payment=paid([1, 2, 5, 6, 7]), web_session=visits)
    got = sorted(tuple(r) for r in customers.sales_by_traffic_source(star).collect())
    each = Decimal("15720.00")
    assert got == [("2024-01", "Social ads", 1, each), ("2024-01", "newsletter", 1, each), ("2024-01", "unattributed", 1, each)]


def test_accounts_with_one_email_are_one_customer(spark):
    rows = clean_rows()
    ana, bruno, carla = rows["customer_account"]
    email = lambda row, i, text: (i, text, *row[2:])
    accounts = [ana, email(ana, 4, "  ANA@example.com "), email(ana, 20, "aná@example.com"), bruno, carla, email(ana, 30, " "), email(ana, 31, "")]
    orders = [*rows["sales_order"], order_like(rows["sales_order"][0], 9, customer=4, at=T(2023, 6, 1)),
              order_like(rows["sales_order"][0], 10, customer=99)]
    answers = [*rows["nps_response"], (8, 4, 2, 3, None, T(2024, 1, 15, 10)), (9, 4, 7, 1, None, T(2025, 1, 1))]
    star = star_of(spark, customer_account=accounts, sales_order=orders, payment=rows["payment"] + paid([9, 10]), nps_response=answers)
    got = {r.customer_id: tuple(r)[1:] for r in customers.customer_profile(star).collect()}
    assert got.keys() == {4, 20, 11, 12, 30, 31}
    assert got[4] == (2, 3, Decimal("85890.00"), T(2023, 6, 1), T(2024, 2, 2, 12), 2, T(2024, 2, 2, 11, 55), 2, 3)
    assert got[11] == (1, 1, Decimal("36300.00"), T(2024, 1, 20, 15), T(2024, 1, 20, 15), 1, T(2024, 2, 10, 15, 50), 1, 9)
    assert got[30] == (1, 0, Decimal("0.00"), None, None, 0, None, 0, None)


def test_cohorts_are_followed_from_their_first_purchase(spark):
    order = clean_rows()["sales_order"][0]
    made = [(10, T(2024, 1, 31)), (10, T(2024, 3, 1)), (10, T(2024, 3, 31)), (11, T(2024, 1, 1)), (12, T(2024, 12, 31)), (12, T(2025, 1, 1)),
            (99, T(2024, 1, 1)), (11, T(2023, 12, 31))]
    orders = [order_like(order, i, customer=c, at=at) for i, (c, at) in enumerate(made, 1)]
    star = star_of(spark, sales_order=orders, payment=paid(range(1, 9)))
    each = order[-1]
    assert sorted(tuple(r) for r in customers.cohort_retention(star).collect()) == [
        ("2024-01", 0, 2, 2, 2, 2 * each, 100.0), ("2024-01", 2, 2, 1, 2, 2 * each, 50.0),
        ("2024-12", 0, 1, 1, 1, each, 100.0), ("2024-12", 1, 1, 1, 1, each, 100.0)]


@pytest.mark.parametrize("slice_length", [1, 3, 32])
def test_pair_counts_equal_brute_force(spark, slice_length):
    rng = random.Random(8)
    names = ["Ñu", "Tent", "tent", "Axe", "Zip", "ñu", "Cup", "Pot", "Fuel"]
    held = {b: set(rng.choices(names, k=rng.choice([1, 1, 2, 9]))) for b in range(60)}
    rows = [(b, n) for b, items in held.items() for n in items for _ in range(rng.choice([1, 3]))] + [(0, None), (99, None)]
    got = {(r.a, r.b): r.n for r in baskets.pair_counts(spark.createDataFrame(rows, "basket long, item string"), "basket", "item", slice_length).collect()}
    expected = Counter({(None, None): len(held)})
    for items in held.values():
        ordered = sorted(items, key=lambda n: n.encode())
        expected.update(combinations(ordered, 2))
        expected.update((n, n) for n in ordered)
    assert got == expected


def test_lift_of_products_bought_together(spark):
    rows = clean_rows()
    lines = [*rows["sales_order_item"], (12, 1, 101, 1, *rows["sales_order_item"][1][4:]), (13, 1, 101, 5, *rows["sales_order_item"][1][4:]),
             (14, 1, 102, 0, *rows["sales_order_item"][2][4:])]
    got = [tuple(r) for r in baskets.products_bought_together(star_of(spark, sales_order_item=lines)).collect()]
    assert got == [("Camp Stove", "Trail Pack", 1, 2, 1, 1.5)]
