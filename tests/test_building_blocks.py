"""Dense keys, exact rounding, business days and category paths against brute force."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstar.config import DEFAULT
from tillstar.functions import calendar as cal
from tillstar.functions.columns import round_ratio
from tillstar.functions.keys import dense_key
from tillstar.operators.hierarchy import category_hierarchy_paths


def test_dense_keys_are_dense_and_independent_of_partitioning(spark):
    ids = random.Random(7).sample(range(1, 10_000_000), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    expected = {v: k + 1 for k, v in enumerate(sorted(ids))}
    for parts in (1, 3, 11):
        keyed = dense_key(df.repartition(parts), "id", "key", partitions=parts + 2)
        got = {r.id: r.key for r in keyed.collect()}
        assert got == expected


@pytest.mark.parametrize("num,den,places,scale,expected", [
    (1, 20, 1, 1, 0.1),       # 0.05 -> 0.1
    (-1, 20, 1, 1, -0.1),     # -0.05 -> -0.1
    (1, 3, 1, 100, 33.3),
    (2, 3, 1, 100, 66.7),
    (1005, 1000, 2, 1, 1.01),
    (0, 7, 1, 100, 0.0),
    (5, 0, 1, 100, None),
])
def test_round_ratio_is_half_away_from_zero(spark, num, den, places, scale, expected):
    row = spark.range(1).select(
        round_ratio(F.lit(num), F.lit(den), places, scale).alias("r")).first()
    assert row.r == expected


def test_decimal_ratio_rounding(spark):
    df = spark.createDataFrame([(Decimal("1.25"), Decimal("100.00"))], "a decimal(22,2), b decimal(22,2)")
    assert df.select(round_ratio("a", "b", 2, 100).alias("r")).first().r == 1.25


def _business_day(d):
    return d.weekday() < 5 and (d.month, d.day) not in {(1, 1), (5, 1), (12, 25)}


def _nth_business_day_after(d, n):
    cur = d
    while n > 0:
        cur += dt.timedelta(days=1)
        if _business_day(cur):
            n -= 1
    return cur


def test_add_business_days_matches_stepping_day_by_day(spark):
    start = dt.date(2023, 12, 20)
    days = [start + dt.timedelta(days=i) for i in range(0, 800, 3)] + [dt.date(2024, 12, 24),
                                                                      dt.date(2025, 4, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for n in (0, 1, 3, 250):
        got = {r.d: r.due for r in df.withColumn("due", cal.business_days_after(F.col("d"), n, DEFAULT)).collect()}
        assert got == {d: _nth_business_day_after(d, n) for d in days}


def test_gift_windows_end_on_the_third_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 16),), (dt.date(2024, 6, 7),),
                                (dt.date(2024, 6, 6),), (dt.date(2024, 6, 5),), (dt.date(2024, 8, 18),),
                                (dt.date(2024, 8, 11),), (dt.date(2024, 8, 10),), (dt.date(2025, 10, 19),)], "d date")
    got = {r.d: r.g for r in df.select("d", cal.gift_window(F.col("d"), DEFAULT).alias("g")).collect()}
    assert got[dt.date(2024, 6, 16)] == "fathers_day"
    assert got[dt.date(2024, 6, 7)] == "fathers_day"
    assert got[dt.date(2024, 6, 6)] == "fathers_day"  # ten days before it
    assert got[dt.date(2024, 6, 5)] is None
    assert got[dt.date(2024, 8, 18)] == "childrens_day"
    assert got[dt.date(2024, 8, 11)] == "childrens_day"
    assert got[dt.date(2024, 8, 10)] is None
    assert got[dt.date(2025, 10, 19)] == "mothers_day"


def _paths(rows):
    by_id = {c: (name, parent) for c, name, parent in rows}
    out = {}
    for c in by_id:
        seen, chain, cur = set(), [], c
        while True:
            if cur in seen:
                chain = None
                break
            seen.add(cur)
            chain.append(cur)
            parent = by_id[cur][1]
            if parent is None or parent not in by_id:
                break
            cur = parent
        if chain is None:
            out[c] = (None, None, None)
        else:
            out[c] = (chain[-1], len(chain) - 1, " > ".join(by_id[x][0] for x in reversed(chain)))
    return out


def test_category_paths_follow_any_depth_and_stop_at_cycles(spark):
    rows = [(1, "Root", None)] + [(i, f"L{i}", i - 1) for i in range(2, 40)]
    rows += [(100, "A", 101), (101, "B", 100), (102, "C", 101), (103, "Orphan", 999)]
    df = spark.createDataFrame(rows, "category_id bigint, name string, parent_id bigint")
    got = {r.category_id: (r.root_id, r.depth, r.path)
           for r in category_hierarchy_paths(df).collect()}
    assert got == _paths(rows)


def test_customer_lookup_routes_hot_and_anonymous_rows(spark):
    from tillstar.operators.facts import customer_key_lookup

    rows = [(i, 7 if i % 2 else (None if i % 3 == 0 else i % 11)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "row_id bigint, customer_id bigint")
    dim = spark.createDataFrame([(c, 100 + c) for c in range(1, 11)] + [(None, -1)],
                                "customer_id bigint, customer_key int")
    expected = {r: (100 + c if c is not None and 1 <= c <= 10 else -1) for r, c in rows}
    for fraction in (0.001, 0.3, 0.9):
        got = {r.row_id: r.customer_key for r in customer_key_lookup(
            df, dim, spread_col="row_id", hot_fraction=fraction).collect()}
        assert got == expected


def test_round_ratio_matches_exact_fractions_on_random_inputs(spark):
    from fractions import Fraction

    rnd = random.Random(3)
    cases = []
    for _ in range(300):
        den = rnd.choice([1, 2, 3, 7, 8, 20, 40, 400, 97, 1000, 12345])
        num = rnd.randrange(-5000, 5000)
        places = rnd.choice([0, 1, 2])
        scale = rnd.choice([1, 100])
        cases.append((num, den, places, scale))

    def expected(num, den, places, scale):
        q = Fraction(num * scale, den) * 10 ** places
        n = abs(q.numerator) * 2 + q.denominator
        r = n // (2 * q.denominator)
        return (r if q >= 0 else -r) / 10 ** places

    df = spark.createDataFrame(cases, "num bigint, den bigint, places int, scale int")
    got = []
    for places in (0, 1, 2):
        for scale in (1, 100):
            part = df.where((F.col("places") == places) & (F.col("scale") == scale)).select(
                "num", "den", F.lit(places).alias("places"), F.lit(scale).alias("scale"),
                round_ratio("num", "den", places, scale).alias("r"))
            got += [tuple(r) for r in part.collect()]
    assert len(got) == len(cases)
    for num, den, places, scale, r in got:
        assert r == expected(num, den, places, scale), (num, den, places, scale, r)
