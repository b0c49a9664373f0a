"""The order-in-session sweep against brute force; streams against the batch marts."""

import datetime as dt
import os
import random
import shutil
import tempfile

from decimal import Decimal as Dm

from tests.compare import same_rows
from tests.fixtures import T, clean_rows, make_sources, rows_to_df
from tillstar.config import DEFAULT
from tillstar.operators import marts, quality
from tillstar.operators.star import Star
from tillstar.streaming import marts as streams


def test_order_in_session_sweep_matches_brute_force(spark):
    rnd = random.Random(11)
    base = T(2024, 3, 1, 0, 0, 0)
    sessions, orders = [], []
    for sid in range(600):
        cust = rnd.choice([10, 11, 12, None])
        start = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        end = None if rnd.random() < 0.05 else start + dt.timedelta(minutes=rnd.randrange(-5, 60 * 30))
        sessions.append((sid, cust, start, end, "ads", "mobile"))
    for oid in range(400):
        cust = rnd.choice([10, 11, 12])
        when = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 21))
        if rnd.random() < 0.2:  # exactly on a session bound
            s = rnd.choice(sessions)
            when = s[2] if s[3] is None or rnd.random() < 0.5 else s[3]
        channel = 1 if rnd.random() < 0.8 else 2
        orders.append((oid, cust, channel, None if channel == 1 else 1, when, None, 1001, "PAID",
                       "ARS", Dm("1.00"), Dm("0.21"), Dm("0.00"), Dm("1.21")))
    src = make_sources(spark, web_session=sessions, sales_order=orders)
    got = {r.offending_key for r in quality.evaluate(src, DEFAULT, [quality.ORDER_IN_SESSION]).collect()}
    expected = set()
    for o in orders:
        if o[2] != 1:
            continue
        covered = any(s[1] == o[1] and s[2] <= o[4] and (s[3] is None or o[4] <= s[3])
                      for s in sessions)
        if not covered:
            expected.add(str(o[0]))
    assert got == expected


def _write_parts(spark, table, rows, folder, parts):
    """Split rows into files written one after another, in arrival order."""
    os.makedirs(folder, exist_ok=True)
    size = max(1, len(rows) // parts + 1)
    for i in range(0, len(rows), size):
        rows_to_df(spark, table, rows[i:i + size]).coalesce(1).write.mode("append").parquet(folder)


def test_user_stream_with_restart_equals_the_batch_mart(spark):
    rnd = random.Random(5)
    rows = []
    for sid in range(300):
        start = T(2024, 1, 1, 8, 0, 0) + dt.timedelta(hours=rnd.randrange(0, 24 * 40))
        rows.append((sid, rnd.choice([10, 11, None]), start, start + dt.timedelta(minutes=9),
                     rnd.choice(["ads", "direct", None, "Ads"]), rnd.choice(["mobile", None])))
    # Late arrivals and repeated copies, as a live feed delivers them.
    arrival = rows[:]
    rnd.shuffle(arrival)
    arrival += rnd.sample(rows, 30)
    work = tempfile.mkdtemp(prefix="stream-users-")
    inbox = os.path.join(work, "inbox")
    _write_parts(spark, "web_session", arrival[:200], inbox, 3)
    store, checkpoint = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    streams.stream_active_users_daily(spark, inbox, store, checkpoint, files_per_trigger=1)
    # Restart from the checkpoint after more files arrive.
    _write_parts(spark, "web_session", arrival[200:], inbox, 3)
    result = streams.stream_active_users_daily(spark, inbox, store, checkpoint,
                                               files_per_trigger=1)
    batch = marts.mart_active_users_daily(Star(spark, make_sources(spark, web_session=rows)))
    ok, message = same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in batch.collect()])
    assert ok, message


def test_users_stream_writes_one_file_a_day_in_each_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-days-")
    noon = dt.datetime(2024, 3, 1, 12)
    sessions = [(i, i, noon + dt.timedelta(days=i % 3), None, "ads", None) for i in range(1, 200)]
    inbox, store = os.path.join(work, "inbox"), os.path.join(work, "store")
    _write_parts(spark, "web_session", sessions, inbox, 1)
    streams.stream_active_users_daily(spark, inbox, store, os.path.join(work, "checkpoint"))
    stored = spark.read.parquet(os.path.join(store, "users")).inputFiles()
    assert len(stored) == len({os.path.dirname(file) for file in stored}) == 3


def test_sales_stream_counts_repeated_orders_once(spark):
    rows = clean_rows()
    work = tempfile.mkdtemp(prefix="stream-sales-")
    inbox = os.path.join(work, "inbox")
    arrival = rows["sales_order"] + rows["sales_order"][:2]
    _write_parts(spark, "sales_order", arrival, inbox, 3)
    source_dir = os.path.join(work, "sources")
    for table in ("payment", "postal_address", "province", "retail_store"):
        rows_to_df(spark, table, rows[table]).write.parquet(os.path.join(source_dir, f"{table}.parquet"))
    result = streams.stream_sales_daily(spark, inbox, source_dir, os.path.join(work, "store"),
                                        os.path.join(work, "checkpoint"), files_per_trigger=1)
    batch = marts.mart_sales_daily(Star(spark, make_sources(spark)))
    ok, message = same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in batch.collect()])
    assert ok, message


def test_survey_stream_resumes_without_loss_or_double_counting(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([10, None]), rnd.choice([1, 2, 2, 9]), rnd.randint(0, 10), None,
             T(2024, 1, 1, 8, 0, 0) + dt.timedelta(hours=rnd.randrange(0, 24 * 20))) for i in range(200)]
    work = tempfile.mkdtemp(prefix="stream-nps-")
    inbox, store, checkpoint = (os.path.join(work, f) for f in ("inbox", "store", "checkpoint"))
    _write_parts(spark, "nps_response", rows[:120], inbox, 2)
    streams.stream_nps_daily(spark, inbox, store, checkpoint, files_per_trigger=1)
    # The last batch stopped before Spark noted its end, so it is played again.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    _write_parts(spark, "nps_response", rows[120:], inbox, 2)
    result = streams.stream_nps_daily(spark, inbox, store, checkpoint, files_per_trigger=1)
    batch = marts.mart_nps_daily(Star(spark, make_sources(spark, nps_response=rows)))
    ok, message = same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in batch.select(result.columns).collect()])
    assert ok, message
