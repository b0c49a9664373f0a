"""Warehouse build and publish, CSV export round trip, reload, incremental upsert."""

import datetime as dt
import os
import tempfile
import threading

import pytest

from tests.compare import same_rows
from tests.fixtures import clean_rows, make_sources
from tillstar import __main__, jobs
from tillstar.operators.star import Star
from tillstar.plans import exports


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_csv_sources_give_the_same_rows_as_parquet(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="extracts-")
    for table, df in make_sources(spark).items():
        df.write.parquet(f"{folder}/{table}.parquet")
        df.write.options(**exports.CSV_WRITE).csv(f"{folder}/{table}.csv")
    expected = {name: rows_of(getattr(jobs, name)(spark, folder)) for name in ("fact_sales_order", "fact_nps", "dim_store")}
    spark.conf.set("spark.tillstar.source.format", "csv")
    try:
        for name, rows in expected.items():
            ok, message = same_rows(rows_of(getattr(jobs, name)(spark, folder)), rows)
            assert ok, (name, message)
    finally:
        spark.conf.unset("spark.tillstar.source.format")


def test_rejected_loads_end_the_command_with_status_one(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="extracts-")
    rows = clean_rows()
    rows["nps_response"].append((900, 10, 1, 11, None, rows["nps_response"][0][5]))
    for table, df in make_sources(spark, rows=rows).items():
        df.write.parquet(f"{folder}/{table}.parquet")
    monkeypatch.setattr(__main__, "build_session", lambda master: spark)
    for job in ("checked_fact_load", "source_validation_report"):
        with pytest.raises(SystemExit) as stop:
            __main__.main([job, folder])
        assert stop.value.code == 1


def test_query_export_reads_back_the_same_rows(spark):
    df = Star(spark, make_sources(spark)).dim_store
    back, rows = exports.query_export(df, tempfile.mkdtemp(prefix="query-export-") + "/stores.csv")
    assert rows == df.count()
    ok, message = same_rows(rows_of(back), rows_of(df))
    assert ok, message
