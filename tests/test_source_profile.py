"""Column profiles, and sources read from CSV extracts instead of Parquet."""

import os

import duckdb
import pytest

from tests.conftest import data_dir
from tests.fixtures import T, clean_rows, make_sources
from tillstar import jobs
from tillstar.sources.csv_format import CSV_WRITE
from tillstar.sources.profile import column_profile, source_profile
from tillstar.sources.reader import SourceError, read_sources, read_table
from tillstar.sources.schemas import SOURCE_TABLES

# Made-up comments that a careless CSV reader would change.
COMMENTS = [None, "", " ", "NULL", 'say "so"', '"', ",", "a\nb", "a\r\nb", "\\", "\\\"x", "Ñandú", " edge ", "ñ", "\t", "#x", "x" * 5000]


def write_extracts(sources, folder, fmt):
    for table, df in sources.items():
        df.write.options(**(CSV_WRITE if fmt == "csv" else {})).format(fmt).save(f"{folder}/{table}.{fmt}")
    return str(folder)


@pytest.fixture
def csv_jobs(spark):
    spark.conf.set("spark.tillstar.source.format", "csv")
    yield
    spark.conf.unset("spark.tillstar.source.format")


def sources_with_comments(spark):
    answers = [(i, None, 1, i % 11, c, T(2024, 1, 1, 0, 0, i)) for i, c in enumerate(COMMENTS)]
    return make_sources(spark, nps_response=[*answers, answers[-1]])


def test_profile_of_tricky_values(spark, tmp_path):
    folder = write_extracts(sources_with_comments(spark), tmp_path, "csv")
    answers = read_table(spark, folder, "nps_response", "csv")
    assert sorted(r.comment or "" for r in answers.collect()) == sorted(c or "" for c in [*COMMENTS, COMMENTS[-1]])
    got = {r.column: tuple(r)[2:] for r in column_profile(answers, "nps_response").collect()}
    assert got == {
        "nps_id": (18, 0, 17, "0", "16"), "customer_id": (18, 18, 0, None, None), "channel_id": (18, 0, 1, "1", "1"),
        "score": (18, 0, 11, "0", "10"), "comment": (18, 1, 16, "", "ñ"),
        "responded_at": (18, 0, 17, "2024-01-01 00:00:00", "2024-01-01 00:00:16")}


def test_empty_table_has_a_profile(spark):
    got = column_profile(make_sources(spark).province.where("false"), "province").collect()
    assert [tuple(r) for r in got] == [("province", c, 0, 0, 0, None, None) for c in ("province_id", "name", "code")]


def test_csv_and_parquet_have_the_same_profile(spark, tmp_path):
    sources = read_sources(spark, data_dir("sf0.001"))
    extracts = read_sources(spark, write_extracts(sources, tmp_path, "csv"), "csv")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in source_profile(extracts).collect()}
    assert got == {tuple(r)[:2]: tuple(r)[2:] for r in source_profile(sources).collect()}
    con = duckdb.connect()
    for table, df in sources.items():
        path = os.path.join(data_dir("sf0.001"), f"{table}.parquet")
        for c in df.columns:
            expected = con.sql(f'SELECT count(*), count(*) - count({c}), count(DISTINCT {c}), CAST(min({c}) AS VARCHAR), '
                               f"CAST(max({c}) AS VARCHAR) FROM '{path}'").fetchall()[0]
            assert got[table, c] == expected, (table, c)


def test_missing_and_unreadable_extracts_fail(spark, tmp_path, csv_jobs):
    folder = write_extracts(make_sources(spark), tmp_path, "csv")
    assert {tuple(r) for r in jobs.source_load(spark, folder).collect()} == {
        (t, len(clean_rows()[t]), len(read_table(spark, folder, t, "csv").columns), True) for t in SOURCE_TABLES}
    for name, text in (("province", "province_id,name,code\none,Valle,VAL\n"), ("retail_store", "store_id,address_id,name\n1,1,One\n")):
        bad = tmp_path / f"bad-{name}"
        bad.mkdir()
        (bad / f"{name}.csv").write_text(text)
        with pytest.raises(Exception):
            column_profile(read_table(spark, str(bad), name, "csv"), name).collect()
    with pytest.raises(SourceError, match="province"):
        jobs.source_load(spark, str(tmp_path / "nowhere"))


def test_jobs_and_streams_give_the_same_rows_from_csv(spark, tmp_path, csv_jobs):
    sources = sources_with_comments(spark)
    folder = write_extracts(sources, write_extracts(sources, tmp_path, "csv"), "parquet")
    names = ("fact_nps", "fact_sales_order", "customer_profile", "stream_nps_daily", "stream_sales_daily", "stream_active_users_daily")
    run = lambda: {n: sorted(map(repr, getattr(jobs, n)(spark, folder).collect())) for n in names}
    from_csv = run()
    spark.conf.set("spark.tillstar.source.format", "parquet")
    assert from_csv == run() and all(from_csv.values())
