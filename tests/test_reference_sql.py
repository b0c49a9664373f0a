"""Every query with reference SQL returns the same rows as DuckDB over the sources."""

import os

import duckdb
import pytest

from tests.compare import same_rows
from tests.conftest import data_dir
from tillstar import jobs
from tillstar.operators import oracles
from tillstar.sources.schemas import SOURCE_TABLES


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir(), t)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("query", oracles.available())
def test_query_matches_reference_sql(spark, duck, query):
    df = getattr(jobs, query)(spark, data_dir())
    actual = [tuple(r) for r in df.collect()]
    rel = duck.sql(oracles.reference_sql(query))
    expected = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    ok, message = same_rows(actual, expected)
    assert ok, message
