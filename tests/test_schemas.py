"""Every warehouse table's job returns exactly its declared columns and types."""

import pytest

from tests.conftest import data_dir
from tillstar import jobs
from tillstar.sources.schemas import WAREHOUSE_TABLES, warehouse_schema


@pytest.mark.parametrize("table", WAREHOUSE_TABLES)
def test_job_schema_matches_declared_schema(spark, table):
    got = [(f.name, f.dataType.simpleString()) for f in getattr(jobs, table)(spark, data_dir("sf0.001")).schema]
    want = [(f.name, f.dataType.simpleString()) for f in warehouse_schema(table)]
    assert got == want
