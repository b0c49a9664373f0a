"""Physical plans of the read-only jobs: no cartesian products, no Python per row."""

import pytest

from tests.conftest import data_dir
from tillstar import jobs

WRITING_JOBS = {
    "source_load", "warehouse_build", "checked_fact_load", "quarantined_fact_load", "table_export", "warehouse_reload",
    "kpi_report_exports", "incremental_star_load", "stream_active_users_daily",
    "stream_sales_daily", "category_hierarchy_paths",
}
READ_ONLY = sorted(n for n in dir(jobs) if not n.startswith("_") and n not in WRITING_JOBS
                   and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "")
                   == jobs.__name__)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("query", READ_ONLY)
def test_plan_has_no_cartesian_product_or_python(spark, query):
    df = getattr(jobs, query)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{query}: {op}"
