"""Approximate user cube against the exact one, and cube plans."""

import re

import pytest

from tests.conftest import data_dir
from tillstar import jobs
from tillstar.functions import keys


def test_approx_users_within_bound_and_exact_when_small(spark):
    exact = {(r.month, r.source): (r.active_users, r.sessions)
             for r in jobs.cube_active_users(spark, data_dir()).collect()}
    approx = {(r.month, r.source): (r.active_users, r.sessions)
              for r in jobs.approx_active_users_cube(spark, data_dir()).collect()}
    assert set(approx) == set(exact)
    for cell, (users, sessions) in exact.items():
        got_users, got_sessions = approx[cell]
        assert got_sessions == sessions
        if users < 100:
            assert got_users == users, cell
        else:
            assert abs(got_users - users) <= 0.05 * users, cell


def test_sales_cube_reads_the_facts_once(spark):
    plan = jobs.cube_sales(spark, data_dir())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("sales_order.parquet") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_users_are_counted_without_copying_user_ids(spark):
    assert "Expand" not in _plan(jobs.active_users_by_month(spark, data_dir()))


def test_user_totals_add_up_counts_instead_of_user_ids(spark):
    for query in (jobs.mart_active_users_daily, jobs.mart_active_users_monthly):
        expanded = [line for line in _plan(query(spark, data_dir())).splitlines() if "Expand" in line]
        assert expanded and not any("active_user_key" in line for line in expanded)


def test_user_cube_adds_up_counts_instead_of_user_ids(spark):
    expanded = [line for line in _plan(jobs.cube_active_users(spark, data_dir())).splitlines() if "Expand" in line]
    assert expanded and not any("active_user_key" in line for line in expanded)


def test_sessions_are_told_apart_in_partitions_of_a_fixed_number(spark):
    plan = _plan(jobs.web_conversion(spark, data_dir()))
    assert any("session_id" in line and "REPARTITION_BY_NUM" in line for line in plan.splitlines())


@pytest.mark.parametrize("key", ["session_id", "customer"])
def test_partitions_of_sessions_grow_with_their_number(spark, monkeypatch, key):
    monkeypatch.setattr(keys, "PARTITION_ROWS", 100)
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/web_session.parquet").count()
    plan = _plan(jobs.avg_monthly_active_users(spark, data_dir("sf0.001")))
    partitions = re.findall(rf"hashpartitioning\({key}#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)
    assert partitions and all((int(n) - 1) * 100 < rows <= int(n) * 100 for n in partitions)


@pytest.mark.parametrize("query, key", [(jobs.fact_sales_order, "order_id"), (jobs.fact_web_session, "session_id"), (jobs.fact_payment, "order_id")])
def test_facts_are_joined_in_partitions_of_a_fixed_number(spark, query, key):
    plan = _plan(query(spark, data_dir()))
    assert any(key in line and "REPARTITION_BY_NUM" in line for line in plan.splitlines())


@pytest.mark.parametrize("query, key", [
    (jobs.dq_payment_rules, "order_id"), (jobs.dq_primary_keys, "session_id"), (jobs.dq_order_in_session, "bucket"),
    (jobs.dq_foreign_keys, "value"), (jobs.dq_time_rules, "customer_id")])
def test_rules_are_checked_in_partitions_of_a_fixed_number(spark, query, key):
    plan = _plan(query(spark, data_dir()))
    assert any(key in line and "REPARTITION_BY_NUM" in line for line in plan.splitlines())


@pytest.mark.parametrize("query", [jobs.mart_active_users_daily, jobs.cube_active_users, jobs.active_users_by_month])
def test_sessions_without_customer_are_counted_before_the_shuffle(spark, query):
    shuffles = [line for line in _plan(query(spark, data_dir())).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("active_user_key" in line for line in shuffles)


def test_repeated_sessions_of_the_fact_are_found_without_sorting(spark):
    assert "SortAggregate" not in _plan(jobs.fact_web_session(spark, data_dir()))
