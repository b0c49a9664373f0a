"""Bad source rows are set aside one by one, and everything else is published."""

import os

import pytest
from tests.fixtures import T, make_sources
from tillstar import __main__ as command
from tillstar import jobs
from tillstar.plans import quarantine
from tillstar.sources.schemas import  SOURCE_SCHEMAS


def test_clean_sources_set_nothing_aside(spark, tmp_path):
    assert quarantine.run_quarantined_load(spark, make_sources(spark), str(tmp_path)).count() == 0


def test_a_command_line_run_fails_when_rows_were_set_aside(spark, tmp_path, monkeypatch):
    report = [("payment", 1, "unresolved")]
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    monkeypatch.setattr(jobs, "quarantined_fact_load", lambda s, d: s.createDataFrame(report, "table string, id long, reason string"))
    monkeypatch.setattr(command, "job_names", lambda: ["quarantined_fact_load"])
    with pytest.raises(SystemExit) as stopped:
        command.main(["quarantined_fact_load", "anywhere", "--out", str(tmp_path / "report")])
    assert stopped.value.code == 1
    assert spark.read.parquet(str(tmp_path / "report")).count() == 1
    report.clear()
    command.main(["quarantined_fact_load", "anywhere", "--out", str(tmp_path / "report")])
