"""Plan shape: no Python in the hot path, reports read no speech text, dimensions are broadcast."""

from __future__ import annotations

import pytest

from oratio.plans import jobs


def _plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("+- == Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["warehouse_report_suite", "corpus_reports_raw", "corpus_reports_proportional",
                                  "load_summary_raw", "warehouse_integrity_report", "highest_anger"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.mark.parametrize("name", ["warehouse_report_suite", "highest_joy", "top_speakers_by_count",
                                  "corpus_reports_raw"])
def test_reports_do_not_read_text(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("text:" not in s.lower() for s in scans)


def test_dimension_joins_are_broadcast(spark, sf001):
    plan = _plan(jobs.warehouse_report_suite(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_suite_ranks_with_one_window_per_suite(spark, sf001):
    plan = _plan(jobs.corpus_reports_raw(spark, sf001))
    assert plan.count("FileScan") == 1
    assert "WindowGroupLimit" in plan
