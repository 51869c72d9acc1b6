"""Constraint checks on a small hand-built warehouse with one planted violation of each kind."""

from __future__ import annotations

import datetime as dt

import pytest

from oratio.operators import checks
from oratio.schema import WAREHOUSE_SCHEMAS


@pytest.fixture(scope="module")
def broken(spark):
    nan = float("nan")
    rows = {
        "party": [(1, "Red"), (2, "Blue"), (3, "Red")],  # 'Red' twice
        "politician": [(1, "Ada", 1), (2, "Bo", 9), (3, None, 2)],  # party 9 dangles; a NULL name
        "date_dim": [(1, dt.date(2020, 1, 1), 1, 1, 2020), (2, dt.date(2020, 1, 3), 3, 1, 2020)],  # 2020-01-02 missing
        "nrc_encoding": [(1, 1.0, 0.0, 0.0, 0.0, 0.0), (2, nan, 0.0, 0.0, 0.0, 0.0), (3, 0.0, 0.0, 0.0, 0.0, 0.0)],
        "speech": [(1, 1, 1, "t", 1), (1, 1, 1, "t", 1), (2, 2, 2, None, 7), (3, None, None, None, None)],
    }
    return {t: spark.createDataFrame(r, WAREHOUSE_SCHEMAS[t].simpleString().replace("struct<", "").rstrip(">")
                                     .replace(":", " ")) for t, r in rows.items()}


def test_unique(broken):
    got = sorted((r.table_name, r.key_columns, tuple(r.key_value), r.occurrences)
                 for r in checks.check_unique(broken).collect())
    assert got == [("party", "name", ("Red",), 2), ("speech", "id", ("1",), 2)]


def test_not_null_passes_nan(broken):
    got = [(r.table_name, r.column_name, r.row_id) for r in checks.check_not_null(broken).collect()]
    assert got == [("politician", "name", 3)]


def test_foreign_keys(broken):
    got = sorted((r.child_table, r.child_column, r.child_id, r.missing_value)
                 for r in checks.check_foreign_keys(broken).collect())
    assert got == [("politician", "party", 2, 9), ("speech", "nrc_encoding", 2, 7)]


def test_report_counts_every_target(broken):
    report = {(r.check, r.table_name, r.column_names): r.violations for r in checks.integrity_report(broken).collect()}
    assert len(report) == 8 + 16 + 4
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        ("unique", "party", "name"): 1,
        ("unique", "speech", "id"): 1,
        ("not_null", "politician", "name"): 1,
        ("foreign_key", "politician", "party"): 1,
        ("foreign_key", "speech", "nrc_encoding"): 1,
    }


def test_unreferenced_scores_and_gaps(broken):
    assert [r.nrc_id for r in checks.unreferenced_scores(broken).collect()] == [2, 3]
    assert [r.missing_date for r in checks.date_dim_gaps(broken["date_dim"]).collect()] == [dt.date(2020, 1, 2)]


def test_gaps_of_empty_calendar(spark):
    empty = spark.createDataFrame([], WAREHOUSE_SCHEMAS["date_dim"])
    assert checks.date_dim_gaps(empty).count() == 0
