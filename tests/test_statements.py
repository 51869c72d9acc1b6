"""Corpus, check and join jobs against the SQL statements shipped beside them."""

from __future__ import annotations

import pytest

from oratio.plans import jobs, statement_sql
from tests.conftest import duckdb_rows, spark_rows

CORPUS_JOBS = {
    "conform_columns": "conform_written_columns",
    "parse_date": "parse_date",
    "fill_missing_scores": "fill_missing_scores",
    "reject_rows": "reject_rows",
    "date_bounds": "date_bounds",
    "date_dim_observed": "date_dim_observed",
    "load_summary_raw": "load_summary_raw",
    "corpus_reports_raw": "corpus_reports_raw",
    "typed_scan": "typed_scan",
    "score_total": "score_total",
    "zero_total_flag": "zero_total_flag",
    "normalize_scores": "normalize_scores",
    "scores_all": "scores_all",
    "skipped_rows_proportional": "skipped_rows_proportional",
    "load_summary_proportional": "load_summary_proportional",
    "corpus_reports_proportional": "corpus_reports_proportional",
}

WAREHOUSE_JOBS = [
    "check_unique",
    "check_not_null",
    "check_foreign_keys",
    "warehouse_integrity_report",
    "unreferenced_scores",
    "date_dim_gaps",
    "join_speech_politician",
    "join_politician_party",
    "join_speech_scores",
]


@pytest.mark.parametrize("statement", WAREHOUSE_JOBS)
def test_warehouse_job_matches_statement(spark, odd_dir, statement):
    df = getattr(jobs, statement)(spark, odd_dir)
    assert spark_rows(df) == duckdb_rows(statement_sql(statement), odd_dir)
