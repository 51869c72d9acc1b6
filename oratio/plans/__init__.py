"""Whole jobs: loads, integrity checks and reports, built from the operators.

Several jobs ship a ``<job>.sql`` file beside their code: plain SQL over the
exported tables (``speeches_csv``, ``speeches_typed``, ``wh_<table>``) that
states what the job returns. It runs on any SQL engine that can read the
tables (the tests use DuckDB) and serves as an independent check.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_ROOT = Path(__file__).resolve().parent.parent


def statement_sql(job: str) -> str | None:
    """The SQL file stating what ``job`` returns, or None when it has none."""
    for path in sorted(_PACKAGE_ROOT.rglob(f"{job}.sql")):
        return path.read_text()
    return None


def jobs_with_sql() -> list[str]:
    """Names of all jobs that ship a SQL statement of their result."""
    return sorted(p.stem for p in _PACKAGE_ROOT.rglob("*.sql"))
