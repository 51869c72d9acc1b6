"""Column expressions shared by every job: missing values, dates and scores.

All of them are built from pyspark.sql.functions, so they run inside
whole-stage code generation on the executors; none is a Python UDF.
"""

from oratio.functions.dates import (
    calendar_day,
    date_parts,
    parse_written_date,
    written_date_status,
    written_day,
)
from oratio.functions.missing import is_missing, null_if_missing
from oratio.functions.scores import (
    missing_score_count,
    parse_written_score,
    score_shares,
    score_total,
    written_number,
    written_score_is_bad,
)

__all__ = [
    "calendar_day",
    "date_parts",
    "parse_written_date",
    "written_date_status",
    "written_day",
    "is_missing",
    "null_if_missing",
    "missing_score_count",
    "parse_written_score",
    "score_shares",
    "score_total",
    "written_number",
    "written_score_is_bad",
]
