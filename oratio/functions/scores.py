"""Emotion scores: reading written values, totals and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from oratio.functions.missing import _col, is_missing
from oratio.schema import EMOTIONS

# A written score: a decimal or exponent number, blanks allowed around it.
WRITTEN_NUMBER = r"^[ \t]*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[ \t]*\z"


def written_number(c: Column | str) -> Column:
    """A written decimal or exponent number as double, if finite in single precision; else NULL."""
    c = _col(c)
    value = F.when(c.rlike(WRITTEN_NUMBER), F.trim(c).try_cast("double"))
    return F.when(F.abs(value.cast("float")) < F.lit(float("inf")), value)


def parse_written_score(c: Column | str) -> Column:
    """A written score as double: 0.0 when missing, NULL when unreadable.

    Unreadable means anything but a decimal or exponent number, or a number
    that overflows single precision (it is stored as a REAL).
    """
    c = _col(c)
    return F.when(is_missing(c), F.lit(0.0)).otherwise(written_number(c))


def written_score_is_bad(c: Column | str) -> Column:
    """True when a written score is present but unreadable."""
    c = _col(c)
    return ~is_missing(c) & written_number(c).isNull()


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def score_total(columns: Sequence[str] = EMOTIONS) -> Column:
    """Sum of the scores that are neither NULL nor NaN; 0.0 when none is."""
    return sum((F.when(_present(F.col(c)), F.col(c)).otherwise(F.lit(0.0)) for c in columns), F.lit(0.0))


def missing_score_count(columns: Sequence[str] = EMOTIONS) -> Column:
    """How many of the scores are NULL or NaN."""
    return sum((F.when(_present(F.col(c)), 0).otherwise(1) for c in columns), F.lit(0)).cast("int")


def score_shares(total: Column, columns: Sequence[str] = EMOTIONS) -> dict[str, Column]:
    """Each score as a share of the total.

    A zero total gives five zeros (this includes rows whose scores cancel);
    otherwise a missing score gives NaN, so one unknown score keeps its
    speaker's mean unknown rather than silently shrinking it.
    """
    nan = F.lit(float("nan"))
    return {
        c: F.when(total == 0, F.lit(0.0)).when(_present(F.col(c)), F.col(c) / total).otherwise(nan)
        for c in columns
    }
