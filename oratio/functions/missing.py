"""Missing values in text read from CSV."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oratio.schema import MISSING_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or exactly one of the missing-value tokens.

    Tokens compare exactly: ' NA' or 'na ' are values, not missing.
    """
    c = _col(c)
    return c.isNull() | c.isin(list(MISSING_TOKENS))


def null_if_missing(c: Column | str) -> Column:
    """The value, or NULL when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)
