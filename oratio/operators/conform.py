"""Checking and narrowing a corpus to the columns loads use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oratio.schema import REQUIRED_COLUMNS, ROW_ID


class MissingColumnsError(ValueError):
    """The corpus lacks required columns; raised before anything is written."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("corpus is missing required columns: " + ", ".join(self.missing))


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required columns absent from ``df``, compared by exact (case-sensitive) name."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def conform_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, keep: Sequence[str] = (ROW_ID,)
) -> DataFrame:
    """Keep ``keep`` (when present) and the required columns; fail naming every absent one.

    Columns are bound by name, so their order in the input does not matter.
    """
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)
    kept = [c for c in keep if c in df.columns]
    return df.select(*[df[c] for c in kept + list(required)])
