"""Top-k and bottom-k of a small per-speaker result.

Ties break by speaker name, then party name, ascending with NULLs last, so
the kept rows are fully determined. ``orderBy(...).limit(k)`` plans as a
TakeOrderedAndProject: each partition keeps its own k best rows and only
those are merged, so no full sort happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oratio.schema import TOP_K


def tie_break() -> list[Column]:
    """Speaker name, then party name, ascending, NULLs last."""
    return [F.col("speaker_name").asc_nulls_last(), F.col("party_name").asc_nulls_last()]


def highest_first(measure: str) -> list[Column]:
    """Order for "highest" lists: an unknown (NULL) mean first, then NaN, then the largest."""
    return [F.col(measure).desc_nulls_first(), *tie_break()]


def lowest_first(measure: str) -> list[Column]:
    """Order for "lowest" lists: the smallest first, then NaN, then NULL."""
    return [F.col(measure).asc_nulls_last(), *tie_break()]


def top_k(rows: DataFrame, measure: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows with the largest ``measure``."""
    return rows.orderBy(*highest_first(measure)).limit(k)


def bottom_k(rows: DataFrame, measure: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows with the smallest ``measure``."""
    return rows.orderBy(*lowest_first(measure)).limit(k)
