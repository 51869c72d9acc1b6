"""Counts and means per speaker.

A speaker is a (speaker name, party name) group, compared exactly; NULL
names form groups of their own. Means are unweighted, in double, over the
stored single-precision scores: NULL scores are skipped, one NaN makes the
mean NaN, and zero vectors count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oratio.schema import EMOTIONS

GROUP = ("speaker_name", "party_name")


def count_global(df: DataFrame, column: str = "id", alias: str = "total_speeches") -> DataFrame:
    """One row: how many rows have a non-NULL ``column``; 0 for an empty table."""
    return df.agg(F.count(column).alias(alias))


def count_by_speaker(rows: DataFrame, id_col: str = "speech_id") -> DataFrame:
    """Speech count per (speaker name, party name)."""
    return rows.groupBy(*GROUP).agg(F.count(id_col).alias("speech_count"))


def speaker_means(scored_rows: DataFrame, count_col: str = "scored_speeches") -> DataFrame:
    """All five means and the number of scored rows per speaker, in one aggregation."""
    return scored_rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias(count_col), *[F.avg(e).alias(f"average_{e}") for e in EMOTIONS]
    )


def speaker_activity(scored: DataFrame) -> DataFrame:
    """Speech count, scored-speech count and the five means per speaker in one pass.

    ``scored`` is speeches left-joined to their score rows (``__nrc_id`` is
    NULL for an unscored speech) with the group names. Unscored speeches
    count as speeches but add only NULLs, which the means skip, so the means
    equal those of an inner join. Groups with no scored speech have
    ``scored_speeches`` 0.
    """
    return scored.groupBy(*GROUP).agg(
        F.count("speech_id").alias("speech_count"),
        F.count("__nrc_id").alias("scored_speeches"),
        *[F.avg(e).alias(f"average_{e}") for e in EMOTIONS],
    )
