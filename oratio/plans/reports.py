"""The twelve warehouse reports and their shared bases.

* ``total_speeches``: how many speeches the warehouse holds.
* ``top_speakers_by_count``: the ten speakers with the most speeches.
* ``highest_<emotion>`` / ``lowest_<emotion>``: the ten speakers with the
  highest / lowest mean score, for each of the five emotions.

A speaker is a (politician name, party name) pair, so someone who changed
party is ranked once per party. Speeches join their politician (inner),
the politician's party (left, so speakers without a known party stay with a
NULL party name) and, for the means, their score row (inner).

The ranking reports share one aggregation: the suite computes counts and
all five means per speaker once, in a single pass over the facts, and ranks
that small per-speaker result eleven ways with one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oratio.operators.aggregates import (
    GROUP,
    count_by_speaker,
    count_global,
    speaker_activity,
    speaker_means,
)
from oratio.operators.joins import speaker_speeches, speeches_with_scores
from oratio.operators.ranking import bottom_k, tie_break, top_k
from oratio.schema import EMOTIONS, TOP_K

REPORT_NAMES: tuple[str, ...] = ("total_speeches", "top_speakers_by_count") + tuple(
    f"{direction}_{e}" for e in EMOTIONS for direction in ("highest", "lowest")
)


def total_speeches(wh: dict[str, DataFrame]) -> DataFrame:
    """One row: the number of speeches (rows with an id), repeated rows included."""
    return count_global(wh["speech"], "id", "total_speeches")


def speech_counts_by_speaker(wh: dict[str, DataFrame]) -> DataFrame:
    """Speech count of every speaker with at least one speech, without a limit."""
    return count_by_speaker(speaker_speeches(wh)).select(*GROUP, "speech_count")


def top_speakers_by_count(wh: dict[str, DataFrame], k: int = TOP_K) -> DataFrame:
    """The ``k`` speakers with the most speeches."""
    return top_k(speech_counts_by_speaker(wh), "speech_count", k)


def scored_speeches(wh: dict[str, DataFrame]) -> DataFrame:
    """Speeches with their speaker names and stored scores (inner join to the score rows)."""
    return speeches_with_scores(wh, "inner").select(*GROUP, *EMOTIONS)


def speaker_emotion_means(wh: dict[str, DataFrame]) -> DataFrame:
    """Per speaker: the number of scored speeches and the mean of each of the five scores."""
    return speaker_means(scored_speeches(wh))


def party_emotion_means(wh: dict[str, DataFrame]) -> DataFrame:
    """Per party name (NULL for speakers without a known party): scored speeches and the five means."""
    rows = scored_speeches(wh)
    return rows.groupBy("party_name").agg(
        F.count(F.lit(1)).alias("scored_speeches"), *[F.avg(e).alias(f"average_{e}") for e in EMOTIONS]
    )


def monthly_emotion_means(wh: dict[str, DataFrame]) -> DataFrame:
    """Per calendar month of the speech day: scored speeches and the five means.

    Speeches join their day (inner, so undated speeches drop out) and their
    score row (inner); the calendar side is bounded by the number of days.
    """
    s = wh["speech"].select("speech_date", "nrc_encoding")
    d = wh["date_dim"].select(F.col("id").alias("__day_id"), "year", "month")
    n = wh["nrc_encoding"].select(F.col("id").alias("__nrc_id"), *EMOTIONS)
    rows = s.join(d, s["speech_date"] == d["__day_id"]).join(n, s["nrc_encoding"] == n["__nrc_id"])
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("scored_speeches"), *[F.avg(e).alias(f"average_{e}") for e in EMOTIONS]
    )


def rank_speakers(wh: dict[str, DataFrame], emotion: str, highest: bool, k: int = TOP_K) -> DataFrame:
    """The ``k`` speakers with the highest (or lowest) mean ``emotion``."""
    measure = f"average_{emotion}"
    means = scored_speeches(wh).groupBy(*GROUP).agg(F.avg(emotion).alias(measure))
    return (top_k if highest else bottom_k)(means, measure, k)


def _ranking_key(value, highest):
    """Sort keys that order "highest" and "lowest" lists with one ascending window.

    highest: NULL first, then NaN, then the largest number; lowest: the
    smallest number first, then NaN, then NULL.
    """
    is_nan = F.isnan(value)
    rank_class = F.when(highest, F.when(value.isNull(), 0).when(is_nan, 1).otherwise(2)).otherwise(
        F.when(value.isNull(), 2).when(is_nan, 1).otherwise(0)
    )
    magnitude = F.when(value.isNull() | is_nan, F.lit(0.0)).when(highest, -value).otherwise(value)
    return rank_class, magnitude


def _ranking_entries(with_total: bool) -> list:
    """One entry per ranking (and, with ``with_total``, the total) for each per-speaker row."""
    entries = [F.struct(F.lit("top_speakers_by_count").alias("report"), F.lit(True).alias("highest"),
                        F.col("speech_count").cast("double").alias("value"),
                        (F.col("speech_count") > 0).alias("ranked"))]
    for e in EMOTIONS:
        for highest in (True, False):
            entries.append(F.struct(F.lit(f"{'highest' if highest else 'lowest'}_{e}").alias("report"),
                                    F.lit(highest).alias("highest"), F.col(f"average_{e}").alias("value"),
                                    (F.col("scored_speeches") > 0).alias("ranked")))
    return entries


def _rank_entries(stacked: DataFrame, k: int) -> DataFrame:
    """Number the entries of each report from 1 in its order and keep the first ``k``.

    Spark keeps only the first ``k`` entries of each report per task before
    the window's shuffle, so the shuffle carries at most k rows per report
    and task.
    """
    rank_class, magnitude = _ranking_key(F.col("value"), F.col("highest"))
    order = Window.partitionBy("report").orderBy(rank_class, magnitude, *tie_break())
    ranked = stacked.filter(F.col("ranked")).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "report", F.col("rank").cast("int").alias("rank"), *GROUP, F.col("value").cast("double").alias("value")
    )


def report_suite_from(activity: DataFrame, total: DataFrame, k: int = TOP_K) -> DataFrame:
    """All twelve reports as one long result from a per-speaker activity table.

    ``activity`` has ``speech_count``, ``scored_speeches`` and the five
    ``average_<emotion>`` columns per speaker; ``total`` one row with
    ``total_speeches``. The eleven rankings come from one pass: each speaker
    row is stacked into one entry per ranking, and a single window numbers
    the entries of each ranking.
    """
    stacked = activity.select(*GROUP, F.explode(F.array(*_ranking_entries(False))).alias("r")).select(*GROUP, "r.*")
    totals = total.select(
        F.lit("total_speeches").alias("report"),
        F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("speaker_name"),
        F.lit(None).cast("string").alias("party_name"),
        F.col("total_speeches").cast("double").alias("value"),
    )
    return totals.unionByName(_rank_entries(stacked, k))


def warehouse_report_suite(wh: dict[str, DataFrame], k: int = TOP_K) -> DataFrame:
    """All twelve warehouse reports in one job, as (report, rank, speaker_name, party_name, value)."""
    activity = speaker_activity(speeches_with_scores(wh, "left"))
    return report_suite_from(activity, total_speeches(wh), k)


def corpus_report_suite(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """The twelve reports straight from a corpus's clean rows, without writing a warehouse.

    Only accepted rows (``reject_reason`` NULL) count; their scores count in
    single precision, as a load would store them. One aggregation with two
    grouping sets, per speaker and overall, yields every count, mean and the
    total in a single scan of the corpus; conditional aggregates stand in for
    a filter, so each row is classified once.
    """
    ok = F.col("reject_reason").isNull()
    grouped = clean.groupingSets([list(GROUP), []], *GROUP).agg(
        F.grouping_id().alias("__set"),
        F.count_if(ok).alias("speech_count"),
        *[F.avg(F.when(ok, F.col(e).cast("float"))).alias(f"average_{e}") for e in EMOTIONS],
    ).withColumn("scored_speeches", F.col("speech_count"))
    total_entry = F.struct(F.lit("total_speeches").alias("report"), F.lit(True).alias("highest"),
                           F.col("speech_count").cast("double").alias("value"), F.lit(True).alias("ranked"))
    entries = F.when(F.col("__set") == 0, F.array(*_ranking_entries(False))).otherwise(F.array(total_entry))
    stacked = grouped.select(*GROUP, F.explode(entries).alias("r")).select(*GROUP, "r.*")
    ranked = _rank_entries(stacked, k)
    # An empty corpus has no grand-total group; report a total of 0 then.
    zero = clean.sparkSession.range(1).select(
        F.lit("total_speeches").alias("report"), F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("speaker_name"), F.lit(None).cast("string").alias("party_name"),
        F.lit(0.0).alias("value"),
    )
    return ranked.unionByName(zero.join(ranked.select("report"), "report", "left_anti"))


__all__ = [
    "REPORT_NAMES",
    "corpus_report_suite",
    "monthly_emotion_means",
    "party_emotion_means",
    "rank_speakers",
    "report_suite_from",
    "scored_speeches",
    "speaker_emotion_means",
    "speech_counts_by_speaker",
    "top_speakers_by_count",
    "total_speeches",
    "warehouse_report_suite",
]
