"""Estimated emotion scores for speeches that came without any.

A score counts the words of an emotion, so it grows with a speech's length, at a rate that differs from
speaker to speaker. Each speaker's rate is learned from their scored speeches; with few words of these it stays
close to the rate of all speakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oratio.functions.scores import missing_score_count
from oratio.schema import EMOTIONS, ROW_ID, SPEAKER, TEXT

#: Words at which a speaker's own rate counts as much as that of all speakers.
SHARED_WORDS = 500


def estimate_scores(corpus: DataFrame, learn: Column, shared_words: int = SHARED_WORDS) -> DataFrame:
    """``row_id, unscored`` and an ``estimated_<emotion>`` for each typed row that isn't learned from or lacks all scores.

    Rates come from the rows where ``learn`` holds, from each score that is neither missing nor negative.
    A speech without a text is taken to be of mean length. Estimates are never negative; without any score to learn from they are 0.
    """
    words = F.regexp_count(TEXT, F.lit(r"\S+"))
    rows = corpus.select(ROW_ID, F.col(SPEAKER).alias("_speaker"), words.alias("_words"), (missing_score_count() == len(EMOTIONS)).alias("unscored"), *EMOTIONS, F.coalesce(learn, F.lit(False)).alias("_learn"))
    known = {e: F.col("_learn") & F.col("_words").isNotNull() & (F.col(e) >= 0) & (F.col(e) < float("inf")) for e in EMOTIONS}
    sums = [F.sum(F.when(known[e], F.col(v))).alias(f"{kind}_{e}") for e in EMOTIONS for kind, v in (("score", e), ("words", "_words"))]
    speakers = rows.groupBy("_speaker").agg(*sums)
    overall = rows.agg(F.avg(F.when(F.col("_learn"), F.col("_words"))).alias("_mean"), *[F.coalesce(F.try_divide(F.sum(F.when(known[e], F.col(e))), F.sum(F.when(known[e], F.col("_words")))), F.lit(0.0)).alias(f"all_{e}") for e in EMOTIONS])

    def rate(e: str) -> Column:
        own, length = (F.coalesce(f"{kind}_{e}", F.lit(0.0)) for kind in ("score", "words"))
        return (own + shared_words * F.col(f"all_{e}")) / (length + shared_words)

    # One row with what holds for all speakers joins the table of speakers, not the speeches.
    rates = speakers.join(F.broadcast(overall)).select(F.col("_speaker").alias("_who"), "_mean", *[rate(e).alias(f"rate_{e}") for e in EMOTIONS])
    asked = rows.where(~F.col("_learn") | F.col("unscored")).join(rates, F.col("_speaker").eqNullSafe(F.col("_who")))
    length = F.coalesce("_words", "_mean", F.lit(0.0))
    return asked.select(ROW_ID, "unscored", *[(length * F.col(f"rate_{e}")).alias(f"estimated_{e}") for e in EMOTIONS])
