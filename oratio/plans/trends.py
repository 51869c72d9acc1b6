"""Reports that follow emotions over time, parties, words and the two load profiles.

They start from a corpus's clean rows (see :mod:`oratio.operators.classify`) and count
accepted speeches only, with scores in single precision as a load would store them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oratio.functions.scores import missing_score_count, score_total
from oratio.operators.aggregates import GROUP
from oratio.operators.classify import accepted_rows
from oratio.operators.keys import pin
from oratio.schema import EMOTIONS, TEXT, TOP_K
from oratio.session import work_dir

#: A longest unbroken run of letters and combining marks.
WORD = r"[\p{L}\p{M}]+"


def party_emotion_trend(clean: DataFrame, days: int = 30) -> DataFrame:
    """Per party and calendar day the speeches and mean scores of the last ``days`` days.

    The calendar runs to the last valid date of any row, rejected ones included; a party's part of it
    begins with the party's first speech. Speeches are first summed per party and day, so what the
    windows hold is bounded by the calendar and not by the corpus.
    """
    spark = clean.sparkSession
    ok = F.col("reject_reason").isNull()
    sums = [F.sum(F.when(ok, F.col(e).cast("float").cast("double"))).alias(e) for e in EMOTIONS]
    daily = clean.groupBy("party_name", F.col("speech_date").alias("date")).agg(F.count_if(ok).alias("n"), *sums)
    daily = pin(daily, work_dir(spark, "party-days"))
    last = daily.agg(F.max("date")).first()[0]
    spoken = daily.where("n > 0")
    first = spoken.groupBy("party_name").agg(F.min("date").alias("first"))
    calendar = first.select("party_name", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("date"))
    recent = Window.partitionBy("party_name").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    speeches = F.coalesce(F.sum("n").over(recent), F.lit(0)).cast("long")
    return (
        calendar.join(spoken, ["party_name", "date"], "left")
        .withColumns({"speeches": speeches, **{f"average_{e}": F.sum(e).over(recent) for e in EMOTIONS}})
        .select("party_name", "date", "speeches", *[F.try_divide(f"average_{e}", "speeches").alias(f"average_{e}") for e in EMOTIONS])
    )


def party_switch_tone(clean: DataFrame) -> DataFrame:
    """Each speaker's mean scores under every later party and under the party just before it.

    Parties follow each other by the speaker's first speech there, then by name.
    """
    stays = accepted_rows(clean).groupBy("speaker_name", "party_name").agg(
        F.min("speech_date").alias("first_day"), F.count(F.lit(1)).alias("speeches_after"), *[F.avg(e).alias(f"after_{e}") for e in EMOTIONS]
    )
    order = Window.partitionBy("speaker_name").orderBy("first_day", "party_name")
    before = {"previous_party_name": "party_name", "speeches_before": "speeches_after", **{f"before_{e}": f"after_{e}" for e in EMOTIONS}}
    moved = stays.withColumns({new: F.lag(old).over(order) for new, old in before.items()}).where("previous_party_name IS NOT NULL")
    means = [f"{side}_{e}" for e in EMOTIONS for side in ("before", "after")]
    return moved.select("speaker_name", "party_name", "previous_party_name", "first_day", "speeches_before", "speeches_after", *means)


def _rounded_means(clean: DataFrame, side: str) -> DataFrame:
    # Adding zero makes a mean of -0.0 tie with 0.0.
    means = [(F.round(F.avg(e), 9) + F.lit(0.0)).alias(f"{side}_{e}") for e in EMOTIONS]
    return accepted_rows(clean).groupBy(*GROUP).agg(*means)


def compare_profiles(raw: DataFrame, proportional: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per emotion, how alike two corpora rank the speakers found in both.

    ``rank_correlation`` is Spearman's coefficient, ties sharing their mean rank; ``shared_top_ten`` counts
    speakers among the ``k`` highest of both. The windows hold one row per speaker and emotion.
    """
    entries = [F.struct(F.lit(e).alias("emotion"), F.col(f"a_{e}").alias("a"), F.col(f"b_{e}").alias("b")) for e in EMOTIONS]
    both = _rounded_means(raw, "a").join(_rounded_means(proportional, "b"), list(GROUP))
    means = both.select(*GROUP, F.explode(F.array(*entries)).alias("_m")).select(*GROUP, "_m.*").where(~F.isnan("a") & ~F.isnan("b"))

    def mean_rank(side: str):
        return F.rank().over(Window.partitionBy("emotion").orderBy(side)) + (F.count(F.lit(1)).over(Window.partitionBy("emotion", side)) - 1) / 2

    def is_top(side: str):
        return F.row_number().over(Window.partitionBy("emotion").orderBy(F.desc(side), *GROUP)) <= k

    ranked = means.select("emotion", mean_rank("a").alias("ra"), mean_rank("b").alias("rb"), (is_top("a") & is_top("b")).alias("top"))
    found = ranked.groupBy("emotion").agg(
        F.count(F.lit(1)).alias("speakers"),
        F.try_divide(F.covar_pop("ra", "rb"), F.stddev_pop("ra") * F.stddev_pop("rb")).alias("rank_correlation"),
        F.count_if("top").alias("shared_top_ten"),
    )
    emotions = raw.sparkSession.createDataFrame([(e,) for e in EMOTIONS], "emotion string")
    return emotions.join(found, "emotion", "left").fillna(0, ["speakers", "shared_top_ten"])


def word_emotions(corpus: DataFrame) -> DataFrame:
    """For every word of a typed corpus, the speeches that use it and their mean emotion shares.

    Speeches without a text, with a missing score or with a total of zero don't count. A word counts once
    per speech; counts are combined per task before the shuffle, so frequent words don't weigh on it.
    """
    total = score_total(EMOTIONS)
    scored = corpus.where(F.col(TEXT).isNotNull() & (missing_score_count(EMOTIONS) == 0) & (total != 0))
    words = F.array_distinct(F.regexp_extract_all(F.lower(TEXT), F.lit(WORD), F.lit(0)))
    shares = scored.select(words.alias("_words"), *[(F.col(e) / total).alias(e) for e in EMOTIONS])
    used = shares.select(F.explode("_words").alias("word"), *EMOTIONS)
    return used.groupBy("word").agg(F.count(F.lit(1)).alias("speeches"), *[F.avg(e).alias(f"mean_{e}") for e in EMOTIONS])
