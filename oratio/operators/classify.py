"""Cleaning a corpus and deciding, per row, whether a load accepts it.

Both profiles produce the same shape of "clean" rows: ``row_id``,
``speaker_name``, ``party_name``, ``speech_date``, ``text``, the five scores
in double, and ``reject_reason`` (NULL for an accepted row). Rejected rows
are kept in the frame and set aside by the loads, so every input row is
accounted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oratio.functions.dates import calendar_day, written_day
from oratio.functions.missing import is_missing, null_if_missing
from oratio.functions.scores import missing_score_count, score_shares, score_total, written_number
from oratio.schema import CALENDAR_END, CALENDAR_START, CORRUPT, DATE, EMOTIONS, PARTY, ROW_ID, SPEAKER, TEXT, Profile

# Reasons a raw-profile load does not insert a row, in the order they are tested.
MALFORMED_LINE = "malformed_line"
MISSING_FIELD = "missing_field"
BAD_DATE = "bad_date"
BAD_SCORE = "bad_score"
# Reason a proportional-profile load skips a row with a complete key.
OUTSIDE_CALENDAR = "outside_calendar"
# Reasons found only when a row's speaker and day are looked up in the warehouse.
UNKNOWN_PARTY = "unknown_party"
UNKNOWN_SPEAKER = "unknown_speaker"
UNKNOWN_DATE = "unknown_date"


def _row_id(corpus: DataFrame):
    return F.col(ROW_ID).cast("long") if ROW_ID in corpus.columns else F.lit(None).cast("long")


def classify_written(corpus: DataFrame) -> DataFrame:
    """Clean a corpus of written values (all strings, as a CSV reader returns it).

    Missing tokens become NULL; the date is parsed; a missing score is 0.0 and
    an unreadable one NULL. A row is accepted when name, party and date are
    present, the date is valid and all five scores are readable.

    The work happens in two projections: the first parses every value once
    (the regular expressions and casts), the second only combines the
    results. Spark keeps the two apart rather than repeating the parsing.

    A line with too many or too few fields, which the CSV reader marks, is
    rejected and none of its values count, since they may stand in the wrong column.
    """
    broken = F.col(CORRUPT).isNotNull() if CORRUPT in corpus.columns else F.lit(False)
    if CORRUPT in corpus.columns:
        corpus = corpus.select(CORRUPT, *[c if c == ROW_ID else F.when(~broken, F.col(c)).alias(c) for c in corpus.columns if c != CORRUPT])
    parsed = corpus.select(
        _row_id(corpus).alias("row_id"),
        broken.alias("__broken"),
        null_if_missing(F.col(SPEAKER)).alias("speaker_name"),
        null_if_missing(F.col(PARTY)).alias("party_name"),
        is_missing(F.col(DATE)).alias("__date_missing"),
        written_day(F.col(DATE)).alias("__day"),
        null_if_missing(F.col(TEXT)).alias("text"),
        *[is_missing(F.col(e)).alias(f"__{e}_missing") for e in EMOTIONS],
        *[written_number(F.col(e)).alias(f"__{e}_value") for e in EMOTIONS],
    )
    date_missing = F.col("__date_missing")
    date_status = (
        F.when(date_missing, F.lit("missing")).when(F.col("__day").isNotNull(), F.lit("ok")).otherwise(F.lit("malformed"))
    )
    bad_score = F.lit(False)
    for e in EMOTIONS:
        bad_score = bad_score | (~F.col(f"__{e}_missing") & F.col(f"__{e}_value").isNull())
    missing_key = F.col("speaker_name").isNull() | F.col("party_name").isNull() | date_missing
    return parsed.select(
        "row_id",
        "speaker_name",
        "party_name",
        F.when(~date_missing, F.col("__day")).alias("speech_date"),
        date_status.alias("date_status"),
        "text",
        *[F.when(F.col(f"__{e}_missing"), F.lit(0.0)).otherwise(F.col(f"__{e}_value")).alias(e) for e in EMOTIONS],
        bad_score.alias("has_bad_score"),
        F.when(F.col("__broken"), F.lit(MALFORMED_LINE))
        .when(missing_key, F.lit(MISSING_FIELD))
        .when(~date_missing & F.col("__day").isNull(), F.lit(BAD_DATE))
        .when(bad_score, F.lit(BAD_SCORE))
        .alias("reject_reason"),
    )


def classify_typed(corpus: DataFrame, calendar_start=CALENDAR_START, calendar_end=CALENDAR_END) -> DataFrame:
    """Clean a typed corpus (timestamp dates, double scores) for the proportional profile.

    Scores become shares of the row total; ``total`` and ``all_missing`` are
    kept for the zero-total report. A row is skipped when name, party or date
    is NULL, or its day falls outside the fixed calendar.
    """
    day = calendar_day(F.col(DATE))
    total = score_total(EMOTIONS)
    shares = score_shares(F.col("total"), EMOTIONS)
    missing_key = F.col(SPEAKER).isNull() | F.col(PARTY).isNull() | F.col(DATE).isNull()
    outside = (day < F.lit(calendar_start)) | (day > F.lit(calendar_end))
    return (
        corpus.select(
            _row_id(corpus).alias("row_id"),
            F.col(SPEAKER).alias("speaker_name"),
            F.col(PARTY).alias("party_name"),
            day.alias("speech_date"),
            F.col(TEXT).alias("text"),
            *[F.col(e) for e in EMOTIONS],
            total.alias("total"),
            (missing_score_count(EMOTIONS) == len(EMOTIONS)).alias("all_missing"),
            F.when(missing_key, F.lit(MISSING_FIELD)).when(outside, F.lit(OUTSIDE_CALENDAR)).alias("reject_reason"),
        )
        .withColumns(shares)
    )


def classify(corpus: DataFrame, profile: Profile) -> DataFrame:
    """Clean rows under a profile: written scores as given, or typed scores as shares."""
    return classify_typed(corpus) if profile.proportional else classify_written(corpus)


def stored_scores(clean: DataFrame) -> list:
    """The five scores as stored: rounded to single precision."""
    return [F.col(e).cast("float").alias(e) for e in EMOTIONS]


def accepted_rows(clean: DataFrame) -> DataFrame:
    """The speeches a load inserts, with their stored (single-precision) scores."""
    return clean.filter(F.col("reject_reason").isNull()).select(
        "row_id", "speaker_name", "party_name", "speech_date", "text", *stored_scores(clean)
    )


def rejected_rows(clean: DataFrame) -> DataFrame:
    """One row per input row a load does not insert, with the first reason that applies."""
    return clean.filter(F.col("reject_reason").isNotNull()).select("row_id", "reject_reason")
