"""Names, schemas and the two load profiles.

The corpus binds its columns by exact, case-sensitive name. The warehouse is
five flat tables; ids are 64-bit integers and scores are stored in single
precision, as the original relational schema declares them (REAL columns).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# The five emotion scores, in their fixed column order.
EMOTIONS: tuple[str, ...] = ("anger", "disgust", "fear", "joy", "sadness")

# Corpus columns the loads read. Any other column is ignored.
DATE = "Date"
SPEAKER = "Speaker_name"
PARTY = "Speaker_party_name"
TEXT = "Text"
# Added by the CSV reader: the line itself where it has too many or too few fields, else NULL.
CORRUPT = "_corrupt_record"
ROW_ID = "row_id"
REQUIRED_COLUMNS: tuple[str, ...] = (DATE, SPEAKER, PARTY, TEXT) + EMOTIONS

# Values a CSV reader treats as missing in every column (the pandas defaults):
# the empty string plus these tokens, compared exactly, without trimming.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The fixed calendar of the proportional profile, and the fallback range of
# the observed calendar when a corpus has no valid date.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

# Ranking reports keep this many speakers.
TOP_K = 10

# Warehouse tables, parents before children (the order a publish must use).
WAREHOUSE_TABLES: tuple[str, ...] = ("party", "date_dim", "nrc_encoding", "politician", "speech")

CSV_CORPUS_SCHEMA = T.StructType(
    [T.StructField(ROW_ID, T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (DATE, SPEAKER, PARTY, "Speaker_role", "Sitting", TEXT)]
    + [T.StructField(e, T.StringType()) for e in EMOTIONS]
)

TYPED_CORPUS_SCHEMA = T.StructType(
    [T.StructField(ROW_ID, T.LongType()), T.StructField(DATE, T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in (SPEAKER, PARTY, "Speaker_role", TEXT)]
    + [T.StructField(e, T.DoubleType()) for e in EMOTIONS]
)

PARTY_SCHEMA = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), False)])
POLITICIAN_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType(), False),
     T.StructField("party", T.LongType())]
)
DATE_DIM_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("date", T.DateType(), False),
     T.StructField("day", T.IntegerType(), False), T.StructField("month", T.IntegerType(), False),
     T.StructField("year", T.IntegerType(), False)]
)
NRC_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)] + [T.StructField(e, T.FloatType(), False) for e in EMOTIONS]
)
SPEECH_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("speaker", T.LongType()),
     T.StructField("speech_date", T.LongType()), T.StructField("text", T.StringType()),
     T.StructField("nrc_encoding", T.LongType())]
)
REJECTS_SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("reject_reason", T.StringType())])
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "party": PARTY_SCHEMA,
    "politician": POLITICIAN_SCHEMA,
    "date_dim": DATE_DIM_SCHEMA,
    "nrc_encoding": NRC_SCHEMA,
    "speech": SPEECH_SCHEMA,
}

# Declared constraints of the warehouse, checked by oratio.operators.checks.
PRIMARY_AND_UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("party", ("id",)),
    ("party", ("name",)),
    ("politician", ("id",)),
    ("politician", ("name", "party")),
    ("date_dim", ("id",)),
    ("date_dim", ("date",)),
    ("nrc_encoding", ("id",)),
    ("speech", ("id",)),
)
NOT_NULL_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("party", ("id", "name")),
    ("politician", ("id", "name")),
    ("date_dim", ("id", "date", "day", "month", "year")),
    ("nrc_encoding", ("id",) + EMOTIONS),
    ("speech", ("id",)),
)
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("politician", "party", "party"),
    ("speech", "speaker", "politician"),
    ("speech", "speech_date", "date_dim"),
    ("speech", "nrc_encoding", "nrc_encoding"),
)


@dataclass(frozen=True)
class Profile:
    """How a load treats scores and dates.

    raw: scores kept as written (missing ones become 0.0); the calendar spans
    the observed dates; only accepted speeches get a score row.
    proportional: scores become shares of their row total (a missing score
    gives NaN, a zero total five zeros); the calendar is fixed, so dates
    outside it are skipped; every input row gets a score row.
    """

    name: str
    proportional: bool
    fixed_calendar: bool
    scores_for_all_rows: bool


RAW = Profile("raw", proportional=False, fixed_calendar=False, scores_for_all_rows=False)
PROPORTIONAL = Profile("proportional", proportional=True, fixed_calendar=True, scores_for_all_rows=True)
