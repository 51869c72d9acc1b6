"""Reading a speech corpus from CSV files with a header line.

Columns bind by header name, so their order in the file does not matter,
and every value stays text except ``row_id``. Quoted fields may hold commas,
doubled quotes, line breaks, backslashes and surrounding blanks; all of them
survive unchanged. Lines with too many or too few fields are kept apart as
malformed lines instead of being silently cut or padded.

A quoted field may span lines. :func:`read_csv_corpus` therefore reads each file in one
task; :func:`read_large_csv_corpus` reads one file in many and gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oratio.functions.missing import null_if_missing
from oratio.operators.conform import MissingColumnsError
from oratio.schema import CORRUPT, REQUIRED_COLUMNS, ROW_ID
from oratio.sources.csv_records import csv_records

# Reader options for RFC 4180 files: a quote inside a quoted field is doubled.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


class CorpusNotFoundError(FileNotFoundError):
    """The corpus path does not exist."""


class EmptyCorpusError(ValueError):
    """The corpus file is empty: it has not even a header line."""


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line; fails when the input is missing or empty."""
    try:
        columns = spark.read.options(**CSV_OPTIONS).csv(path).columns
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise CorpusNotFoundError(path) from err
        raise
    if not columns:
        raise EmptyCorpusError(path)
    return columns


def _corpus_schema(spark: SparkSession, path: str, required: Sequence[str]) -> T.StructType:
    columns = header_columns(spark, path)
    missing = missing_columns_of(columns, required)
    if missing:
        raise MissingColumnsError(missing)
    return T.StructType(
        [T.StructField(c, T.LongType() if c == ROW_ID else T.StringType()) for c in columns]
        + [T.StructField(CORRUPT, T.StringType())]
    )


def read_csv_corpus(spark: SparkSession, path: str, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Read the corpus with every column of its header, text except ``row_id``.

    Fails before reading any row when the input is missing, empty or lacks a
    required column. The result keeps a ``_corrupt_record`` column that is
    non-NULL on lines with a wrong number of fields (see :func:`malformed_lines`).
    """
    return (
        spark.read.schema(_corpus_schema(spark, path, required))
        .options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        # Check each file's header against the names, so files with another column order fail loudly.
        .option("enforceSchema", "false")
        .csv(path)
    )


def read_large_csv_corpus(spark: SparkSession, path: str, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """As :func:`read_csv_corpus`, with every file read by as many tasks as its size asks for.

    The files are read at once and their records kept as Parquet under the shared folder. A
    file whose header differs from the first one's fails the job that reads its rows.
    """
    schema = _corpus_schema(spark, path, required)
    names = ",".join(c for c in schema.names if c != CORRUPT)
    header = F.replace("record", F.lit('"'), F.lit("")) == names.replace('"', "")
    data = csv_records(spark, path).where(~F.col("first") | F.assert_true(header, F.concat(F.lit("unexpected header: "), "record")).isNotNull())
    options = {**CSV_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    return data.select(F.from_csv("record", schema.toDDL(), options).alias("row")).select("row.*")


def missing_columns_of(columns: Sequence[str], required: Sequence[str]) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def _always(corpus: DataFrame) -> Column:
    """A condition that is always true and reads the first data column.

    Spark refuses a CSV scan whose only column is the marker, as when a caller just counts rows.
    """
    first = next(c for c in corpus.columns if c != CORRUPT)
    return F.coalesce(F.length(F.col(first).cast("string")), F.lit(0)) >= 0


def well_formed(corpus: DataFrame) -> DataFrame:
    """Rows whose line had the right number of fields, without the marker column."""
    return corpus.filter(F.col(CORRUPT).isNull() & _always(corpus)).drop(CORRUPT)


def malformed_lines(corpus: DataFrame) -> DataFrame:
    """Lines with too many or too few fields: their ``row_id`` (if readable) and raw text."""
    rid = F.col(ROW_ID) if ROW_ID in corpus.columns else F.lit(None).cast("long")
    return corpus.filter(F.col(CORRUPT).isNotNull() & _always(corpus)).select(rid.alias("row_id"), F.col(CORRUPT).alias("line"))


def malformed_csv_lines(corpus: DataFrame) -> DataFrame:
    """Each malformed line exactly as it stands in the file, and its number of fields.

    A comma between straight quotes belongs to its field.
    """
    lines = malformed_lines(corpus)
    return lines.select("line", (F.regexp_count(F.regexp_replace("line", '"[^"]*"', ""), F.lit(",")) + 1).alias("field_count"))


def scan_csv_corpus(spark: SparkSession, path: str, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The corpus as written, with missing-value tokens read as NULL.

    One row per well-formed line, with all header columns; ``row_id`` as
    long, everything else text.
    """
    corpus = well_formed(read_large_csv_corpus(spark, path, required))
    return corpus.select(
        *[F.col(c) if c == ROW_ID else null_if_missing(F.col(c)).alias(c) for c in corpus.columns]
    )


__all__ = [
    "CORRUPT",
    "CSV_OPTIONS",
    "CorpusNotFoundError",
    "EmptyCorpusError",
    "MissingColumnsError",
    "header_columns",
    "malformed_csv_lines",
    "malformed_lines",
    "missing_columns_of",
    "read_csv_corpus",
    "read_large_csv_corpus",
    "scan_csv_corpus",
    "well_formed",
]
