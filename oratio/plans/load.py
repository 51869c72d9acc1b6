"""Loading a scored speech corpus into the five-table warehouse.

Two profiles share one plan (see :class:`oratio.schema.Profile`):

* ``raw`` (CSV corpus): scores kept as written, missing ones 0.0; the
  calendar spans the observed dates; a row with a missing speaker, party or
  date, a malformed date or an unreadable score is rejected with its reason.
* ``proportional`` (typed corpus): scores become shares of their total;
  the calendar is fixed (2000-01-01 to 2025-12-31) and rows dated outside it
  are skipped; every input row gets a score row, skipped ones included.

The plan:

1. Check the required columns before anything is written.
2. Clean and classify every row (built-in expressions only) and stage the
   clean rows once as Parquet under the session's shared checkpoint folder.
   The staged copy is split and column-pruned for every later step and pins
   any generated key.
3. Build and write the dimensions from all rows, parents first: party,
   politician (name and party id), date_dim. Ids are dense and
   deterministic, so a rerun after a stop rebuilds identical tables.
4. Write the score rows and the speeches. Each speech resolves its party,
   politician and day against the dimension files just written; those are
   small, sized files, so Spark broadcasts them instead of shuffling the
   corpus. Speech and score ids are the corpus's ``row_id``.
5. Write the rejected rows with their reason, and report the counts.

Each table is replaced with one bulk write, so rerunning a load replaces
the warehouse instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.operators.checks import integrity_report
from oratio.operators.classify import UNKNOWN_DATE, UNKNOWN_SPEAKER, classify, rejected_rows, stored_scores
from oratio.operators.conform import conform_columns
from oratio.operators.dimensions import date_dim_fixed, date_dim_observed, party_dim, politician_dim
from oratio.operators.joins import lookup_date, lookup_speaker_by_names, speaker_lookup
from oratio.operators.keys import pin, with_speech_keys
from oratio.schema import CALENDAR_END, CALENDAR_START, CORRUPT, EMOTIONS, PROPORTIONAL, RAW, ROW_ID, Profile
from oratio.session import work_dir
from oratio.sources.csv import read_large_csv_corpus
from oratio.sources.typed import read_typed_corpus
from oratio.sources.warehouse import read_rejects, read_warehouse, table_path, write_table


class IntegrityError(RuntimeError):
    """A loaded warehouse broke a declared constraint; nothing was published."""


@dataclass
class LoadResult:
    """Where a load wrote its tables, and what it counted."""

    warehouse_dir: str
    summary: DataFrame
    rejects: DataFrame
    integrity: DataFrame | None = None

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return read_warehouse(spark, self.warehouse_dir)


def clean_corpus(corpus: DataFrame, profile: Profile) -> DataFrame:
    """Conformed, classified rows with a ``speech_key`` per row.

    A corpus without ``row_id`` gets generated ones; the caller must pin the result
    before it derives two tables from it.
    """
    if ROW_ID not in corpus.columns:
        corpus = corpus.withColumn(ROW_ID, F.monotonically_increasing_id() + 1)
    conformed = conform_columns(corpus, keep=(ROW_ID, CORRUPT))
    return with_speech_keys(classify(conformed, profile), "speech_key", source_col="row_id")


def speaker_pairs(clean: DataFrame, profile: Profile) -> DataFrame:
    """Per (speaker name, party name), NULLs included: rows, accepted rows, first and last valid day.

    The aggregation is partial per task before its shuffle, so a speaker
    holding a large share of the corpus costs one row per task. Its result
    has one row per speaker and party, and is all that the party, politician
    and calendar dimensions and the load summary need.
    """
    accepted = F.col("reject_reason").isNull()
    return clean.groupBy("speaker_name", "party_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(accepted).alias("inserted"),
        F.min("speech_date").alias("lo"),
        F.max("speech_date").alias("hi"),
        *([F.count_if(F.col("total") == 0).alias("zero_total")] if profile.proportional else []),
    )


def load_summary(clean: DataFrame, profile: Profile) -> DataFrame:
    """One row of load counts, from one pre-aggregation per speaker."""
    return summary_from_pairs(speaker_pairs(clean, profile), profile)


def summary_from_pairs(per_group: DataFrame, profile: Profile) -> DataFrame:
    """One row of load counts from the per-speaker aggregate of :func:`speaker_pairs`."""
    both = F.col("speaker_name").isNotNull() & F.col("party_name").isNotNull()
    totals = per_group.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("input_rows"),
        F.count_distinct("party_name").cast("long").alias("parties"),
        F.count_if(both).cast("long").alias("politicians"),
        F.coalesce(F.sum("inserted"), F.lit(0)).cast("long").alias("inserted"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        *([F.coalesce(F.sum("zero_total"), F.lit(0)).cast("long").alias("zero_total_rows")]
          if profile.proportional else []),
    )
    fixed_days = F.datediff(F.lit(CALENDAR_END), F.lit(CALENDAR_START)) + 1
    if profile.fixed_calendar:
        dates = fixed_days
    else:
        dates = F.coalesce(F.datediff(F.col("hi"), F.col("lo")) + 1, fixed_days)
    skipped = (F.col("input_rows") - F.col("inserted")).alias("skipped")
    if profile.proportional:
        return totals.select(
            "input_rows", "zero_total_rows", "parties", dates.cast("long").alias("dates"), "politicians",
            F.col("input_rows").alias("score_rows"), "inserted", skipped,
        )
    return totals.select("input_rows", "parties", dates.cast("long").alias("dates"), "politicians", "inserted", skipped)


def resolved_rows(accepted: DataFrame, party: DataFrame, politician: DataFrame, date_dim: DataFrame) -> DataFrame:
    """The accepted rows with their politician and day ids, NULL where the warehouse lacks them.

    The speakers' names and ids are written once as a small file. Spark then knows their size
    and broadcasts them, where it would else shuffle the speeches with their texts.
    """
    speakers = pin(speaker_lookup(party, politician), work_dir(accepted.sparkSession, "speakers"))
    return lookup_date(lookup_speaker_by_names(accepted, speakers), date_dim)


def speech_rows(resolved: DataFrame) -> DataFrame:
    """Speech facts: the rows whose speaker and day are both known."""
    return resolved.filter(F.col("speaker_id").isNotNull() & F.col("date_id").isNotNull()).select(
        F.col("speech_key").alias("id"),
        F.col("speaker_id").alias("speaker"),
        F.col("date_id").alias("speech_date"),
        "text",
        F.col("speech_key").alias("nrc_encoding"),
    )


def reject_rows(clean: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every row that :func:`speech_rows` leaves out, with its reason."""
    unknown = F.when(F.col("speaker_id").isNull(), F.lit(UNKNOWN_SPEAKER)).when(F.col("date_id").isNull(), F.lit(UNKNOWN_DATE))
    unresolved = resolved.select("row_id", unknown.alias("reject_reason")).filter(F.col("reject_reason").isNotNull())
    return rejected_rows(clean).unionByName(unresolved)


def score_rows(clean: DataFrame) -> DataFrame:
    """Score rows keyed like their speech, scores stored in single precision."""
    return clean.select(F.col("speech_key").alias("id"), *stored_scores(clean))


def write_load(spark: SparkSession, staged: DataFrame, pairs: DataFrame, profile: Profile,
               warehouse_dir: str) -> None:
    """Write the five tables of a load and its rejects, parents before children.

    ``pairs`` is the per-speaker aggregate of the staged rows; the three
    dimensions are built from it rather than from the corpus.
    """
    write_table(party_dim(pairs), warehouse_dir, "party")
    party = spark.read.parquet(table_path(warehouse_dir, "party"))
    write_table(politician_dim(pairs, party), warehouse_dir, "politician")
    politician = spark.read.parquet(table_path(warehouse_dir, "politician"))
    calendar = date_dim_fixed(spark) if profile.fixed_calendar else date_dim_observed(pairs, "lo", "hi")
    write_table(calendar, warehouse_dir, "date_dim")
    date_dim = spark.read.parquet(table_path(warehouse_dir, "date_dim"))

    accepted = staged.filter(F.col("reject_reason").isNull())
    write_table(score_rows(staged if profile.scores_for_all_rows else accepted), warehouse_dir, "nrc_encoding")
    resolved = resolved_rows(accepted, party, politician, date_dim)
    write_table(speech_rows(resolved), warehouse_dir, "speech")
    write_table(reject_rows(staged, resolved), warehouse_dir, "rejects")


def load_corpus(spark: SparkSession, corpus: DataFrame, warehouse_dir: str, profile: Profile,
                stage: bool = True, verify: bool = False) -> LoadResult:
    """Load a corpus DataFrame into ``warehouse_dir`` under ``profile``.

    With ``verify`` the tables are first written to a staging warehouse and
    checked against every declared key, NOT NULL and reference constraint;
    only a clean warehouse is published, otherwise :class:`IntegrityError`
    is raised and ``warehouse_dir`` is left untouched.
    """
    clean = clean_corpus(corpus, profile)
    scratch = work_dir(spark, f"load-{profile.name}")
    needs_pin = stage or ROW_ID not in corpus.columns
    staged = pin(clean, f"{scratch}/clean") if needs_pin else clean
    pairs = pin(speaker_pairs(staged, profile), f"{scratch}/pairs")
    summary = summary_from_pairs(pairs, profile)

    if not verify:
        write_load(spark, staged, pairs, profile, warehouse_dir)
        return LoadResult(warehouse_dir, summary, read_rejects(spark, warehouse_dir))

    candidate_dir = f"{scratch}/tables"
    write_load(spark, staged, pairs, profile, candidate_dir)
    report = integrity_report(read_warehouse(spark, candidate_dir))
    failed = report.filter(~F.col("passed")).select("check", "table_name", "column_names", "violations").collect()
    if failed:
        raise IntegrityError("loaded warehouse breaks constraints: " + "; ".join(str(tuple(r)) for r in failed))
    candidate = read_warehouse(spark, candidate_dir)
    for name in ("party", "date_dim", "nrc_encoding", "politician", "speech"):
        write_table(candidate[name], warehouse_dir, name)
    write_table(read_rejects(spark, candidate_dir), warehouse_dir, "rejects")
    return LoadResult(warehouse_dir, summary, read_rejects(spark, warehouse_dir),
                      integrity=integrity_report(read_warehouse(spark, warehouse_dir)))


def load_raw(spark: SparkSession, csv_path: str, warehouse_dir: str, verify: bool = False) -> LoadResult:
    """Load a CSV corpus under the raw profile.

    Fails before any write when the input is missing, empty or lacks a
    required column. Lines with a wrong number of fields are
    rejected with their reason and count as input rows.
    """
    corpus = read_large_csv_corpus(spark, csv_path)
    return load_corpus(spark, corpus, warehouse_dir, RAW, stage=True, verify=verify)


def load_proportional(spark: SparkSession, typed_path: str, warehouse_dir: str, verify: bool = False) -> LoadResult:
    """Load a typed corpus under the proportional profile."""
    corpus = read_typed_corpus(spark, typed_path)
    return load_corpus(spark, corpus, warehouse_dir, PROPORTIONAL, stage=False, verify=verify)


def loaded_speeches(wh: dict[str, DataFrame]) -> DataFrame:
    """The speeches of a loaded warehouse in corpus terms, read back from its tables.

    One row per speech: ``row_id`` (the speech id), speaker and party name,
    day, text and the five stored scores.
    """
    s = wh["speech"].select(F.col("id").alias("row_id"), "speaker", "speech_date", "text", "nrc_encoding")
    p = wh["politician"].select(F.col("id").alias("__pol"), F.col("name").alias("speaker_name"),
                                F.col("party").alias("__party"))
    pa = wh["party"].select(F.col("id").alias("__pid"), F.col("name").alias("party_name"))
    d = wh["date_dim"].select(F.col("id").alias("__did"), F.col("date").alias("speech_date_value"))
    n = wh["nrc_encoding"].select(F.col("id").alias("__nid"), *EMOTIONS)
    return (
        s.join(p, s["speaker"] == p["__pol"], "left")
        .join(pa, F.col("__party") == pa["__pid"], "left")
        .join(d, s["speech_date"] == d["__did"], "left")
        .join(n, s["nrc_encoding"] == n["__nid"], "left")
        .select("row_id", "speaker_name", "party_name", F.col("speech_date_value").alias("speech_date"), "text",
                *EMOTIONS)
    )
