"""Appending a corpus batch to an existing warehouse, and refreshing counts per batch.

An append never updates or deletes a warehouse row:

* parties, politicians and days not yet present are added, with ids above
  the current maximum of their table; existing ones keep their ids (a name
  stored under two ids resolves to the smaller);
* each accepted row adds one score row and one speech, keyed by
  ``key_offset + row_id``. The offset is recorded in a small manifest the
  first time a batch runs, so a rerun after a stop computes the same keys;
* a batch's speeches, scores and rejects lie in folders of their own, which
  a rerun replaces. A batch is therefore stored once, whichever step a stop
  interrupted, and appending reads none of the speeches stored before.

Dimension rows are appended before the facts that refer to them. Batches of
one warehouse are appended one after the other, not at the same time. A full
load replaces the warehouse with all its batches and their manifests.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oratio.functions.dates import date_parts
from oratio.operators.classify import MISSING_FIELD, UNKNOWN_DATE, UNKNOWN_PARTY, UNKNOWN_SPEAKER
from oratio.operators.dimensions import date_dim_fixed, max_id, politician_pairs
from oratio.operators.joins import first_id_per_key, lookup_date, lookup_party
from oratio.operators.keys import assign_dense_ids, pin
from oratio.plans.load import clean_corpus, loaded_speeches, reject_rows, resolved_rows, score_rows, speech_rows
from oratio.schema import PROPORTIONAL, RAW, ROW_ID, Profile
from oratio.session import work_dir
from oratio.sources.warehouse import create_empty_warehouse, read_part, read_warehouse, table_path, write_table


@dataclass
class BatchManifest:
    """What an append fixed the first time it ran."""

    key_offset: int
    next_key: int
    politicians_before: int


MANIFEST_SCHEMA = "key_offset long, next_key long, politicians_before long"


def _recorded(spark: SparkSession, path: str, *columns: Column) -> Row | None:
    """First row of ``columns`` over the manifests at ``path``; None when there are none. Damaged ones raise."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path).select(*columns).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _manifest(spark: SparkSession, clean: DataFrame, warehouse_dir: str, batch: str, key_offset: int | None) -> BatchManifest:
    """The batch's recorded manifest, or a new one whose keys follow all keys given out so far."""
    manifests = f"{table_path(warehouse_dir, 'speech')}/_manifests"  # a full load replaces them with the speeches
    found = _recorded(spark, f"{manifests}/{batch}", F.col("*"))
    if found:
        return BatchManifest(**found.asDict())
    wh = read_warehouse(spark, warehouse_dir)
    if key_offset is None:
        last = _recorded(spark, f"{manifests}/*", F.max("next_key").alias("next_key"))
        if last and last["next_key"] is not None:
            key_offset = last["next_key"]
        else:  # the first batch after a load; a row_id may be 0
            key_offset = 0 if wh["nrc_encoding"].isEmpty() else max(max_id(wh["speech"]), max_id(wh["nrc_encoding"])) + 1
    top = clean.agg(F.max("speech_key")).first()[0]
    manifest = BatchManifest(key_offset, key_offset + (0 if top is None else top + 1), max_id(wh["politician"]))
    spark.createDataFrame([astuple(manifest)], MANIFEST_SCHEMA).write.mode("overwrite").parquet(f"{manifests}/{batch}")
    return manifest


def add_parties(spark: SparkSession, clean: DataFrame, warehouse_dir: str) -> None:
    party = spark.read.parquet(table_path(warehouse_dir, "party"))
    names = clean.select(F.col("party_name").alias("name")).dropna().distinct()
    new = names.join(party.select("name"), "name", "left_anti")
    write_table(assign_dense_ids(new, ["name"], start=max_id(party) + 1).select("id", "name"),
                warehouse_dir, "party", mode="append")


def add_politicians(spark: SparkSession, clean: DataFrame, warehouse_dir: str) -> None:
    party = spark.read.parquet(table_path(warehouse_dir, "party"))
    politician = spark.read.parquet(table_path(warehouse_dir, "politician"))
    pairs = lookup_party(politician_pairs(clean), party).select(F.col("speaker_name").alias("name"),
                                                                 F.col("party_id").alias("party"))
    new = pairs.join(politician.select("name", "party").dropna(), ["name", "party"], "left_anti")
    write_table(assign_dense_ids(new, ["name", "party"], start=max_id(politician) + 1).select("id", "name", "party"),
                warehouse_dir, "politician", mode="append")


def add_days(spark: SparkSession, clean: DataFrame, warehouse_dir: str) -> None:
    date_dim = spark.read.parquet(table_path(warehouse_dir, "date_dim"))
    days = clean.select(F.col("speech_date").alias("date")).dropna().distinct()
    new = days.join(date_dim.select("date"), "date", "left_anti")
    day, month, year = date_parts(F.col("date"))
    write_table(
        assign_dense_ids(new, ["date"], start=max_id(date_dim) + 1)
        .select("id", "date", day.alias("day"), month.alias("month"), year.alias("year")),
        warehouse_dir, "date_dim", mode="append",
    )


def append_clean(spark: SparkSession, clean: DataFrame, warehouse_dir: str, profile: Profile, batch: str,
                 key_offset: int | None = None) -> BatchManifest:
    """Append one batch of clean, pinned rows, or replace it when it was appended before.

    ``key_offset`` is added to the rows' keys; by default they follow those given out so far.
    """
    manifest = _manifest(spark, clean, warehouse_dir, batch, key_offset)
    add_parties(spark, clean, warehouse_dir)
    add_politicians(spark, clean, warehouse_dir)
    if not profile.fixed_calendar:
        add_days(spark, clean, warehouse_dir)
    wh = read_warehouse(spark, warehouse_dir)
    keyed = clean.withColumn("speech_key", F.col("speech_key") + F.lit(manifest.key_offset))
    accepted = keyed.filter(F.col("reject_reason").isNull())
    resolved = resolved_rows(
        accepted, first_id_per_key(wh["party"], "name").select("id", "name"),
        first_id_per_key(wh["politician"], "name", "party").select("id", "name", "party"),
        first_id_per_key(wh["date_dim"], "date").select("id", "date"),
    )
    write_table(score_rows(keyed if profile.scores_for_all_rows else accepted), warehouse_dir, "nrc_encoding", batch=batch)
    write_table(speech_rows(resolved), warehouse_dir, "speech", batch=batch)
    write_table(reject_rows(clean, resolved), warehouse_dir, "rejects", batch=batch)
    return manifest


def append_corpus(spark: SparkSession, corpus: DataFrame, warehouse_dir: str, batch: str,
                  profile: Profile = RAW, key_offset: int | None = None) -> DataFrame:
    """Append a corpus batch to the warehouse at ``warehouse_dir``; returns the batch's speeches.

    The result has the loaded columns plus ``is_new_speaker``: whether the
    speech's politician row was added by this batch. The corpus must carry a
    unique ``row_id``: speech keys derive from it, which is what lets a rerun
    recognise the rows it already appended.
    """
    if ROW_ID not in corpus.columns:
        raise ValueError("appending needs a unique row_id column to key speeches across reruns")
    create_empty_warehouse(spark, warehouse_dir)
    if profile.fixed_calendar and read_warehouse(spark, warehouse_dir)["date_dim"].isEmpty():
        write_table(date_dim_fixed(spark), warehouse_dir, "date_dim")
    clean = pin(clean_corpus(corpus, profile), work_dir(spark, f"append-{batch}"))
    manifest = append_clean(spark, clean, warehouse_dir, profile, batch, key_offset)
    batch_speech = read_part(spark, warehouse_dir, "speech", batch)
    scores = read_part(spark, warehouse_dir, "nrc_encoding", batch)
    rows = loaded_speeches({**read_warehouse(spark, warehouse_dir), "speech": batch_speech, "nrc_encoding": scores})
    speaker = batch_speech.select(F.col("id").alias("__sid"), F.col("speaker"))
    return (
        rows.join(speaker, rows["row_id"] == speaker["__sid"])
        .withColumn("is_new_speaker", F.col("speaker") > F.lit(manifest.politicians_before))
        .withColumn("row_id", F.col("row_id") - F.lit(manifest.key_offset))
        .drop("__sid", "speaker")
    )


def append_known(spark: SparkSession, corpus: DataFrame, warehouse_dir: str, batch: str) -> DataFrame:
    """Append a typed corpus without adding parties, speakers or days; speeches that need new ones are skipped.

    Every row gets a score row, skipped ones included, and each skipped row a reject with its reason. Returns
    ``row_id, speaker, speech_date, skip_reason`` for every row; an appended one has no reason. A name or day
    stored under several ids resolves to the smallest. Running a batch again replaces it.
    """
    clean = pin(clean_corpus(corpus, PROPORTIONAL), work_dir(spark, f"append-{batch}"))
    manifest = _manifest(spark, clean, warehouse_dir, batch, None)
    wh = read_warehouse(spark, warehouse_dir)
    speakers = first_id_per_key(wh["politician"], "name", "party").select(
        F.col("name").alias("speaker_name"), F.col("party").alias("party_id"), F.col("id").alias("speaker_id")
    )
    known = lookup_date(lookup_party(clean, wh["party"]).join(speakers, ["speaker_name", "party_id"], "left"), wh["date_dim"])
    reason = (
        F.when(F.col("speaker_name").isNull() | F.col("party_name").isNull() | F.col("speech_date").isNull(), F.lit(MISSING_FIELD))
        .when(F.col("party_id").isNull(), F.lit(UNKNOWN_PARTY))
        .when(F.col("speaker_id").isNull(), F.lit(UNKNOWN_SPEAKER))
        .when(F.col("date_id").isNull(), F.lit(UNKNOWN_DATE))
    )
    known = known.withColumns({"skip_reason": reason, "speech_key": F.col("speech_key") + F.lit(manifest.key_offset)})
    write_table(score_rows(known), warehouse_dir, "nrc_encoding", batch=batch)
    write_table(speech_rows(known), warehouse_dir, "speech", batch=batch)
    skipped = known.where("skip_reason IS NOT NULL").select("row_id", F.col("skip_reason").alias("reject_reason"))
    write_table(skipped, warehouse_dir, "rejects", batch=batch)
    return known.select("row_id", F.col("speaker_id").alias("speaker"), F.col("date_id").alias("speech_date"), "skip_reason")


# Per-batch stored counts for the activity ranking.

def record_batch_counts(counts: DataFrame, store_dir: str, batch: str) -> None:
    """Store one batch's per-speaker counts under its own partition.

    Writing replaces only that batch's partition, also by an empty one, so recording a batch again
    replaces its counts instead of adding them twice.
    """
    (
        counts.select("speaker_name", "party_name", F.col("speech_count").cast("long"))
        .write.mode("overwrite").parquet(f"{store_dir}/batch={batch}")
    )


def stored_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per-speaker counts summed over every recorded batch."""
    return (
        spark.read.parquet(store_dir)
        .groupBy("speaker_name", "party_name")
        .agg(F.sum("speech_count").cast("long").alias("speech_count"))
    )
