"""Streaming loads: corpus files arriving in a folder, appended to a warehouse.

Every micro-batch runs the incremental append
(:func:`oratio.plans.incremental.append_clean`): parties, politicians and
(for the raw profile) days are added when first seen and keep their ids.
A micro-batch's speeches, scores and rejects lie in folders named for the
stream and the batch, so one replayed after a restart replaces itself and
stores nothing twice. Lines with too many or too few fields are rejected with
their reason, as in a batch load.

Speech and score ids are the rows' ``row_id``, so one warehouse should be
fed by one stream whose row ids never repeat. The stream is known by its
checkpoint folder; to start over, use a new warehouse too.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from oratio.operators.dimensions import date_dim_fixed
from oratio.plans.incremental import append_clean
from oratio.plans.load import clean_corpus
from oratio.schema import CORRUPT, CSV_CORPUS_SCHEMA, PROPORTIONAL, RAW, TYPED_CORPUS_SCHEMA, Profile
from oratio.sources.csv import CSV_OPTIONS
from oratio.sources.warehouse import create_empty_warehouse, read_warehouse, write_table


def arriving_csv(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of CSV corpus files (header line, declared columns) arriving in ``folder``."""
    schema = T.StructType([*CSV_CORPUS_SCHEMA.fields, T.StructField(CORRUPT, T.StringType())])
    reader = (
        spark.readStream.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false")
        .option("columnNameOfCorruptRecord", CORRUPT)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


def arriving_typed(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of typed (Parquet) corpus files arriving in ``folder``."""
    reader = spark.readStream.schema(TYPED_CORPUS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _prepare(spark: SparkSession, warehouse_dir: str, profile: Profile) -> None:
    create_empty_warehouse(spark, warehouse_dir)
    if profile.fixed_calendar and read_warehouse(spark, warehouse_dir)["date_dim"].isEmpty():
        write_table(date_dim_fixed(spark), warehouse_dir, "date_dim")


def stream_load(spark: SparkSession, stream: DataFrame, warehouse_dir: str, checkpoint_dir: str,
                profile: Profile) -> StreamingQuery:
    """Start appending every arriving row to the warehouse; processes what is available, then stops."""
    _prepare(spark, warehouse_dir, profile)
    name = hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:12]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        clean = clean_corpus(batch, profile).persist()
        try:
            append_clean(batch.sparkSession, clean, warehouse_dir, profile, f"stream-{name}-{batch_id}", key_offset=0)
        finally:
            clean.unpersist()

    return (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_load_raw(spark: SparkSession, folder: str, warehouse_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Stream CSV corpus files into a raw-profile warehouse."""
    return stream_load(spark, arriving_csv(spark, folder, files_per_batch), warehouse_dir, checkpoint_dir, RAW)


def stream_load_proportional(spark: SparkSession, folder: str, warehouse_dir: str, checkpoint_dir: str,
                             files_per_batch: int | None = None) -> StreamingQuery:
    """Stream typed corpus files into a proportional-profile warehouse (fixed calendar written first)."""
    return stream_load(spark, arriving_typed(spark, folder, files_per_batch), warehouse_dir, checkpoint_dir,
                       PROPORTIONAL)


__all__ = [
    "arriving_csv",
    "arriving_typed",
    "stream_load",
    "stream_load_proportional",
    "stream_load_raw",
]
