"""A running speech count per speaker while the CSV corpus arrives as a stream.

Only rows a raw-profile load accepts count. The count is a streaming
aggregation whose state lives in the checkpoint folder; after each
micro-batch the complete, updated counts replace the published table, so a
replayed batch republishes the same counts. Groups are speakers, whose
number is bounded, so the state and the published table stay small while
the corpus grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oratio.operators.classify import classify_written


def running_speaker_counts(stream: DataFrame) -> DataFrame:
    """Accepted rows counted per (speaker name, party name), as written."""
    clean = classify_written(stream)
    return (
        clean.filter(F.col("reject_reason").isNull())
        .groupBy("speaker_name", "party_name")
        .agg(F.count(F.lit(1)).alias("speech_count"))
    )


def publish_speaker_counts(stream: DataFrame, published_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep the running counts and replace ``published_dir`` with them after every batch."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(published_dir)

    return (
        running_speaker_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def published_counts(spark: SparkSession, published_dir: str) -> DataFrame:
    """The last published counts."""
    return spark.read.parquet(published_dir).select(
        "speaker_name", "party_name", F.col("speech_count").cast("long")
    )
