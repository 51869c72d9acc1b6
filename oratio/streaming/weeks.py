"""Weekly speeches per party while the corpus arrives as a stream, with closed weeks and late speeches.

A week closes once a speech dated over 30 days after its Sunday has arrived in an earlier batch. Its
counts are then published. A speech that comes later is late: it goes to a table of its own and
corrects the published counts.

The state is a small table of weeks. Each batch reads the state before it and writes the next one beside it, so a
batch that is repeated after a stop gives the same tables and counts nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oratio.operators.classify import accepted_rows, classify_written

#: Days after its Sunday during which a week stays open.
OPEN_DAYS = 30
STATE = "party_name string, week_start date, speeches long, late_speeches long, latest date, batch long"
COUNTS = ("party_name", "week_start", "speeches", "late_speeches")


def _closed(latest: Column) -> Column:
    """Whether a week is closed once a speech of the day ``latest`` has been seen."""
    return F.coalesce(latest > F.date_add("week_start", 6 + OPEN_DAYS), F.lit(False))


def _states(spark: SparkSession, folder: str) -> DataFrame:
    """Both kept states, each row with its slot; empty before the first batch."""
    try:
        return spark.read.schema(f"{STATE}, slot int").parquet(f"{folder}/state")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{STATE}, slot int")


def _newest(states: DataFrame, before: int | None = None) -> tuple[int | None, DataFrame]:
    """The slot and rows of the last state, or of the last one older than batch ``before``."""
    older = states if before is None else states.where(F.col("batch") < before)
    found = older.groupBy("slot").agg(F.max("batch").alias("batch")).orderBy(F.desc("batch")).first()
    slot = found["slot"] if found else None
    return slot, older.where(F.col("slot").eqNullSafe(F.lit(slot)))


def add_batch(clean: DataFrame, folder: str, batch_id: int) -> None:
    """Count a batch of clean rows into the tables under ``folder``: ``state``, ``late`` and ``published``."""
    spark = clean.sparkSession
    slot, before = _newest(_states(spark, folder), batch_id)
    latest = before.agg(F.max("latest")).first()[0]
    week = F.date_trunc("week", "speech_date").cast("date").alias("week_start")
    rows = accepted_rows(clean).select("row_id", "party_name", "speech_date", week).withColumn("late", _closed(F.lit(latest).cast("date")))
    rows.where("late").drop("late").write.mode("overwrite").parquet(f"{folder}/late/batch={batch_id}")

    count, late = F.count(F.lit(1)).alias("speeches"), F.count_if("late").alias("late_speeches")
    new = rows.groupBy("party_name", "week_start").agg(count, late, F.max("speech_date").alias("latest"))
    summed = before.select(*COUNTS, "latest").union(new).groupBy("party_name", "week_start").agg(
        F.sum("speeches").alias("speeches"), F.sum("late_speeches").alias("late_speeches"), F.max("latest").alias("latest")
    )
    # A state without rows would be taken for none, which says the same.
    summed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{folder}/state/slot={0 if slot else 1}")
    _, now = _newest(_states(spark, folder))
    latest = now.agg(F.max("latest")).first()[0]
    now.where(_closed(F.lit(latest).cast("date"))).select(*COUNTS).write.mode("overwrite").parquet(f"{folder}/published")


def stream_weekly_activity(stream: DataFrame, folder: str, checkpoint_dir: str) -> StreamingQuery:
    """Count what is available of a stream of written speeches into the tables under ``folder``, then stop."""

    def add(batch: DataFrame, batch_id: int) -> None:
        clean = classify_written(batch).persist()
        try:
            add_batch(clean, folder, batch_id)
        finally:
            clean.unpersist()

    return stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """``party_name, week_start, speeches, late_speeches`` for all weeks so far, open ones included."""
    return _newest(_states(spark, folder))[1].select(*COUNTS)
