"""Mending a loaded warehouse so that it keeps every declared constraint, without losing a speech."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oratio.operators.checks import integrity_report
from oratio.operators.keys import pin
from oratio.plans.load import IntegrityError
from oratio.schema import EMOTIONS, WAREHOUSE_TABLES
from oratio.session import work_dir
from oratio.sources.warehouse import read_warehouse, write_table

#: Table beside the five that tells what became of every row that is gone.
REMOVED = "removed"


def _merged(table: DataFrame, keys: list[str], applies: Column | None = None) -> DataFrame:
    """``table`` with ``_into``, the smallest id among rows with equal ``keys``; rows to which the rule doesn't apply keep their own."""
    smallest = F.min("id").over(Window.partitionBy(*keys))
    return table.withColumn("_into", smallest if applies is None else F.when(applies, smallest).otherwise(F.col("id")))


def _follow(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """Point ``column`` at the row that its target became part of; NULL where there is no such row."""
    targets = merged.select(F.col("id").alias("_id"), F.col("_into").alias("_target"))
    return rows.join(targets, F.col(column) == F.col("_id"), "left").withColumn(column, F.col("_target")).drop("_id", "_target")


def _removed(table_name: str, merged: DataFrame, reason: str) -> DataFrame:
    gone = merged.where(F.col("id") != F.col("_into"))
    return gone.select(F.lit(table_name).alias("table_name"), "id", F.col("_into").alias("merged_into"), F.lit(reason).alias("reason"))


def repair_warehouse(wh: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the mended tables to ``target`` and return every speech with its scores.

    Speeches with one id become one. Missing scores become 0. Speakers without a name go. Parties of equal name merge,
    then speakers of equal name and party, then days of equal date, always into the smallest id; references
    follow, and are NULL if nothing is left to refer to. The table ``removed`` names each row that is gone, with the one it became part
    of and the reason. Raises IntegrityError if the mended tables still break a constraint. The given tables stay as they are.
    """
    spark = wh["speech"].sparkSession
    folder = work_dir(spark, "repair")
    parties = pin(_merged(wh["party"], ["name"]), f"{folder}/party")
    named = _follow(wh["politician"].where("name IS NOT NULL"), "party", parties)
    speakers = pin(_merged(named, ["name", "party"], F.col("party").isNotNull()), f"{folder}/politician")
    days = pin(_merged(wh["date_dim"], ["date"]), f"{folder}/date_dim")
    scores = wh["nrc_encoding"].select("id", *[F.coalesce(F.nanvl(F.col(e), F.lit(0.0).cast("float")), F.lit(0.0).cast("float")).alias(e) for e in EMOTIONS])
    speeches = wh["speech"].dropDuplicates(["id"])
    speeches = _follow(_follow(speeches, "speaker", speakers), "speech_date", days)
    speeches = _follow(speeches, "nrc_encoding", scores.select("id", F.col("id").alias("_into")))

    own = F.col("id") == F.col("_into")
    mended = {"party": parties.where(own), "politician": speakers.where(own), "date_dim": days.where(own), "nrc_encoding": scores, "speech": speeches}
    for name in WAREHOUSE_TABLES:
        write_table(mended[name], target, name)
    copies = wh["speech"].groupBy("id").count().where("count > 1").withColumn("_copies", F.explode(F.sequence(F.lit(2).cast("long"), "count")))
    nameless = wh["politician"].where("name IS NULL").select(F.lit("politician").alias("table_name"), "id", F.lit(None).cast("long").alias("merged_into"), F.lit("no name").alias("reason"))
    removed = (
        _removed("party", parties, "same name").union(_removed("politician", speakers, "same name and party")).union(_removed("date_dim", days, "same date"))
        .union(nameless).union(copies.select(F.lit("speech"), "id", "id", F.lit("repeated row")))
    )
    removed.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{REMOVED}")
    now = read_warehouse(spark, target)
    failed = integrity_report(now).where("NOT passed").collect()
    if failed:
        raise IntegrityError("mended warehouse breaks constraints: " + "; ".join(str(tuple(r)) for r in failed))
    return now["speech"].join(now["nrc_encoding"].withColumnRenamed("id", "_scores"), F.col("nrc_encoding") == F.col("_scores"), "left").select(
        "id", "speaker", "speech_date", "text", "nrc_encoding", *EMOTIONS
    )
