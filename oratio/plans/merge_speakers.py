"""Merging speakers that a warehouse holds under several spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from oratio.operators.keys import pin
from oratio.session import work_dir
from oratio.sources.warehouse import read_part, write_table


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form, lower case and without outer white space; Spark has no function for the first."""
    return names.map(lambda name: unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).strip(), na_action="ignore")


def speaker_variants(politician: DataFrame, party: DataFrame) -> DataFrame:
    """One row per speaker: the smallest of its ids with that row's names and party, and all ids in ``merged_ids``.

    Politicians are one speaker if their plain names and plain party names agree; an unknown party
    agrees with another unknown one. A politician without a name stays alone.
    """
    parties = party.groupBy(F.col("id").alias("party")).agg(F.min("name").alias("party_name"))
    named = politician.join(parties, "party", "left").withColumns({"_name": plain_name("name"), "_party": plain_name("party_name")})
    alone = F.when(F.col("name").isNull(), F.col("id"))
    merged = named.groupBy("_name", "_party", alone.alias("_alone")).agg(
        F.min_by(F.struct("name", "party", "party_name"), "id").alias("_kept"), F.min("id").alias("speaker_id"), F.array_sort(F.collect_set("id")).alias("merged_ids")
    )
    return merged.select("speaker_id", F.col("_kept.name").alias("speaker_name"), "_kept.party", "_kept.party_name", "merged_ids")


def merge_speaker_variants(wh: dict[str, DataFrame], target: str) -> DataFrame:
    """Write ``politician`` and ``speech`` with merged speakers to the folder ``target``; return the speakers and their speech counts.

    References to no known politician stay as they are. The tables in ``wh`` don't change.
    """
    spark = wh["speech"].sparkSession
    speakers = pin(speaker_variants(wh["politician"], wh["party"]), work_dir(spark, "speakers"))
    write_table(speakers.select(F.col("speaker_id").alias("id"), F.col("speaker_name").alias("name"), "party"), target, "politician")
    # One row per politician in a file of known size, so the speeches and their texts aren't shuffled.
    kept = speakers.select("speaker_id", F.explode("merged_ids").alias("_id")).groupBy("_id").agg(F.min("speaker_id").alias("_kept"))
    kept = pin(kept, work_dir(spark, "kept-speakers"))
    moved = wh["speech"].join(kept, F.col("speaker") == F.col("_id"), "left").withColumn("speaker", F.coalesce("_kept", "speaker"))
    write_table(moved, target, "speech")
    counts = read_part(spark, target, "speech").groupBy(F.col("speaker").alias("speaker_id")).agg(F.count(F.lit(1)).alias("speech_count"))
    return speakers.join(counts, "speaker_id", "left").fillna(0, ["speech_count"]).select("speaker_id", "speaker_name", "party_name", "merged_ids", "speech_count")
