"""Exact duplicates: documents whose texts are the same, byte for byte.

Texts are grouped by a 128-bit content hash together with the text itself, so
Spark compares the bytes of all texts that share a hash and a collision can't
merge two of them. Copies are combined before the shuffle: a text that fills a
third of the corpus reaches the network once per task, not once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.llm.common import read_table, staged


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep`` says which ``doc_id`` of equal texts stays, the ``smallest`` or the ``largest``.
    A null text counts as empty, and all empty texts are equal. Rows repeated under one
    ``doc_id`` count in ``group_size`` and share their verdict. An empty table gives no rows;
    other columns are ignored.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.md5("text"))
    copies = staged(
        texts.groupBy("hash", "text")
        .agg(chosen("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "exact-copies",
    )
    # Two texts that collide in the short hash have groups of their own, told apart by the long one.
    return (
        texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
        .join(copies, ["hash", "text_sha256"], "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the smallest ``doc_id``, all columns as they were.

    Null and empty texts are one text; of rows repeated under one ``doc_id`` a single one stays.
    """
    rest = F.struct(F.col("text").isNull().alias("_no_text"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    kept = (
        docs.withColumn("_row", rest)
        .groupBy(F.md5(F.coalesce("text", F.lit(""))).alias("_hash"), F.coalesce("text", F.lit("")).alias("_text"))
        .agg(F.min_by("_row", "doc_id").alias("_row"))
    )
    text = F.when(~F.col("_row._no_text"), F.col("_text")).alias("text")
    return kept.select(*[text if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])


def newest_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its exact copies' newest ``doc_id``, which is the one that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"), keep="largest")
