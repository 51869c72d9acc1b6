"""From raw documents to training sequences, one stage after the other.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the last return
documents with their columns as they came.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oratio.llm.common import read_table, remove_staged, staging
from oratio.llm.exact_dedup import drop_exact_duplicates
from oratio.llm.mixing import mixed_corpus
from oratio.llm.near_dedup import drop_near_duplicates
from oratio.llm.packing import VOCABULARY, pack_documents
from oratio.llm.quality_rules import keep_good_documents
from oratio.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base limits or a rule learned from the folder's labels."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of documents whose five-word shingles overlap by 80 percent or more."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed_corpus(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack the documents; the vocabulary's folder comes from ``TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written as Parquet and read again by the next.

    What a stage kept for itself is removed once its result is written, and that result once the next one is.
    """
    docs, last = read_table(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        path = work_dir(spark, "pipeline")
        with staging(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        remove_staged(spark, last)
        last = [path]
    return docs
