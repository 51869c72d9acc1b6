"""Quantiles of each speaker's scores, kept up to date from small stored summaries.

Every batch of speeches is summed up once, in a KLL sketch per speaker and emotion. Sketches merge,
so quantiles over all batches need no speech to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.operators.aggregates import GROUP
from oratio.operators.classify import accepted_rows
from oratio.schema import EMOTIONS

#: Size of a sketch. Quantiles are then off by less than a thousandth of a speaker's speeches, in rank.
SKETCH_SIZE = 4096


def store_score_sketches(clean: DataFrame, store_dir: str, batch: str) -> None:
    """Sum up a batch's accepted rows in a folder of its own, which the same batch replaces if it comes again."""
    sketches = [F.kll_sketch_agg_float(e, F.lit(SKETCH_SIZE)).alias(e) for e in EMOTIONS]
    accepted_rows(clean).groupBy(*GROUP).agg(*sketches).write.mode("overwrite").parquet(f"{store_dir.rstrip('/')}/batch={batch}")


def score_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """``speaker_name, party_name, emotion, speeches, median, p90`` over all stored batches, from their sketches alone."""
    merged = spark.read.parquet(store_dir).groupBy(*GROUP).agg(*[F.kll_merge_agg_float(e, F.lit(SKETCH_SIZE)).alias(e) for e in EMOTIONS])
    entries = F.explode(F.array(*[F.struct(F.lit(e).alias("emotion"), F.col(e).alias("sketch")) for e in EMOTIONS]))
    quantile = {name: F.kll_sketch_get_quantile_float("sketch", F.lit(q)).cast("double").alias(name) for name, q in (("median", 0.5), ("p90", 0.9))}
    return merged.select(*GROUP, entries.alias("_e")).select(*GROUP, "_e.*").select(
        *GROUP, "emotion", F.kll_sketch_get_n_float("sketch").alias("speeches"), *quantile.values()
    )
