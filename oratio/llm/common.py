"""What several training-data jobs share: staging, word patterns and placing rows in one long order."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oratio.session import work_dir

#: A word is a run of characters other than ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"

ROWS_PER_BUCKET = 20_000


#: Where ``staged`` wrote since ``staging`` began; None outside of it.
_staged_paths: list[str] | None = None


def remove_staged(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that this run wrote."""
    for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, paths):
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Remove at the end whatever ``staged`` wrote meanwhile. Results must be written before that."""
    global _staged_paths
    outer, _staged_paths = _staged_paths, []
    try:
        yield
    finally:
        paths, _staged_paths = _staged_paths, outer
        remove_staged(spark, paths)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a reread instead of a recomputation,
    and lets Spark plan what follows from the table's true size.
    """
    path = work_dir(df.sparkSession, purpose)
    if _staged_paths is not None:
        _staged_paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``begin`` to ``end``, one range after the other."""
    sizes = end - begin
    return np.repeat(end - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def place_in_order(df: DataFrame, group: str, order: Column, values: dict[str, Column], rows: int) -> DataFrame:
    """Add running totals of ``values`` over each group's rows before the present one, in ``order``.

    ``order`` must be a 64-bit hash. Its upper bits cut each group into buckets of about
    ``ROWS_PER_BUCKET`` rows; bucket totals are summed first and rows are then placed within
    their own bucket, so a group that holds most rows is still spread over many tasks.
    ``rows`` is the number of rows of ``df``. ``values`` maps new column names to what is summed.
    """
    bits = max(0, math.ceil(math.log2(max(1, rows) / ROWS_PER_BUCKET)))
    bucket = F.shiftright(F.col("_order"), 64 - bits) if bits else F.lit(0).cast("long")
    keyed = df.withColumn("_order", order).withColumn("_bucket", bucket)
    totals = keyed.groupBy(group, "_bucket").agg(*[F.sum(v).alias(f"_{k}") for k, v in values.items()])
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_in"),
        *[F.coalesce(F.sum(f"_{k}").over(earlier), F.lit(0)).alias(f"_{k}") for k in values],
    )
    within = Window.partitionBy(group, "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.join(before, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_in")))
    sums = {k: F.col(f"_{k}") + F.coalesce(F.sum(v).over(within), F.lit(0)) for k, v in values.items()}
    return placed.withColumns(sums).drop("_order", "_bucket", "_group", "_in", *[f"_{k}" for k in values])
