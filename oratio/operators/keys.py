"""Surrogate keys.

Dimension ids are dense (1, 2, 3, ...) and deterministic: the same distinct
keys always get the same ids, so a rerun after a stop rebuilds identical
tables. They are assigned without a global sort into one task: keys are
hashed into buckets, each bucket is numbered on its own, and a running total
of the (few) bucket sizes gives each bucket its offset.

Speech ids come from the corpus's unique ``row_id`` when it has one.
Otherwise each row gets a generated key that is pinned by writing the staged
rows once, so that a speech and its score row can never receive different
keys from two evaluations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tasks among which the keys of one dimension are numbered; another count gives other ids.
ID_BUCKETS = 200

_BUCKET = "__id_bucket"
_OFFSET = "__id_offset"


def assign_dense_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str = "id",
    start: int | Column = 1,
    buckets: int = ID_BUCKETS,
) -> DataFrame:
    """Number the rows of ``df`` from ``start``, consecutively, ordered within hash buckets.

    ``df`` must hold each key once (a distinct dimension). ``start`` may be a
    literal or a column expression such as ``max(existing id) + 1``. Ids depend on
    ``buckets`` and on no session setting.
    """
    keyed = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)))
    sizes = keyed.groupBy(_BUCKET).count()
    # At most one row per bucket: the running total needs no partitioning.
    offsets = sizes.select(
        _BUCKET,
        (F.sum("count").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, 0)) - F.col("count"))
        .alias(_OFFSET),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = Window.partitionBy(_BUCKET).orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    return (
        keyed.join(F.broadcast(offsets), _BUCKET)
        .withColumn(id_col, (start_col + F.col(_OFFSET) + F.row_number().over(within) - 1).cast("long"))
        .drop(_BUCKET, _OFFSET)
    )


def with_speech_keys(corpus: DataFrame, key_col: str = "speech_key", source_col: str | None = "row_id") -> DataFrame:
    """Add a unique, non-NULL speech key per row.

    With ``source_col`` present the key is that column, which the corpus
    guarantees to be unique. Otherwise a generated key is added; callers must write the
    result once (see :func:`pin`) before deriving two tables from it.
    """
    if source_col and source_col in corpus.columns:
        return corpus.withColumn(key_col, F.col(source_col).cast("long"))
    return corpus.withColumn(key_col, F.monotonically_increasing_id())


def pin(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, cutting its lineage.

    Generated keys and any other non-deterministic column are fixed from then
    on, and later jobs read only the columns they need.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
