"""Warehouse constraint checks, run as jobs that return the violations.

Parquet tables enforce no primary key, uniqueness, NOT NULL or foreign key,
so each declared constraint becomes a query:

* unique: key values (ignoring keys with a NULL part) held by more than one
  row; rows repeated in full collide;
* NOT NULL: rows with a NULL in a required column (NaN is a value and passes);
* foreign key: rows whose non-NULL reference matches no parent id.

Every check reads only the key columns it needs. Each unique key is counted on
its own columns; each child table is read once for all its references,
left-joined to the distinct ids of each parent (a broadcast for parties,
politicians and days, a sort-merge join for the score table).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oratio.operators.dimensions import generate_calendar
from oratio.schema import EMOTIONS, FOREIGN_KEYS, NOT_NULL_COLUMNS, PRIMARY_AND_UNIQUE_KEYS


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _key_strings(columns: Sequence[str]):
    return F.array(*[F.col(c).cast("string") for c in columns])


def _by_table(targets):
    grouped: dict = {}
    for table, *rest in targets:
        grouped.setdefault(table, []).append(rest[0] if len(rest) == 1 else tuple(rest))
    return grouped


def check_unique(wh: dict[str, DataFrame], prefix: str = "",
                 targets: Sequence[tuple[str, tuple[str, ...]]] = PRIMARY_AND_UNIQUE_KEYS) -> DataFrame:
    """One row per duplicated key value: table_name, key_columns, key_value (as text) and occurrences.

    Each key is grouped on its own columns; only values found more than once are turned into text.
    """
    parts = []
    for table, cols in targets:
        repeated = wh[table].select(*cols).dropna().groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")
        parts.append(repeated.select(F.lit(prefix + table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                                     _key_strings(cols).alias("key_value"), "occurrences"))
    return _union(parts)


def check_not_null(wh: dict[str, DataFrame], prefix: str = "",
                   targets: Sequence[tuple[str, tuple[str, ...]]] = NOT_NULL_COLUMNS) -> DataFrame:
    """One row per source row and required column that is NULL: table_name, column_name, row_id."""
    parts = []
    for t, cols in targets:
        null_columns = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
        )
        parts.append(
            wh[t].select(F.col("id").cast("long").alias("row_id"), F.explode(null_columns).alias("column_name"))
            .select(F.lit(prefix + t).alias("table_name"), "column_name", "row_id")
        )
    return _union(parts)


def reference_misses(wh: dict[str, DataFrame], prefix: str = "",
                     targets: Sequence[tuple[str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """Every child row and reference matching no parent id, all references of a child in one pass.

    The child is read once and left-joined to the distinct ids of each
    parent (broadcast for the small dimensions, a sort-merge join for the
    score table); distinct parent ids keep a duplicated parent from
    repeating child rows.
    """
    parts = []
    for child, refs in _by_table(targets).items():
        rows = wh[child].select(F.col("id").alias("child_id"), *[F.col(c) for c, _ in refs])
        for column, parent in refs:
            found = f"__found_{column}"
            ids = wh[parent].select(F.col("id").alias(found)).filter(F.col(found).isNotNull()).distinct()
            # NULL references pass anyway; a value of their own for each row keeps them from meeting in one task.
            key = F.coalesce(rows[column].cast("long"), -1 - F.abs(F.xxhash64("child_id")))
            rows = rows.join(ids, key == ids[found].cast("long"), "left")
        misses = [
            F.when(F.col(c).isNotNull() & F.col(f"__found_{c}").isNull(),
                   F.struct(F.lit(c).alias("child_column"), F.col(c).cast("long").alias("missing_value")))
            for c, _ in refs
        ]
        parts.append(
            rows.select(F.lit(prefix + child).alias("child_table"), "child_id",
                        F.explode(F.filter(F.array(*misses), lambda x: x.isNotNull())).alias("m"))
            .select("child_table", "m.child_column", F.col("child_id").cast("long"), "m.missing_value")
        )
    return _union(parts)


def check_foreign_keys(wh: dict[str, DataFrame], prefix: str = "",
                       targets: Sequence[tuple[str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """One row per child row and reference pointing at no parent row."""
    return reference_misses(wh, prefix, targets)


def integrity_report(wh: dict[str, DataFrame], prefix: str = "") -> DataFrame:
    """Violation counts of every declared constraint, one row per target, with ``passed``.

    One aggregation for each unique key, one NOT NULL
    count per table, and one reference pass per child table. Targets with no
    violation are listed with 0.
    """
    spark = next(iter(wh.values())).sparkSession
    targets = (
        [("unique", prefix + t, ",".join(cols)) for t, cols in PRIMARY_AND_UNIQUE_KEYS]
        + [("not_null", prefix + t, c) for t, cols in NOT_NULL_COLUMNS for c in cols]
        + [("foreign_key", prefix + child, column) for child, column, _ in FOREIGN_KEYS]
    )
    listed = spark.createDataFrame(targets, "check string, table_name string, column_names string")
    unique = (
        check_unique(wh, prefix)
        .groupBy("table_name", F.col("key_columns").alias("column_names")).agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("check", F.lit("unique"))
    )
    nulls = []
    for t, cols in NOT_NULL_COLUMNS:
        counts = wh[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        nulls.append(
            counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_names, violations)")
            .select(F.lit("not_null").alias("check"), F.lit(prefix + t).alias("table_name"), "column_names",
                    "violations")
        )
    references = (
        reference_misses(wh, prefix)
        .groupBy(F.col("child_table").alias("table_name"), F.col("child_column").alias("column_names"))
        .agg(F.count(F.lit(1)).alias("violations"))
        .withColumn("check", F.lit("foreign_key"))
    )
    found = _union([unique.select("check", "table_name", "column_names", "violations"), *nulls,
                    references.select("check", "table_name", "column_names", "violations")])
    return (
        listed.join(found, ["check", "table_name", "column_names"], "left")
        .select("check", "table_name", "column_names",
                F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
                (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"))
    )


def unreferenced_scores(wh: dict[str, DataFrame]) -> DataFrame:
    """Score rows that no speech refers to: nrc_id and the five stored scores."""
    refs = wh["speech"].select(F.col("nrc_encoding").alias("__ref")).filter(F.col("__ref").isNotNull())
    nrc = wh["nrc_encoding"].select(F.col("id").alias("nrc_id"), *EMOTIONS)
    return nrc.join(refs, F.col("nrc_id") == F.col("__ref"), "left_anti")


def date_dim_gaps(date_dim: DataFrame) -> DataFrame:
    """Days between the first and last calendar date that no calendar row carries."""
    bounds = date_dim.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = generate_calendar(bounds).select(F.col("date").alias("missing_date"))
    present = date_dim.select(F.col("date").alias("__present")).filter(F.col("__present").isNotNull())
    return days.join(present, F.col("missing_date") == F.col("__present"), "left_anti")
