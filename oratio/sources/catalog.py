"""Publishing a warehouse as tables of a Spark catalog namespace.

A namespace per profile (for example ``speeches_raw`` and
``speeches_proportional``) holds the five tables, so SQL users and BI tools
connected to the catalog read them by name. Publishing replaces each table
with one bulk write, parents before children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oratio.schema import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace unless it exists (optionally at a given shared location)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(namespace)}{where}")


# Bucketing that lets speeches meet their score rows without a shuffle: a
# load keys each score row like its speech, so both sides hash alike.
JOIN_BUCKETS = {"speech": "nrc_encoding", "nrc_encoding": "id"}


def publish_to_catalog(tables: dict[str, DataFrame], namespace: str, location: str | None = None,
                       buckets: int | None = None) -> None:
    """Replace the namespace's tables with ``tables``, parents before children.

    With ``location`` each table is stored under ``<location>/<table>``;
    otherwise in the catalog's own warehouse folder. With ``buckets`` the two
    fact tables are bucketed on the score id, so the speech-to-scores join of
    every report reads co-located buckets instead of shuffling both tables.
    """
    for name in WAREHOUSE_TABLES:
        if name not in tables:
            continue
        df = tables[name]
        schema = WAREHOUSE_SCHEMAS[name]
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        writer = df.write.mode("overwrite").format("parquet")
        if buckets and name in JOIN_BUCKETS:
            writer = writer.bucketBy(buckets, JOIN_BUCKETS[name]).sortBy(JOIN_BUCKETS[name])
        if location:
            writer = writer.option("path", f"{location.rstrip('/')}/{name}")
        writer.saveAsTable(f"{_quoted(namespace)}.{_quoted(name)}")


def read_catalog_warehouse(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """The five tables of a catalog namespace."""
    return {name: spark.table(f"{_quoted(namespace)}.{_quoted(name)}") for name in WAREHOUSE_TABLES}
