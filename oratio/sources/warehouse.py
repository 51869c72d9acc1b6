"""The five-table warehouse as Parquet folders.

Two layouts are read:

* a folder of exported tables named ``wh_<table>.parquet`` next to the
  corpora (:func:`read_exported_warehouse`), and
* a folder written by oratio's loads, one Parquet folder per table
  (:func:`read_warehouse`).

A load replaces whole tables with one bulk Spark write each, parents before
children, so a reader never sees a speech before the dimension rows it points
to. An appended batch keeps its speeches, scores and rejects in subfolders of
its own, so running it again replaces just these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oratio.schema import REJECTS_SCHEMA, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table exported as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_exported_warehouse(spark: SparkSession, tables_dir: str, prefix: str = "wh_") -> dict[str, DataFrame]:
    """The five warehouse tables exported as ``<prefix><table>.parquet``."""
    return {t: read_table(spark, tables_dir, prefix + t) for t in WAREHOUSE_TABLES}


def table_path(warehouse_dir: str, name: str, batch: str | None = None) -> str:
    path = f"{warehouse_dir.rstrip('/')}/{name}"
    return path if batch is None else f"{path}/batch-{batch}"


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The five tables of a warehouse folder written by oratio."""
    return {t: read_part(spark, warehouse_dir, t) for t in WAREHOUSE_TABLES}


def read_part(spark: SparkSession, warehouse_dir: str, name: str, batch: str | None = None) -> DataFrame:
    """One table with all its batches, or only the rows of one appended ``batch``."""
    reader = spark.read.schema(WAREHOUSE_SCHEMAS.get(name, REJECTS_SCHEMA)).option("recursiveFileLookup", "true")
    return reader.parquet(table_path(warehouse_dir, name, batch))


def read_rejects(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every input row that was not inserted, with its reason."""
    return read_part(spark, warehouse_dir, "rejects")


def create_empty_warehouse(spark: SparkSession, warehouse_dir: str) -> None:
    """Create any missing table of a warehouse folder as an empty table with its schema."""
    for t in WAREHOUSE_TABLES:
        path = table_path(warehouse_dir, t)
        try:
            spark.read.parquet(path).schema
        except Exception:
            spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]).write.mode("ignore").parquet(path)


def write_table(df: DataFrame, warehouse_dir: str, name: str, mode: str = "overwrite", batch: str | None = None) -> None:
    """Write one table, or one appended ``batch`` of it, with its declared column order and types."""
    schema = WAREHOUSE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    df.write.mode(mode).parquet(table_path(warehouse_dir, name, batch))
