"""Publishing the warehouse to a relational database over JDBC, for reporting tools.

Each table is written with Spark's JDBC writer in batches, replacing what
the target held, parents before children (party, date_dim, nrc_encoding,
politician, speech), and then read back to confirm its row count. Repeated
rows and dangling references are copied as they are; the target decides
whether its own constraints accept them.

Each write runs one connection per Spark partition; ``partitions`` caps
them so a large fact table does not open more connections than the
database allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.schema import WAREHOUSE_TABLES


def publish_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Replace the five target tables with ``tables``, parents before children."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        if partitions:
            df = df.coalesce(partitions)
        df.write.jdbc(url, name, mode="overwrite", properties=props)


def read_back_counts(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """One row per published table: table_name and the row count read back from the database."""
    parts = [
        # The database counts, so that no table travels back over one connection.
        spark.read.jdbc(url, f"(SELECT count(*) AS row_count FROM {name}) counted", properties=dict(properties or {}))
        .select(F.col("row_count").cast("long"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_and_confirm(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                        properties: dict[str, str] | None = None, **kwargs) -> DataFrame:
    """Publish the tables and return the counts read back; raises when one differs from its source."""
    publish_jdbc(tables, url, properties, **kwargs)
    published = read_back_counts(spark, url, properties)
    counts = {r["table_name"]: r["row_count"] for r in published.collect()}
    wrong = [f"{t}: {counts[t]} of {n} rows" for t in WAREHOUSE_TABLES if (n := tables[t].count()) != counts[t]]
    if wrong:
        raise RuntimeError("the database does not hold all published rows: " + "; ".join(wrong))
    return published
