"""Loading an exported CSV file, which has no row ids, into named catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.operators.keys import pin
from oratio.plans.load import load_corpus, loaded_speeches
from oratio.schema import CORRUPT, RAW, ROW_ID
from oratio.session import work_dir
from oratio.sources.catalog import create_namespace, publish_to_catalog, read_catalog_warehouse
from oratio.sources.csv import read_large_csv_corpus

#: Tables beside the five of the warehouse: what was left out and why, and the load's counts.
REJECTS, COUNTS = "rejects", "load_counts"


def load_csv_export(spark: SparkSession, csv_path: str, namespace: str, location: str) -> DataFrame:
    """Load a CSV export and return a row for each of its records, read back from the named tables.

    The namespace's tables lie under ``location`` and are replaced. Loaded records have a ``speech_id``
    and their values; the others only a ``reject_reason``. The table ``rejects`` also keeps the text of
    lines with too many or too few fields. Nothing is written if the input is missing, empty or lacks a column.
    """
    corpus = read_large_csv_corpus(spark, csv_path)
    # Ids are generated once and written down, so that speeches, scores and rejects agree on them.
    corpus = pin(corpus.withColumn(ROW_ID, F.monotonically_increasing_id() + 1), work_dir(spark, "export"))
    result = load_corpus(spark, corpus, work_dir(spark, "export-warehouse"), RAW, stage=False)
    create_namespace(spark, namespace)
    publish_to_catalog(result.tables(spark), namespace, location)
    lines = corpus.where(F.col(CORRUPT).isNotNull()).select(ROW_ID, F.col(CORRUPT).alias("line"))
    for name, table in {REJECTS: result.rejects.join(lines, ROW_ID, "left"), COUNTS: result.summary}.items():
        table.write.mode("overwrite").option("path", f"{location.rstrip('/')}/{name}").saveAsTable(f"`{namespace}`.`{name}`")
    loaded = loaded_speeches(read_catalog_warehouse(spark, namespace)).withColumnRenamed("row_id", "speech_id")
    return loaded.unionByName(spark.table(f"`{namespace}`.`{REJECTS}`").select("reject_reason"), allowMissingColumns=True)
