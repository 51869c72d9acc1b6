"""Repairing a warehouse: the same speeches as plain SQL gives, all removed rows accounted for, and nothing left to mend."""

from __future__ import annotations

from oratio.plans import statement_sql
from oratio.plans.repair import repair_warehouse
from oratio.schema import WAREHOUSE_TABLES
from oratio.session import work_dir
from oratio.sources.warehouse import read_exported_warehouse, read_warehouse
from tests.conftest import duckdb_rows, spark_rows


def test_repaired_speeches_match_the_statement(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        wh, target = read_exported_warehouse(spark, folder), work_dir(spark, "repaired")
        found = spark_rows(repair_warehouse(wh, target))
        assert found == duckdb_rows(statement_sql("repair_warehouse"), folder)
        mended = read_warehouse(spark, target)
        removed = {r.table_name: r.n for r in spark.read.parquet(f"{target}/removed").groupBy("table_name").count().toDF("table_name", "n").collect()}
        assert {t: wh[t].count() - mended[t].count() for t in WAREHOUSE_TABLES} == {t: removed.get(t, 0) for t in WAREHOUSE_TABLES}
        again = work_dir(spark, "repaired")
        assert spark_rows(repair_warehouse(mended, again)) == found and spark.read.parquet(f"{again}/removed").isEmpty()
