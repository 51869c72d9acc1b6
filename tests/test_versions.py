"""Publishing whole versions: readers keep theirs, stopped loads change nothing, and old ones go."""

from __future__ import annotations

import pytest

from oratio.schema import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from oratio.session import work_dir
from oratio.sources.versions import NotPublishedError, PublishedWarehouse
from oratio.sources.warehouse import write_table


def writer(spark, name, broken=False):
    def write(folder):
        for table in WAREHOUSE_TABLES:
            rows = [(1, name), *([(1, "twice")] if broken else [])] if table == "party" else []
            write_table(spark.createDataFrame(rows, WAREHOUSE_SCHEMAS[table]), folder, table)

    return write


def test_versions(spark):
    warehouse = PublishedWarehouse(spark, work_dir(spark, "published"))
    with pytest.raises(NotPublishedError):
        warehouse.read()
    warehouse.publish(writer(spark, "one"))
    reader = warehouse.read()

    def stops(folder):
        write_table(spark.createDataFrame([(5, "half")], WAREHOUSE_SCHEMAS["party"]), folder, "party")
        raise OSError("the load stopped")  # as if its executor was lost for good

    with pytest.raises(OSError, match="stopped"):
        warehouse.publish(stops)
    with pytest.raises(NotPublishedError):
        warehouse.publish(writer(spark, "broken", broken=True))
    assert [r.name for r in warehouse.read()["party"].collect()] == ["one"]
    warehouse.publish(writer(spark, "two"))
    assert [r.name for r in reader["party"].collect()] == ["one"]
    assert [r.name for r in PublishedWarehouse(spark, warehouse.root).read()["party"].collect()] == ["two"]
    warehouse.publish(writer(spark, "three"))
    assert warehouse.versions() == [2, 3]
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        spark.read.parquet(f"{warehouse.folder(1)}/party").count()
