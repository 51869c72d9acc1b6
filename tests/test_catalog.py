"""Publishing a warehouse into a catalog namespace and reading it back by name."""

from __future__ import annotations

from oratio.session import work_dir
from oratio.sources.catalog import create_namespace, publish_to_catalog, read_catalog_warehouse
from oratio.sources.warehouse import read_exported_warehouse


def test_publish_and_read_back(spark, sf001):
    location = work_dir(spark, "catalog")
    wh = read_exported_warehouse(spark, sf001)
    create_namespace(spark, "oratio_test_ns", location)
    create_namespace(spark, "oratio_test_ns", location)
    publish_to_catalog(wh, "oratio_test_ns", location)
    publish_to_catalog(wh, "oratio_test_ns", location)
    back = read_catalog_warehouse(spark, "oratio_test_ns")
    for name, df in wh.items():
        assert back[name].count() == df.count(), name
    spark.sql("DROP DATABASE oratio_test_ns CASCADE")


def test_bucketed_facts_join_without_shuffle(spark, sf001):
    from oratio.plans import reports

    location = work_dir(spark, "catalog-bucketed")
    wh = read_exported_warehouse(spark, sf001)
    create_namespace(spark, "oratio_bucketed_ns", location)
    publish_to_catalog(wh, "oratio_bucketed_ns", location, buckets=4)
    back = read_catalog_warehouse(spark, "oratio_bucketed_ns")
    expected = sorted(map(tuple, reports.speaker_emotion_means(wh).collect()), key=str)
    # Small tables would be broadcast; switch that off to see the plan of two large fact tables.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = reports.speaker_emotion_means(back)
        assert sorted(map(tuple, df.collect()), key=str) == expected
        plan = df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.sql("DROP DATABASE oratio_bucketed_ns CASCADE")
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning(nrc_encoding" not in plan
    assert "Exchange hashpartitioning(__nrc_id" not in plan and "Exchange hashpartitioning(id" not in plan
