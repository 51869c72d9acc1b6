"""Streaming loads and counts survive a stop and give the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from oratio.operators.classify import accepted_rows, classify_typed, classify_written
from oratio.plans.load import loaded_speeches
from oratio.session import work_dir
from oratio.sources.csv import CSV_OPTIONS
from oratio.sources.warehouse import read_rejects, read_warehouse
from oratio.streaming.counts import publish_speaker_counts, published_counts
from oratio.streaming.ingest import arriving_csv, stream_load_proportional, stream_load_raw
from tests.conftest import normalized


def _drop_csv(df, folder):
    df.repartition(2).write.options(**CSV_OPTIONS).option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false").option("quoteAll", "true").mode("overwrite").csv(folder)


def _halves(df):
    cut = df.agg(F.expr("percentile_disc(0.5) within group (order by row_id)")).first()[0]
    return df.filter(F.col("row_id") <= cut), df.filter(F.col("row_id") > cut)


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_raw_stream_with_restart_equals_batch(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/speeches_csv.parquet")
    base = work_dir(spark, "stream-raw-test")
    for n, part in enumerate(_halves(corpus)):
        _drop_csv(part, f"{base}/in/part-{n}")
        stream_load_raw(spark, f"{base}/in/*", f"{base}/wh", f"{base}/ckpt", files_per_batch=1).awaitTermination()
    streamed = loaded_speeches(read_warehouse(spark, f"{base}/wh"))
    assert _rows(streamed) == _rows(accepted_rows(classify_written(corpus)))
    rejects = read_rejects(spark, f"{base}/wh")
    assert rejects.count() + streamed.count() == corpus.count()


def test_proportional_stream_with_restart_equals_batch(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/speeches_typed.parquet")
    base = work_dir(spark, "stream-prop-test")
    for n, part in enumerate(_halves(corpus)):
        part.repartition(2).write.mode("overwrite").parquet(f"{base}/in/part-{n}")
        stream_load_proportional(spark, f"{base}/in/*", f"{base}/wh", f"{base}/ckpt",
                                 files_per_batch=1).awaitTermination()
    wh = read_warehouse(spark, f"{base}/wh")
    assert _rows(loaded_speeches(wh)) == _rows(accepted_rows(classify_typed(corpus)))
    assert wh["nrc_encoding"].count() == corpus.count()
    assert wh["date_dim"].count() == 9497


def test_running_counts_with_restart_equal_batch_counts(spark, sf001):
    corpus = spark.read.parquet(f"{sf001}/speeches_csv.parquet")
    base = work_dir(spark, "stream-counts-test")
    for n, part in enumerate(_halves(corpus)):
        _drop_csv(part, f"{base}/in/part-{n}")
        publish_speaker_counts(arriving_csv(spark, f"{base}/in/*", 1), f"{base}/out", f"{base}/ckpt").awaitTermination()
    expected = accepted_rows(classify_written(corpus)).groupBy("speaker_name", "party_name").count()
    assert _rows(published_counts(spark, f"{base}/out")) == _rows(expected)


def test_stream_rejects_malformed_lines(spark):
    base = work_dir(spark, "stream-broken-test")
    header = "row_id,Date,Speaker_name,Speaker_party_name,Speaker_role,Sitting,Text,anger,disgust,fear,joy,sadness"
    lines = [header, "1,2020-01-02,Ada,Red,,,one,1,0,0,0,0", "2,2020-01-02,Ada,Red,,,long,1,0,0,0,0,9", "3,2020-01-02,Ada"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{base}/in/part")
    stream_load_raw(spark, f"{base}/in/*", f"{base}/wh", f"{base}/ckpt").awaitTermination()
    assert [r.text for r in read_warehouse(spark, f"{base}/wh")["speech"].collect()] == ["one"]
    assert [r.reject_reason for r in read_rejects(spark, f"{base}/wh").collect()] == ["malformed_line"] * 2
