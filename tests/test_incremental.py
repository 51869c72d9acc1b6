"""Appending to an existing warehouse and the stored per-batch counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from oratio.operators.dimensions import date_dim_fixed
from oratio.plans import incremental, reports
from oratio.schema import EMOTIONS, PROPORTIONAL, WAREHOUSE_TABLES
from oratio.session import work_dir
from oratio.sources.warehouse import read_exported_warehouse, read_rejects, read_warehouse, write_table
from tests.conftest import normalized


def _copy_warehouse(spark, tables_dir):
    target = work_dir(spark, "wh-copy")
    wh = read_exported_warehouse(spark, tables_dir)
    for name in WAREHOUSE_TABLES:
        write_table(wh[name], target, name)
    return target, wh


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_append_keeps_existing_rows_and_runs_once(spark, odd_dir):
    target, before = _copy_warehouse(spark, odd_dir)
    corpus = spark.read.parquet(f"{odd_dir}/speeches_csv.parquet")
    before_rows = {t: _rows(before[t]) for t in WAREHOUSE_TABLES}
    first = _rows(incremental.append_corpus(spark, corpus, target, batch="b1"))
    after_once = {t: read_warehouse(spark, target)[t].count() for t in WAREHOUSE_TABLES}
    second = _rows(incremental.append_corpus(spark, corpus, target, batch="b1"))
    after_twice = {t: read_warehouse(spark, target)[t].count() for t in WAREHOUSE_TABLES}
    assert first == second
    assert after_once == after_twice
    now = read_warehouse(spark, target)
    for t in WAREHOUSE_TABLES:
        assert set(before_rows[t]) <= set(_rows(now[t])), t
    for t in ("party", "politician", "date_dim"):
        old_max = before[t].agg(F.max("id")).first()[0]
        new_ids = now[t].join(before[t].select("id"), "id", "left_anti")
        assert new_ids.filter(F.col("id") <= old_max).count() == 0
    assert after_once["speech"] - before["speech"].count() == len(first)


def test_recording_a_batch_twice_counts_it_once(spark, odd_dir):
    store = work_dir(spark, "counts")
    wh = read_exported_warehouse(spark, odd_dir)
    counts = reports.speech_counts_by_speaker(wh)
    incremental.record_batch_counts(counts, store, "warehouse")
    incremental.record_batch_counts(counts, store, "batch-1")
    incremental.record_batch_counts(counts, store, "batch-1")
    stored = {(r.speaker_name, r.party_name): r.speech_count for r in incremental.stored_counts(spark, store).collect()}
    single = {(r.speaker_name, r.party_name): r.speech_count for r in counts.collect()}
    assert stored == {k: 2 * v for k, v in single.items()}


def _written(spark, rows):
    """A small corpus of made-up speeches: (row_id, date, name, anger)."""
    values = [(i, d, n, "Red", f"text {i} {n}", a, "0", "0", "0", "0") for i, d, n, a in rows]
    return spark.createDataFrame(values, "row_id long, Date string, Speaker_name string, Speaker_party_name string, Text string, "
                                 "anger string, disgust string, fear string, joy string, sadness string")


def test_batches_with_equal_row_ids_stay_apart(spark):
    target = work_dir(spark, "two-batches")
    first = _written(spark, [(0, "2020-01-01", "Ada", "1"), (1, "TBD", "Ada", "1"), (2, "2020-01-02", "Bo", "2")])
    second = _written(spark, [(0, "2020-01-02", "Bo", "3"), (1, None, "Cy", "4")])
    incremental.append_corpus(spark, first, target, batch="a")
    for _ in range(2):
        found = incremental.append_corpus(spark, second, target, batch="b").collect()
        assert [(r.row_id, r.speaker_name, r.text, r.anger, r.is_new_speaker) for r in found] == [(0, "Bo", "text 0 Bo", 3.0, False)]
        wh = read_warehouse(spark, target)
        assert sorted(r.text for r in wh["speech"].collect()) == ["text 0 Ada", "text 0 Bo", "text 2 Bo"]
        assert wh["speech"].select("id").distinct().count() == wh["nrc_encoding"].count() == 3
        assert sorted(tuple(r) for r in read_rejects(spark, target).collect()) == [(1, "bad_date"), (1, "missing_field")]


def test_speeches_of_unknown_days_are_rejected(spark):
    target = work_dir(spark, "missing-day")
    days = date_dim_fixed(spark).filter("date != '2020-01-02'")
    write_table(days, target, "date_dim")
    rows = _written(spark, [(0, "2020-01-01", "Ada", "1"), (1, "2020-01-02", "Ada", "1")])
    typed = rows.withColumns({"Date": F.col("Date").cast("timestamp_ntz"), **{e: F.col(e).cast("double") for e in EMOTIONS}})
    assert [r.row_id for r in incremental.append_corpus(spark, typed, target, batch="a", profile=PROPORTIONAL).collect()] == [0]
    assert [tuple(r) for r in read_rejects(spark, target).collect()] == [(1, "unknown_date")]
    assert read_warehouse(spark, target)["nrc_encoding"].count() == 2
