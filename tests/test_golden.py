"""Twelve hand-made speeches loaded under both profiles, with results worked out by hand.

Names, parties and texts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from oratio.plans import load, reports
from oratio.schema import PROPORTIONAL, RAW
from oratio.session import work_dir

# row_id, date, speaker, party, text, anger, disgust, fear, joy, sadness
GOLDEN = [
    (1, "2020-02-27", "Ada", "Red", "t1", 2, 1, 1, 0, 0),  # ordinary
    (2, "2020-03-01", "Ada", "Red", "t2", 0, 0, 0, 0, 0),  # zero total
    (3, "2020-03-01", "Ada", "Blue", "t3", 1, 0, 0, 3, 0),  # party switch
    (4, "2020-02-28", "Bo", "Blue", "t4", None, 1, 1, 0, 2),  # one score missing
    (5, "2020-02-28", "Bo", "Blue", "t5", 4, 0, 0, 0, 4),  # ordinary
    (6, "2020-02-28", "Cy", "Red", None, None, None, None, None, None),  # no scores, no text
    (7, "2020-02-28", "Di", None, "t7", 1, 1, 1, 1, 0),  # no party
    (8, "2020-02-28", None, "Green", "t8", 1, 0, 0, 0, 0),  # no speaker
    (9, "1999-12-31", "Ed", "Red", "t9", 8, 0, 0, 0, 0),  # before the fixed calendar
    (10, None, "Flo", "Red", "t10", 0, 0, 1, 0, 0),  # no date
    (11, "2020-02-27", "Ada", "Red", "t1", 2, 1, 1, 0, 0),  # copy of row 1
    (12, "2020-03-01", "Cy", "Red", "t12", 1, -1, 0, 0, 0),  # scores cancel
]
EMO = "anger double, disgust double, fear double, joy double, sadness double"


def _written(spark):
    rows = [(r[0], r[1], r[2], r[3], "Regular", "S1", r[4], *[None if v is None else str(v) for v in r[5:]])
            for r in GOLDEN]
    schema = ("row_id long, Date string, Speaker_name string, Speaker_party_name string, Speaker_role string, "
              "Sitting string, Text string, anger string, disgust string, fear string, joy string, sadness string")
    return spark.createDataFrame(rows, schema)


def _typed(spark):
    rows = [(r[0], None if r[1] is None else dt.datetime.fromisoformat(r[1]), r[2], r[3], "Regular", r[4],
             *[None if v is None else float(v) for v in r[5:]]) for r in GOLDEN]
    schema = ("row_id long, Date timestamp_ntz, Speaker_name string, Speaker_party_name string, "
              f"Speaker_role string, Text string, {EMO}")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def raw_load(spark):
    target = work_dir(spark, "golden-raw")
    result = load.load_corpus(spark, _written(spark), target, RAW)
    return result, result.tables(spark)


@pytest.fixture(scope="module")
def proportional_load(spark):
    target = work_dir(spark, "golden-proportional")
    result = load.load_corpus(spark, _typed(spark), target, PROPORTIONAL, stage=False)
    return result, result.tables(spark)


def _counts(tables):
    return {name: df.count() for name, df in tables.items()}


def test_raw_tables(raw_load):
    result, tables = raw_load
    assert _counts(tables) == {"party": 3, "politician": 6, "date_dim": 7367, "nrc_encoding": 9, "speech": 9}
    assert sorted(r.row_id for r in result.rejects.collect()) == [7, 8, 10]
    summary = result.summary.first().asDict()
    assert summary == {"input_rows": 12, "parties": 3, "dates": 7367, "politicians": 6, "inserted": 9, "skipped": 3}


def test_proportional_tables(proportional_load):
    result, tables = proportional_load
    assert _counts(tables) == {"party": 3, "politician": 6, "date_dim": 9497, "nrc_encoding": 12, "speech": 8}
    assert sorted(r.row_id for r in result.rejects.collect()) == [7, 8, 9, 10]
    summary = result.summary.first().asDict()
    assert summary["zero_total_rows"] == 3 and summary["inserted"] == 8 and summary["score_rows"] == 12


def _pairs(df, measure):
    return [(r.speaker_name, r.party_name, r[measure]) for r in df.collect()]


def test_raw_reports(raw_load):
    _, wh = raw_load
    assert reports.total_speeches(wh).first()[0] == 9
    assert _pairs(reports.top_speakers_by_count(wh), "speech_count") == [
        ("Ada", "Red", 3), ("Bo", "Blue", 2), ("Cy", "Red", 2), ("Ada", "Blue", 1), ("Ed", "Red", 1)]
    got = _pairs(reports.rank_speakers(wh, "anger", highest=True), "average_anger")
    expected = [("Ed", "Red", 8.0), ("Bo", "Blue", 2.0), ("Ada", "Red", 4 / 3), ("Ada", "Blue", 1.0), ("Cy", "Red", 0.5)]
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in expected]
    assert all(math.isclose(x, y) for (_, _, x), (_, _, y) in zip(got, expected))
    low = _pairs(reports.rank_speakers(wh, "anger", highest=False), "average_anger")
    assert [(a, b) for a, b, _ in low] == [(a, b) for a, b, _ in reversed(expected)]


def test_proportional_reports(proportional_load):
    _, wh = proportional_load
    assert reports.total_speeches(wh).first()[0] == 8
    high = _pairs(reports.rank_speakers(wh, "anger", highest=True), "average_anger")
    assert [(a, b) for a, b, _ in high] == [("Bo", "Blue"), ("Ada", "Red"), ("Ada", "Blue"), ("Cy", "Red")]
    assert math.isnan(high[0][2])
    assert [round(v, 6) for _, _, v in high[1:]] == [0.333333, 0.25, 0.0]
    low = _pairs(reports.rank_speakers(wh, "anger", highest=False), "average_anger")
    assert [(a, b) for a, b, _ in low] == [("Cy", "Red"), ("Ada", "Blue"), ("Ada", "Red"), ("Bo", "Blue")]


def test_suites_agree_with_single_reports(raw_load):
    _, wh = raw_load
    suite = reports.warehouse_report_suite(wh)
    top = suite.filter(F.col("report") == "highest_anger").orderBy("rank").collect()
    assert [(r.speaker_name, r.party_name) for r in top] == [
        (r.speaker_name, r.party_name) for r in reports.rank_speakers(wh, "anger", True).collect()]
    assert suite.filter(F.col("report") == "total_speeches").first().value == 9.0


def test_corpus_suite_equals_load_then_report(spark, raw_load):
    _, wh = raw_load
    from oratio.operators.classify import classify_written

    direct = reports.corpus_report_suite(classify_written(_written(spark)))

    def rows(df):
        return sorted((r.report, r.rank, r.speaker_name, r.party_name, round(r.value, 6)) for r in df.collect())

    assert rows(direct) == rows(reports.warehouse_report_suite(wh))


def test_rerun_gives_same_tables(spark, raw_load):
    _, first = raw_load
    target = work_dir(spark, "golden-raw-again")
    again = load.load_corpus(spark, _written(spark), target, RAW).tables(spark)
    for name in first:
        assert sorted(map(tuple, first[name].collect()), key=str) == sorted(map(tuple, again[name].collect()), key=str)


def test_every_input_row_is_accounted_for(raw_load, proportional_load):
    for result, tables in (raw_load, proportional_load):
        assert tables["speech"].count() + result.rejects.count() == len(GOLDEN)


def test_empty_corpus_reports_a_zero_total(spark):
    from oratio.operators.classify import classify_written

    empty = _written(spark).limit(0)
    rows = reports.corpus_report_suite(classify_written(empty)).collect()
    assert [(r.report, r.rank, r.value) for r in rows] == [("total_speeches", 1, 0.0)]


def test_verified_load_publishes_nothing_when_a_check_fails(spark):
    import os

    # Made-up rows: row 13 repeats row_id 1, so two speeches would share an id.
    broken = _written(spark).unionByName(_written(spark).filter(F.col("row_id") == 1))
    target = work_dir(spark, "golden-broken")
    with pytest.raises(load.IntegrityError) as err:
        load.load_corpus(spark, broken, target, RAW, verify=True)
    assert "speech" in str(err.value)
    local = target[len("file:"):] if target.startswith("file:") else target
    assert not os.path.exists(local)


def test_verified_load_publishes_clean_tables(spark):
    target = work_dir(spark, "golden-verified")
    result = load.load_corpus(spark, _written(spark), target, RAW, verify=True)
    assert all(r.passed for r in result.integrity.collect())
    assert result.tables(spark)["speech"].count() == 9
