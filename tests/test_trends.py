"""Trends, comparisons and merged speakers on small tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from oratio.operators.classify import classify_typed, classify_written
from oratio.plans import export, incremental, merge_speakers, trends
from oratio.schema import EMOTIONS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from oratio.session import work_dir
from oratio.sources.csv import malformed_csv_lines, read_csv_corpus
from oratio.sources.warehouse import read_rejects, read_warehouse, write_table

NAMES = "row_id long, Speaker_name string, Speaker_party_name string"


def written(spark, rows):
    """Written speeches from (day, speaker, party, anger); the other scores are 1."""
    full = [(i, who, party, day, "text", anger, "1", "1", "1", "1") for i, (day, who, party, anger) in enumerate(rows)]
    return classify_written(spark.createDataFrame(full, f"{NAMES}, Date string, Text string, " + ", ".join(f"{e} string" for e in EMOTIONS)))


def typed_table(spark, rows):
    """Typed speeches from (day, speaker, party, text, anger, joy); the other scores are 0."""
    full = [(i, who, party, day and dt.datetime.fromisoformat(day), text, anger, 0.0, 0.0, joy, 0.0) for i, (day, who, party, text, anger, joy) in enumerate(rows)]
    return spark.createDataFrame(full, f"{NAMES}, Date timestamp_ntz, Text string, " + ", ".join(f"{e} double" for e in EMOTIONS))


def test_trend_averages_the_last_days_up_to_the_end_of_the_calendar(spark):
    rows = [("2020-01-01", "Ada", "Red", "4"), ("2020-01-02", "Bo", "Red", "1"), ("2020-01-02", "Bo", "Red", "1"), ("2020-01-06", None, "Blue", "9")]
    found = trends.party_emotion_trend(written(spark, rows), days=3).orderBy("date").collect()
    assert [(r["party_name"], r["date"].day, r["speeches"], r["average_anger"]) for r in found] == [
        ("Red", 1, 1, 4.0), ("Red", 2, 3, 2.0), ("Red", 3, 3, 2.0), ("Red", 4, 2, 1.0), ("Red", 5, 0, None), ("Red", 6, 0, None)
    ]
    assert trends.party_emotion_trend(written(spark, [(None, None, None, "1")])).count() == 0


def test_switch_compares_a_party_with_the_one_before(spark):
    rows = [("2020-01-01", "Ada", "Red", "", 1.0, 1.0), ("2021-01-01", "Ada", "Blue", "", 0.0, 2.0), ("2022-01-01", "Ada", "Red", "", 1.0, 0.0), ("2020-01-01", "Bo", "Red", "", 1.0, 1.0)]
    (row,) = trends.party_switch_tone(classify_typed(typed_table(spark, rows))).collect()
    assert (row["party_name"], row["previous_party_name"], row["first_day"]) == ("Blue", "Red", dt.date(2021, 1, 1))
    assert (row["speeches_before"], row["speeches_after"], row["before_anger"], row["after_joy"]) == (2, 1, 0.75, 1.0)


def test_profiles_share_ranks_of_tied_speakers(spark):
    days = [("2020-01-01", who, "Red") for who in ("Ada", "Bo", "Cy")]
    raw = written(spark, [(*d, anger) for d, anger in zip(days, "122", strict=True)])
    shares = classify_typed(typed_table(spark, [(*d, "", anger, 4.0 - anger) for d, anger in zip(days, (1.0, 2.0, 3.0), strict=True)]))
    found = {r["emotion"]: r for r in trends.compare_profiles(raw, shares, k=1).collect()}
    # Ranks 1, 2.5, 2.5 against 1, 2, 3; Bo leads the first by name and Cy the second.
    assert found["anger"]["rank_correlation"] == pytest.approx(math.sqrt(3) / 2)
    assert (found["anger"]["speakers"], found["anger"]["shared_top_ten"]) == (3, 0)
    assert (found["fear"]["rank_correlation"], found["fear"]["shared_top_ten"]) == (None, 1)
    assert trends.compare_profiles(raw.limit(0), shares).where("speakers = 0 AND rank_correlation IS NULL").count() == 5


def test_words_count_once_per_speech(spark):
    rows = [(None, None, None, "Été, été! l'an", 3.0, 1.0), (None, None, None, "an2an", 0.0, 2.0), (None, None, None, "an", 0.0, 0.0), (None, None, None, "an", math.nan, 1.0), (None, None, None, None, 1.0, 1.0)]
    found = {r["word"]: (r["speeches"], r["mean_anger"], r["mean_joy"]) for r in trends.word_emotions(typed_table(spark, rows)).collect()}
    assert found == {"été": (1, 0.75, 0.25), "l": (1, 0.75, 0.25), "an": (2, 0.375, 0.625)}


def tables(spark, **rows):
    return {t: spark.createDataFrame(rows.get(t, []), WAREHOUSE_SCHEMAS[t]) for t in WAREHOUSE_TABLES}


def test_speaker_variants_merge_and_speeches_follow(spark):
    wh = tables(
        spark,
        party=[(1, "Red"), (2, "RED ")],
        politician=[(7, "Zoé ", 2), (3, "zoé", 1), (4, "Zoe", 1), (5, "Zoé", None), (6, "ZOÉ", 99)],
        speech=[(1, 7, None, "a", None), (2, 3, None, "b", None), (3, None, None, "c", None), (4, 50, None, "d", None)],
    )
    target = work_dir(spark, "merged")
    found = {r["speaker_id"]: (r["speaker_name"], r["party_name"], r["merged_ids"], r["speech_count"]) for r in merge_speakers.merge_speaker_variants(wh, target).collect()}
    assert found == {3: ("zoé", "Red", [3, 7], 2), 4: ("Zoe", "Red", [4], 0), 5: ("Zoé", None, [5, 6], 0)}
    assert {(r["id"], r["speaker"]) for r in spark.read.parquet(f"{target}/speech").collect()} == {(1, 3), (2, 3), (3, None), (4, 50)}


def test_appending_known_speakers_only(spark):
    target = work_dir(spark, "known")
    wh = tables(spark, party=[(1, "Red"), (2, "Red")], politician=[(5, "Ada", 1), (6, "Bo", 2)], date_dim=[(9, dt.date(2020, 1, 1), 1, 1, 2020)], nrc_encoding=[(40, *[0.0] * 5)])
    for name in WAREHOUSE_TABLES:
        write_table(wh[name], target, name)
    rows = [("2020-01-01", "Ada", "Red"), ("2020-01-01", "Bo", "Red"), ("2020-01-02", "Ada", "Red"), ("2020-01-01", "Ada", "Blue"), (None, "Ada", "Red")]
    corpus = typed_table(spark, [(*r, "said", 1.0, 1.0) for r in rows])
    for _ in range(2):
        found = incremental.append_known(spark, corpus, target, "b").orderBy("row_id").collect()
        assert [tuple(r)[1:] for r in found] == [(5, 9, None), (None, 9, "unknown_speaker"), (5, None, "unknown_date"), (None, 9, "unknown_party"), (5, None, "missing_field")]
        now = read_warehouse(spark, target)
        assert (now["speech"].count(), now["nrc_encoding"].select("id").distinct().count(), read_rejects(spark, target).count()) == (1, 6, 4)


def test_export_accounts_for_every_record(spark, tmp_path):
    header = "Date,Sitting,Speaker_name,Speaker_party_name,Speaker_role,Text,anger,disgust,fear,joy,sadness"
    good, short = '2020-01-01,1,"Doe, Ada",Red,Regular,"one\n""two"", three",1,0,0,0,', '2020-01-01,"a, ""b""\nc"'
    records = [good, good, short, good + ",", header, good.replace("Red", "NA")]
    (tmp_path / "in.csv").write_text("\n".join([header, *records]) + "\n")
    for _ in range(2):
        found = export.load_csv_export(spark, str(tmp_path / "in.csv"), "export_test", str(tmp_path / "tables")).collect()
        loaded = [r for r in found if r["reject_reason"] is None]
        assert [(r["speaker_name"], r["text"]) for r in loaded] == [("Doe, Ada", 'one\n"two", three')] * 2
        assert len({r["speech_id"] for r in loaded}) == 2
        assert sorted(r["reject_reason"] for r in found if r["reject_reason"]) == ["bad_date", "malformed_line", "malformed_line", "missing_field"]
        counts = spark.table("export_test.load_counts").first()
        assert (counts["input_rows"], counts["inserted"], counts["skipped"]) == (6, 2, 4)
    lines = malformed_csv_lines(read_csv_corpus(spark, str(tmp_path / "in.csv"))).collect()
    assert sorted(map(tuple, lines)) == sorted([(short, 2), (good + ",", 12)])
    spark.sql("DROP DATABASE export_test CASCADE")
