"""Party periods and recovered parties against plain loops, and a small case worked out by hand. Names are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import groupby

from oratio.operators.classify import accepted_rows, classify_written
from oratio.operators.conform import conform_columns
from oratio.plans import membership
from oratio.plans.load import clean_corpus
from oratio.schema import EMOTIONS, RAW
from oratio.session import work_dir
from oratio.sources.warehouse import read_rejects, read_table, read_warehouse


def periods_by_loop(rows):
    """``(speaker, party, first day, last day, speeches)`` from ``(speaker, party, day)``."""
    found = []
    days: dict = {}
    for speaker, party, day in rows:
        days.setdefault(speaker.strip(" "), {}).setdefault(day, Counter())[party.strip(" ")] += 1
    for speaker, own in days.items():
        chosen = [(day, min(own[day], key=lambda p: (-own[day][p], p)), own[day].total()) for day in sorted(own)]
        for party, run in groupby(chosen, key=lambda d: d[1]):
            run = list(run)
            found.append((speaker, party, run[0][0], run[-1][0], sum(d[2] for d in run)))
    return sorted(found)


def test_periods_match_a_loop(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        clean = classify_written(conform_columns(read_table(spark, folder, "speeches_csv")))
        mapping = work_dir(spark, "mapping")
        found = membership.trace_membership(clean, mapping)
        speeches = accepted_rows(clean).select("row_id", "speaker_name", "party_name", "speech_date").collect()
        expected = periods_by_loop([tuple(r)[1:] for r in speeches])
        assert sorted((r.speaker_name, r.party_name, r.first_day, r.last_day, r.speeches) for r in found.collect()) == expected
        own = {r.row_id: r.first_day for r in spark.read.parquet(mapping).collect()}
        begins = {(p[0], p[2]): p for p in expected}
        assert len(own) == len(speeches)
        assert all(begins[r.speaker_name.strip(" "), own[r.row_id]][3] >= r.speech_date >= own[r.row_id] for r in speeches)


def test_partyless_speeches_are_loaded(spark):
    day = "2020-01-{:02d}".format
    rows = [
        ("Ada", "Red", day(5), "1"), ("Ada", "Red", day(5), "1"), ("Ada", "Blue", day(5), "1"), ("Ada", "Blue ", day(9), "1"),
        ("Ada ", None, day(4), "1"), ("Ada", "NA", day(5), "1"), ("Ada", None, day(7), "1"), ("Ada", "", day(20), "1"),
        ("Bo", None, day(5), "1"), ("Ada", None, "TBD", "1"), ("Ada", None, day(5), "x"), (None, None, day(5), "1"),
    ]
    full = [(i, *r[:3], "said", r[3], "1", "1", "1", "1") for i, r in enumerate(rows)]
    corpus = spark.createDataFrame(full, "row_id long, Speaker_name string, Speaker_party_name string, Date string, Text string, " + ", ".join(f"{e} string" for e in EMOTIONS))
    target = work_dir(spark, "partyless")
    found = {r.row_id: (r.speaker_name, r.party_name, r.speech_date.day, r.inside_period) for r in membership.load_with_found_parties(spark, corpus, target).collect()}
    assert found == {4: ("Ada ", "Red", 4, False), 5: ("Ada", "Red", 5, True), 6: ("Ada", "Red", 7, False), 7: ("Ada", "Blue", 20, False), 8: ("Bo", None, 5, None)}
    wh = read_warehouse(spark, target)
    assert {r.id for r in wh["speech"].collect()} == {r.id for r in wh["nrc_encoding"].collect()} == set(range(8))
    assert {(r.row_id, r.reject_reason) for r in read_rejects(spark, target).collect()} == {(8, "missing_field"), (9, "missing_field"), (10, "missing_field"), (11, "missing_field")}
    assert {r.row_id for r in spark.read.parquet(f"{target}/recovered").collect()} == {4, 5, 6, 7}
    assert clean_corpus(corpus, RAW).where(membership.only_party_missing(clean_corpus(corpus, RAW))).count() == 5
    assert dt.date(2020, 1, 5) in {r.first_day for r in membership.party_periods(clean_corpus(corpus, RAW)).collect()}
