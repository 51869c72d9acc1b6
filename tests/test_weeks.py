"""Weekly counts from batches in any order, with one repeated as after a stop. Speeches are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from oratio.operators.classify import classify_written
from oratio.schema import EMOTIONS
from oratio.session import work_dir
from oratio.streaming import weeks

COLUMNS = "row_id long, Date string, Speaker_name string, Speaker_party_name string, Text string, " + ", ".join(f"{e} string" for e in EMOTIONS)


def _rows(days):
    return [(i, str(day) if day else "TBD", "Ada", party, "text", *"11111") for i, (day, party) in enumerate(days)]


def test_late_speeches_correct_closed_weeks(spark):
    monday = dt.date(2020, 1, 6)
    folder = work_dir(spark, "weeks")
    batches = [[(monday, "Red"), (monday + dt.timedelta(6), "Red")], [(monday + dt.timedelta(36), "Blue")], [(monday, "Red"), (monday + dt.timedelta(37), "Blue")], [(monday, "Red"), (None, "Red")]]
    published = []
    for n, batch in enumerate(batches):
        for _ in range(2):  # each batch comes twice, as after a stop
            weeks.add_batch(classify_written(spark.createDataFrame(_rows(batch), COLUMNS)), folder, n)
        published.append({tuple(r) for r in spark.read.parquet(f"{folder}/published").collect()})
    assert published == [set(), set(), {("Red", monday, 3, 0)}, {("Red", monday, 4, 1)}]
    assert spark.read.parquet(f"{folder}/late").count() == 1


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_don_t_depend_on_batches(spark, seed):
    draw = random.Random(seed)
    days = [(dt.date(2019, 12, 25) + dt.timedelta(draw.randrange(400)), draw.choice(["Red", "Blue"])) for _ in range(300)]
    folder, rows = work_dir(spark, "weeks"), _rows(days)
    draw.shuffle(rows)
    for n, start in enumerate(range(0, 300, 75)):
        weeks.add_batch(classify_written(spark.createDataFrame(rows[start : start + 75], COLUMNS)), folder, n + n // 2)
    found = weeks.weekly_activity(spark, folder).collect()
    assert {(r.party_name, r.week_start): r.speeches for r in found} == Counter((p, d - dt.timedelta(d.weekday())) for d, p in days)
    assert all(0 <= r.late_speeches <= r.speeches for r in found)
    assert sum(r.late_speeches for r in found) == spark.read.parquet(f"{folder}/late").count()
