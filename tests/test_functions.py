"""Reading written dates and scores, and the typed score arithmetic."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from oratio.functions import (
    is_missing,
    missing_score_count,
    parse_written_date,
    parse_written_score,
    score_shares,
    score_total,
    written_date_status,
    written_score_is_bad,
)
from oratio.schema import MISSING_TOKENS

DATES = [
    ("2020-01-02", dt.date(2020, 1, 2), "ok"),
    ("2020-01-02 00:00:00", dt.date(2020, 1, 2), "ok"),
    ("2020-01-02T23:30:00-05:00", dt.date(2020, 1, 2), "ok"),
    ("2020-01-02T23:30:00Z", dt.date(2020, 1, 2), "ok"),
    ("14.03.2019", dt.date(2019, 3, 14), "ok"),
    ("03/14/2019", dt.date(2019, 3, 14), "ok"),
    ("2020-02-29", dt.date(2020, 2, 29), "ok"),
    ("2019-02-30", None, "malformed"),
    ("2019-13-05", None, "malformed"),
    ("31.02.2019", None, "malformed"),
    ("TBD", None, "malformed"),
    ("unknown", None, "malformed"),
    (" 2020-01-02", None, "malformed"),
    ("2020-1-2", None, "malformed"),
    ("20200102", None, "malformed"),
    (None, None, "missing"),
    ("", None, "missing"),
    ("NA", None, "missing"),
    ("#N/A", None, "missing"),
    ("NaN", None, "missing"),
]


def test_written_dates(spark):
    df = spark.createDataFrame([(d,) for d, _, _ in DATES], "d string")
    rows = df.select(parse_written_date("d").alias("day"), written_date_status("d").alias("status")).collect()
    assert [(r.day, r.status) for r in rows] == [(day, status) for _, day, status in DATES]


SCORES = [
    ("3", 3.0, False),
    ("3.0", 3.0, False),
    (" 4 ", 4.0, False),
    ("2.0e0", 2.0, False),
    ("-1", -1.0, False),
    (".5", 0.5, False),
    ("abc", None, True),
    ("1e300", None, True),
    ("3,5", None, True),
    ("Infinity", None, True),
    (None, 0.0, False),
    ("", 0.0, False),
    ("NA", 0.0, False),
    ("None", 0.0, False),
    (" NA", None, True),
]


def test_written_scores(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in SCORES], "s string")
    rows = df.select(parse_written_score("s").alias("v"), written_score_is_bad("s").alias("bad")).collect()
    assert [(r.v, r.bad) for r in rows] == [(v, bad) for _, v, bad in SCORES]


def test_every_missing_token_is_missing_and_only_exact_tokens(spark):
    values = list(MISSING_TOKENS) + ["na", " NA", "NA ", "none", "value"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    flags = [r[0] for r in df.select(is_missing("v")).collect()]
    assert flags == [True] * len(MISSING_TOKENS) + [False] * 5


def test_totals_and_shares(spark):
    nan = float("nan")
    rows = [
        (1, 1.0, 1.0, 2.0, 0.0, 0.0),  # ordinary
        (2, None, 1.0, 1.0, 0.0, 2.0),  # one missing
        (3, nan, None, None, None, None),  # none present
        (4, 1.0, -1.0, 0.0, 0.0, 0.0),  # scores cancel
        (5, 0.0, 0.0, 0.0, 0.0, 0.0),  # zero vector
    ]
    df = spark.createDataFrame(rows, "id int, anger double, disgust double, fear double, joy double, sadness double")
    out = df.withColumn("total", score_total()).withColumn("missing", missing_score_count())
    out = out.withColumns({f"s_{k}": v for k, v in score_shares(F.col("total")).items()}).orderBy("id").collect()
    assert [r.total for r in out] == [4.0, 4.0, 0.0, 0.0, 0.0]
    assert [r.missing for r in out] == [0, 1, 5, 0, 0]
    assert [r.s_anger for r in out][:1] == [0.25]
    assert math.isnan(out[1].s_anger) and out[1].s_sadness == 0.5
    for r in out[2:]:
        assert (r.s_anger, r.s_disgust, r.s_fear, r.s_joy, r.s_sadness) == (0.0,) * 5


@pytest.mark.parametrize("value", ["3.4028235e38", "3.5e38"])
def test_single_precision_bound(spark, value):
    df = spark.createDataFrame([(value,)], "s string")
    bad = df.select(written_score_is_bad("s")).first()[0]
    assert bad is (value == "3.5e38")
