"""The warehouse reports on a small warehouse whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from oratio.plans import jobs, reports, statement_sql
from oratio.schema import EMOTIONS
from tests.conftest import duckdb_rows, spark_rows

ADA, BO, CY = ("Ada", "Red"), ("Bo", "Blue"), ("Cy", None)
# Mean anger, disgust, fear, joy and sadness of each speaker; Ada's are those of two speeches.
MEANS = {ADA: (2.0, 1.0, 2.0, 2.0, 2.0), BO: (5.0, 0.0, 1.0, 3.0, 0.0), CY: (1.0, 4.0, 3.0, 0.5, 6.0)}
HIGHEST = {
    "anger": [BO, ADA, CY],
    "disgust": [CY, ADA, BO],
    "fear": [CY, ADA, BO],
    "joy": [BO, ADA, CY],
    "sadness": [CY, ADA, BO],
}


@pytest.fixture(scope="module")
def small(spark):
    january, february = dt.date(2020, 1, 5), dt.date(2020, 2, 5)
    return {
        "party": spark.createDataFrame([(1, "Red"), (2, "Blue")], "id long, name string"),
        "politician": spark.createDataFrame([(1, "Ada", 1), (2, "Bo", 2), (3, "Cy", None)], "id long, name string, party long"),
        "date_dim": spark.createDataFrame(
            [(1, january, 5, 1, 2020), (2, february, 5, 2, 2020)], "id long, date date, day int, month int, year int"
        ),
        "nrc_encoding": spark.createDataFrame(
            [(1, 1.0, 0.0, 4.0, 2.0, 3.0), (2, 3.0, 2.0, 0.0, 2.0, 1.0), (3, *MEANS[BO]), (4, *MEANS[CY])],
            "id long, " + ", ".join(f"{e} float" for e in EMOTIONS),
        ),
        "speech": spark.createDataFrame(
            [(1, 1, 1, "a", 1), (2, 1, 1, "b", 2), (3, 2, 2, "c", 3), (4, 3, 2, None, 4), (5, None, 2, "no speaker", None)],
            "id long, speaker long, speech_date long, text string, nrc_encoding long",
        ),
    }


@pytest.mark.parametrize("emotion", EMOTIONS)
def test_rankings_in_order(small, emotion):
    place = list(EMOTIONS).index(emotion)
    expected = [(*who, MEANS[who][place]) for who in HIGHEST[emotion]]
    assert [tuple(r) for r in reports.rank_speakers(small, emotion, highest=True).collect()] == expected
    assert [tuple(r) for r in reports.rank_speakers(small, emotion, highest=False).collect()] == expected[::-1]


def test_counts(small):
    assert reports.total_speeches(small).first()[0] == 5
    assert tuple(reports.top_speakers_by_count(small).first()) == (*ADA, 2)


def test_means_by_party_and_month(small):
    party = {r[0]: tuple(r)[1:] for r in reports.party_emotion_means(small).collect()}
    assert party == {"Red": (2, *MEANS[ADA]), "Blue": (1, *MEANS[BO]), None: (1, *MEANS[CY])}
    month = {(r["year"], r["month"]): tuple(r)[2:] for r in reports.monthly_emotion_means(small).collect()}
    assert month == {(2020, 1): (2, *MEANS[ADA]), (2020, 2): (2, 3.0, 2.0, 2.0, 1.75, 3.0)}


@pytest.mark.parametrize("name", ["total_speeches", "monthly_emotion_means"])
def test_report_matches_sql(spark, sf01, name):
    assert spark_rows(getattr(jobs, name)(spark, sf01)) == duckdb_rows(statement_sql(name), sf01)
