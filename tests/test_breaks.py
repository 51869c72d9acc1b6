"""Stretches of equal tone against an exhaustive search through all cuts."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from oratio.operators.classify import classify_typed
from oratio.plans.breaks import cut_days, tone_breaks
from oratio.schema import EMOTIONS


def by_search(days):
    """The best cuts of ``days``, each a list of score vectors."""

    def cost(stretch):
        rows = np.concatenate(stretch)
        return ((rows - rows.mean(axis=0)) ** 2).sum()

    n, whole = sum(map(len, days)), cost(days)
    found = []
    for k in range(len(days)):
        for cuts in itertools.combinations(range(1, len(days)), k):
            bounds = [0, *cuts, len(days)]
            found.append((sum(cost(days[a:b]) for a, b in itertools.pairwise(bounds)) + k * whole / n * math.log(n), k, bounds))
    least = min(found)[0]
    return min((k, bounds) for value, k, bounds in found if value <= least + 1e-9 * whole)[1]


@pytest.mark.parametrize("seed", range(40))
def test_cuts_match_a_search(seed):
    draw = np.random.default_rng(seed)
    level = np.repeat(draw.random((4, 5)), draw.integers(1, 4, 4), axis=0)
    days = [row + draw.choice([0, 0.05, 0.4]) * draw.random((draw.integers(1, 5), 5)) for row in level]
    if seed % 5 == 0:
        days = [np.ones((2, 5)) * (i % 2 if seed % 2 else 0.5) for i in range(6)]
    counts = np.array([len(d) for d in days], float)
    found = cut_days(counts, np.array([d.sum(axis=0) for d in days]), np.array([(d**2).sum() for d in days]))
    assert found == by_search(days)


def test_stretches_of_parties(spark):
    def row(i, party, day, anger):
        return (i, party and "Ada", party, dt.datetime(2020, 1, 1) + dt.timedelta(days=day), "text", anger, 0.0, 0.0, 1.0 if math.isnan(anger) else 1.0 - anger, 0.0)

    rows = [row(i, "Red", i // 3, 0.9 if i < 60 else 0.1) for i in range(120)] + [row(200, "Blue", 3, 0.5), row(201, None, 3, 0.5), row(202, "Blue", 4, math.nan)]
    corpus = spark.createDataFrame(rows, "row_id long, Speaker_name string, Speaker_party_name string, Date timestamp_ntz, Text string, " + ", ".join(f"{e} double" for e in EMOTIONS))
    found = sorted((r.party_name, r.first_day.isoformat(), r.last_day.isoformat(), r.speeches, round(r.average_anger, 6)) for r in tone_breaks(classify_typed(corpus)).collect())
    assert found == [("Blue", "2020-01-04", "2020-01-04", 1, 0.5), ("Red", "2020-01-01", "2020-01-20", 60, 0.9), ("Red", "2020-01-21", "2020-02-09", 60, 0.1)]
