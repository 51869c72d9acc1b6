"""Ranking confidence against whole tables drawn anew."""

from __future__ import annotations

import numpy as np
import pytest

from oratio.plans.confidence import ranking_confidence
from oratio.schema import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES


@pytest.fixture(scope="module")
def speeches():
    """Speaker number, or None, and anger of made-up speeches; speaker 0 speaks once."""
    draw = np.random.default_rng(3)
    rows = [(0, 9.0)]
    for speaker in range(1, 16):
        rows += [(speaker, float(s)) for s in draw.poisson(2 + speaker / 4, draw.integers(2, 40))]
    return rows


def test_shares_match_plain_resampling(spark, speeches):
    wh = dict.fromkeys(WAREHOUSE_TABLES)
    rows = {
        "party": [(1, "Red")],
        "politician": [(s, f"S{s:02d}", 1 if s % 2 else None) for s in range(16)],
        "date_dim": [],
        "speech": [(i, s, None, "t", i) for i, (s, _) in enumerate(speeches)] + [(999, 3, None, "t", 999)],
        "nrc_encoding": [(i, a, 0.0, 0.0, 1.0, 0.0) for i, (_, a) in enumerate(speeches)] + [(999, float("nan"), 0.0, 0.0, 0.0, 0.0)],
    }
    wh = {t: spark.createDataFrame(rows[t], WAREHOUSE_SCHEMAS[t]) for t in wh}
    found = ranking_confidence(wh).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, ranking_confidence(wh).collect()))
    assert len(found) == 100

    who, anger = (np.array(c) for c in zip(*speeches, strict=True))
    draw, tops, drawn = np.random.default_rng(4), np.zeros(16), []
    for _ in range(10_000):
        at = draw.integers(0, len(who), len(who))
        n = np.bincount(who[at], minlength=16)
        mean = np.where(n > 0, np.bincount(who[at], anger[at], 16) / np.maximum(n, 1), np.nan)
        drawn.append(mean)
        tops[np.argsort(np.where(np.isnan(mean), np.inf, -mean), kind="stable")[:10]] += 1 / 10_000
    drawn = np.array(drawn)
    highest = sorted((r for r in found if r.report == "highest_anger"), key=lambda r: r["rank"])
    means = {s: anger[who == s].mean() for s in range(16)}
    assert [r.speaker_name for r in highest] == [f"S{s:02d}" for s in sorted(means, key=lambda s: (-means[s], s))[:10]]
    for r in highest:
        s = int(r.speaker_name[1:])
        own = drawn[:, s][~np.isnan(drawn[:, s])]
        assert r.value == pytest.approx(means[s]) and r.speeches == (who == s).sum() and abs(r.top_ten_share - tops[s]) < 0.05
        if r.speeches == 1:
            assert r.low is r.high is None
        else:
            assert (own < r.low).mean() <= 0.04 and (own <= r.low).mean() >= 0.01 and (own < r.high).mean() <= 0.99 and (own <= r.high).mean() >= 0.96
    ties = sorted((r for r in found if r.report == "lowest_fear"), key=lambda r: r["rank"])
    assert [r.speaker_name for r in ties] == [f"S{s:02d}" for s in range(10)]
