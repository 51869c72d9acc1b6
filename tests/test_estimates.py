"""Estimated scores on speeches held out, and without anything to learn from."""

from __future__ import annotations

import math
from statistics import mean, median

from pyspark.sql import functions as F

from oratio.plans.estimates import estimate_scores
from oratio.schema import EMOTIONS
from oratio.sources.warehouse import read_table


def test_estimates_beat_the_median(spark, data_root):
    corpus = read_table(spark, f"{data_root}/sf0.1", "speeches_typed")
    found = {r.row_id: r for r in estimate_scores(corpus, F.col("row_id") % 10 != 0).collect()}
    rows = corpus.select("row_id", F.col("Text").isNotNull().alias("text"), *EMOTIONS).collect()
    lacks_all = {r.row_id for r in rows if all(r[e] is None or math.isnan(r[e]) for e in EMOTIONS)}
    assert set(found) == {r.row_id for r in rows if r.row_id % 10 == 0} | lacks_all
    assert {i for i, r in found.items() if r.unscored} == lacks_all
    assert all(0 <= r[f"estimated_{e}"] < math.inf for r in found.values() for e in EMOTIONS)
    judged = [r for r in rows if r.row_id % 10 == 0 and r.text and all(r[e] is not None and r[e] >= 0 for e in EMOTIONS)]
    assert len(judged) > 500
    for e in EMOTIONS:
        middle = median(r[e] for r in rows if r.row_id % 10 and r[e] is not None and not math.isnan(r[e]))
        assert mean(abs(r[e] - found[r.row_id][f"estimated_{e}"]) for r in judged) <= 0.7 * mean(abs(r[e] - middle) for r in judged)


def test_nothing_to_learn_from(spark, sf001):
    corpus = read_table(spark, sf001, "speeches_typed")
    assert {r.estimated_joy for r in estimate_scores(corpus, F.lit(None).cast("boolean")).collect()} == {0.0}
    assert estimate_scores(corpus.limit(0), F.lit(True)).count() == 0
