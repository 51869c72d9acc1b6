"""Stored quantiles against exact ranks, for any split into batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oratio.operators.classify import accepted_rows, classify_written
from oratio.operators.conform import conform_columns
from oratio.plans import quantiles
from oratio.schema import EMOTIONS
from oratio.session import work_dir
from oratio.sources.warehouse import read_table


@pytest.mark.parametrize("batches", [2, 5])
def test_quantiles_are_close_in_rank(spark, sf01, batches):
    clean = classify_written(conform_columns(read_table(spark, sf01, "speeches_csv"))).cache()
    store = work_dir(spark, "sketches")
    for n in [*range(batches), 0]:  # the first batch comes twice
        quantiles.store_score_sketches(clean.where(F.col("row_id") % batches == n), store, str(n))
    scores: dict = {}
    for r in accepted_rows(clean).collect():
        for e in EMOTIONS:
            scores.setdefault((r.speaker_name, r.party_name, e), []).append(r[e])
    found = quantiles.score_quantiles(spark, store).collect()
    assert len(found) == len(scores)
    for r in found:
        own = scores[r.speaker_name, r.party_name, r.emotion]
        assert r.speeches == len(own)
        for q, value in ((0.5, r.median), (0.9, r.p90)):
            assert value in own
            assert sum(s < value for s in own) <= (q + 0.01) * len(own) and sum(s <= value for s in own) >= (q - 0.01) * len(own)
