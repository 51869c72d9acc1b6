"""Source targets against a plain loop, and documents whose columns are named like the ones that mixing works with."""

from __future__ import annotations

import random

import pytest

from oratio.llm import mixing


def reshared(sizes, weights=(5, 2, 1)):
    """Give out all words by weight; stop targets at three times their source and share out the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and rest * weight[s] / open_weight > 3 * sizes[s] + 1e-9}
        if not over:
            return {s: 3.0 * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        full |= over


def test_targets_match_plain_resharing(spark):
    draw = random.Random(4)
    cases = [{"a": 100, "b": 100, "c": 100, "d": 100}, {"a": 0, "b": 7}, {None: 50, "x": 10}, {"a": 10, "b": 4, "c": 2, "d": 400}]
    cases += [{f"s{i}": draw.choice([1, 5, 10, 20, 500]) for i in range(draw.randrange(1, 9))} for _ in range(12)]
    for sizes in cases:
        found = mixing.source_targets(spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")).collect()
        assert {r.source: r.target for r in found} == pytest.approx(reshared(sizes))
        assert sum(r.target for r in found) == pytest.approx(sum(sizes.values()))


def test_columns_of_any_name_come_back(spark):
    names = ["size", "position", "start", "target", "source_size", "source_no", "low", "high", "blocks", "_row", "_copy", "a.b"]
    rows = [(i, "one two three", f"s{i % 3}", *(f"{n}{i}" for n in names)) for i in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    mixed = mixing.mixed_corpus(docs, block_words=2)
    assert mixed.columns == docs.columns
    found = [tuple(r) for r in mixed.collect()]
    assert found and set(found) <= set(rows) and max(found.count(r) for r in set(found)) <= 3
