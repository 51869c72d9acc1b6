"""Connected components against a search that visits one node after the other."""

from __future__ import annotations

import random

import pytest

from oratio.llm import components


def searched(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_nodes = [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in found:
                found[node] = start
                open_nodes += near[node]
    return found


@pytest.mark.parametrize("per_task", [500_000, 40])
def test_components_match_a_search(spark, monkeypatch, per_task):
    """With few edges per task the stars of different tasks overlap, as those of a large graph do."""
    monkeypatch.setattr(components, "EDGES_PER_TASK", per_task)
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1100)]
    edges = [(draw.randrange(200), draw.randrange(200)) for _ in range(110)] + chain + [(5000, 5000), (7, -3), (7, -3)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    assert dict(map(tuple, found)) == searched(edges) and len(found) == len(searched(edges))


def test_no_edges_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
