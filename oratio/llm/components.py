"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oratio.llm.common import staged

#: Edges that a task contracts together, in memory; a larger graph takes more tasks.
EDGES_PER_TASK = 500_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the edges between ``a`` and ``b``, and the smallest node that each is connected with."""
    nodes, codes = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = codes[: len(a)], codes[len(a) :]
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(root, np.maximum(root[left], root[right]), np.minimum(root[left], root[right]))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges by stars that connect the same nodes, up to ``EDGES_PER_TASK`` edges and a batch at a time."""

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(held)
        nodes, low = smallest_reachable(edges["a"].to_numpy(), edges["b"].to_numpy())
        leaf = nodes != low
        return pa.record_batch([pa.array(nodes[leaf]), pa.array(low[leaf])], ["a", "b"])

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= EDGES_PER_TASK:
            yield stars(held)
            held, rows = [], 0
    if held:
        yield stars(held)


def contracted_in_place(edges: DataFrame) -> DataFrame:
    """Fewer edges that connect the same nodes, without a shuffle; nodes with nothing but self-loops go."""
    return edges.select("a", "b").mapInArrow(_contract, "a long, b long")


def _contracted(edges: DataFrame, tasks: int) -> DataFrame:
    """``edges`` contracted where they lie, then dealt out and contracted once more."""
    return staged(contracted_in_place(contracted_in_place(edges).repartition(tasks)), "stars")


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs under one other at most, and none under a node that hangs itself."""
    ends = links.selectExpr("inline(array(struct(a AS node, 1 AS hangs), struct(b AS node, 0 AS hangs)))")
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("above"), F.count(F.lit(1)).alias("ends"))
    return nodes.where("above > 1 OR above = 1 AND ends > 1").isEmpty()


def _neighbours_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours, all or only the smaller ones, under the smallest of them or the node itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    hung = both.join(smallest, "a")
    if larger_only:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return hung.select("b", "low").union(hung.select("a", "low")).toDF("a", "b").where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its smallest node.

    Tasks first contract the edges they hold into stars. While stars of different tasks overlap, two
    steps that keep the graph connected flatten them: larger neighbours move under a node's smallest
    neighbour, then smaller ones do. Self-loops name nodes without neighbours. An empty table gives no rows.
    """
    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    tasks = edges.count() // EDGES_PER_TASK + 1
    links = _contracted(edges, tasks)
    while not _are_stars(links):
        links = _contracted(_neighbours_to_smallest(_neighbours_to_smallest(links, True), False), tasks)
    return nodes.join(links, F.col("node") == F.col("a"), "left").select("node", F.coalesce("b", "node").alias("component"))
