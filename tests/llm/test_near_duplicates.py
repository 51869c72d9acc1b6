"""Near duplicates against a comparison of all pairs, in one task and dealt out in small blocks."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from oratio.llm import near_dedup


def _texts():
    """Made-up texts: copies with a few words changed, chains of them, passages that many share, and short ones."""
    draw = random.Random(2)
    base = [[f"w{draw.randrange(2000)}" for _ in range(draw.choice([6, 40, 120]))] for _ in range(40)]
    passage = [f"p{i}" for i in range(30)]
    texts = [b + passage if i % 3 == 0 else b for i, b in enumerate(base)]
    for _ in range(160):
        words = list(draw.choice(texts))
        for _ in range(draw.randrange(3)):
            words[draw.randrange(len(words))] = f"n{draw.randrange(500)}"
        texts.append(words)
    return [" ".join(w) for w in texts] + [None, "", " \n", "one two", "One TWO", "one"]


def _by_pairs(texts, words, similarity):
    sets = [set() for _ in texts]
    for i, text in enumerate(texts):
        own = (text or "").lower().split()
        width = min(words, len(own))
        sets[i] = {tuple(own[k : k + width]) for k in range(len(own) - width + 1)} if own else set()
    lowest = list(range(len(texts)))
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    while any(lowest[a] != lowest[b] for a, b in links):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (len(s), lowest[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("words", "similarity", "block", "frequent"), [(4, 85, 1_000_000, False), (5, 80, 300, False), (4, 85, 300, True)])
def test_classes_match_all_pairs(spark, monkeypatch, words, similarity, block, frequent):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    if frequent:  # as if half of all cells held a very frequent token
        monkeypatch.setattr(near_dedup, "_frequent_cells", lambda docs, words, order: np.arange(near_dedup.CELLS) % 2 == 0)
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, words, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _by_pairs(texts, words, similarity)


def test_large_groups_are_split_by_further_orders(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 300)
    # Made-up texts: thirty unlike ones and a near copy of the first, all taken for one group of two blocks.
    texts = [" ".join(f"w{i}-{k}" for k in range(60)) for i in range(30)]
    texts.append(texts[0] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members = docs.selectExpr("doc_id AS node", "57L AS n_shingles", "0L AS component", "6 AS blocks")
    found = near_dedup._split_large(members, docs, 4, 85).collect()
    assert {(r.node, r.blocks) for r in found} == {(0, 1), (30, 1)} and len({r.component for r in found}) == 1


def test_every_order_puts_another_quarter_first():
    tokens = np.sort(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 400))
    early = []
    for order in range(near_dedup.ORDERS):
        renamed = near_dedup._in_order(tokens, order)
        early += (renamed[renamed < near_dedup.COUNTED_BELOW] ^ np.uint64(order << 62).view(np.int64)).tolist()
    assert sorted(early) == tokens.tolist()


def test_bitmap_drops_no_listed_text(spark, monkeypatch):
    for marks in (near_dedup.MARKS, 2**15):
        monkeypatch.setattr(near_dedup, "MARKS", marks)
        texts = spark.range(20_000).selectExpr("id AS node", "string(id) AS text")
        found = {r.node for r in near_dedup._only_listed(texts, texts.where("node % 7 = 0")).collect()}
        assert {i for i in range(20_000) if i % 7 == 0} <= found and len(found) < (3_000 if marks > 2**20 else 6_000)
        assert near_dedup._only_listed(texts, texts.limit(0)).count() == 0


def test_near_copies_get_few_links(spark, monkeypatch):
    """Near copies share many tokens, but the links to be contracted don't grow with their number."""
    draw, texts = random.Random(4), []
    for _ in range(200):  # made-up near copies: one text with a word changed
        words = [f"w{k}" for k in range(120)]
        words[draw.randrange(120)] = f"n{draw.randrange(500)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kind, contracted = type(docs), []
    plain = kind.mapInArrow

    def counted(df, func, schema, *args, **kwargs):
        if schema == "a long, b long":
            contracted.append(df.count())
        return plain(df, func, schema, *args, **kwargs)

    monkeypatch.setattr(kind, "mapInArrow", counted)
    assert {r.component_id for r in near_dedup.near_duplicates(docs, 5, 80).collect()} == {0}
    assert contracted and max(contracted) < 5 * len(texts)
