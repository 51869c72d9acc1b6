"""Document search against a plain score of every document for every item."""

from __future__ import annotations

import math
import random
import re

import pytest

from oratio.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def by_score(docs, items, top=10):
    """``item_id, rank, doc_id, score``, straight from the definition of the score."""
    held = [(i, words(t)) for i, t in docs]
    n = sum(1 for _, w in held if w)
    length = sum(len(w) for _, w in held)
    found = []
    for item_id in {i for i, _ in items}:
        scores = [0] * len(held)
        for term in {w for i, t in items if i == item_id for w in words(t)}:
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in w for _, w in held) + 1)))
            for k, (_, w) in enumerate(held):
                if tf := w.count(term):
                    m = 100 - 90 + 90 * len(w) * n // length
                    scores[k] += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, held[k][0]) for k, s in enumerate(scores) if s)[:top]
        found += [(item_id, rank + 1, doc_id, -s) for rank, (s, doc_id) in enumerate(best)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, so that scores tie and paths are shared."""
    draw = random.Random(5)
    many = [" ".join(f"w{int(draw.expovariate(0.1))}" for _ in range(draw.randrange(1, 40))) for _ in range(700)]
    return [*many, *many[:30], None, "", " ,;\n", "É é W1 w1 x", "w2 " * 5000, "W3-w4_w5"]


@pytest.fixture(scope="module")
def items(texts):
    return [(1, texts[3]), (2, texts[700]), (3, None), (4, "nowhere to be found"), (5, "É w3 w3 W4!"), (5, "w5"), (6, "w2"), (7, texts[9] + " " + texts[10])]


@pytest.mark.parametrize("pass_chars", [4_000_000, 100])
def test_ranks_match_plain_scores(spark, texts, items, monkeypatch, pass_chars):
    monkeypatch.setattr(lexical_search, "PASS_CHARS", pass_chars)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, words string")
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    found = lexical_search.search_documents(docs, asked).collect()
    assert sorted(map(tuple, found)) == by_score(list(enumerate(texts)), items)


def test_small_trees_and_leaves_give_the_same(texts, monkeypatch):
    import numpy as np

    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 2)
    draw = np.random.default_rng(1)
    sizes = draw.integers(0, 12, 500)
    own = [np.sort(draw.choice(30, s, replace=False)) for s in sizes]
    held, times, lengths = np.concatenate(own), draw.integers(1, 4, sizes.sum()), draw.integers(10, 40, 500)
    tree = lexical_search.build_tree(np.arange(500), lengths, sizes, held, times)
    assert tree.children
    for _ in range(50):
        asked = np.sort(draw.choice(30, 5, replace=False))
        weights = draw.integers(0, 9, 5)
        ranks = lexical_search.Ranks(10)
        lexical_search.search_tree(tree, asked, weights, ranks)
        by_word = dict(zip(asked.tolist(), weights.tolist(), strict=True))
        starts = np.concatenate(([0], np.cumsum(sizes)))
        plain = [sum(by_word.get(w, 0) * (10**9 * t // (1000 * t + 8 * int(lengths[d]))) for w, t in zip(held[a:b].tolist(), times[a:b].tolist(), strict=True)) for d, (a, b) in enumerate(zip(starts, starts[1:]))]
        assert list(zip((-ranks.scores).tolist(), ranks.doc_ids.tolist())) == sorted((-s, d) for d, s in enumerate(plain) if s)[:10]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    some = [(1, "one two")]
    assert lexical_search.search_documents(docs, spark.createDataFrame(some, "item_id long, text string")).count() == 0
    assert lexical_search.search_documents(spark.createDataFrame(some, "doc_id long, text string"), items).count() == 0
