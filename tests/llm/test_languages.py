"""Code lengths against plain prediction by partial matching, and languages in several scripts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from oratio.llm import language_id as li


def bits_by_definition(training: list[str], text: str) -> float:
    """Blend the counts of each context, from the longest down, symbol by symbol."""

    def symbols(t: str) -> tuple[int, ...]:
        return (0,) * li.ORDER + tuple(li._SYMBOL[np.frombuffer(t.lower().encode(), np.uint8)].tolist())

    followed: dict[tuple, Counter] = {}
    for t in training:
        s = symbols(t)
        for i in range(li.ORDER, len(s)):
            for order in range(li.ORDER + 1):
                followed.setdefault(s[i - order : i], Counter())[s[i]] += 1

    def chance(context: tuple[int, ...], symbol: int) -> float:
        def shorter(x: int) -> float:
            return chance(context[1:], x) if context else 1 / li.SYMBOLS

        if not (seen := followed.get(context)):
            return shorter(symbol)
        escape = len(seen) if len(seen) < li.SYMBOLS else 0
        if symbol in seen:
            return seen[symbol] / (seen.total() + escape)
        return escape / (seen.total() + escape) * shorter(symbol) / sum(shorter(x) for x in range(li.SYMBOLS) if x not in seen)

    s = symbols(text)
    return -sum(math.log2(chance(s[i - li.ORDER : i], s[i])) for i in range(li.ORDER, len(s)))


def test_code_lengths_match_the_definition():
    training = {"a": ["banana bandana", "an éclair"], "b": ["xyz xyz"]}
    models = [li.code_lengths(*np.unique(np.concatenate([li._contexts(t) for t in texts]), return_counts=True)) for texts in training.values()]
    tables = li.Tables(models)
    for text in ("banana", "xyzzy é", "q", "a bandit"):
        assert tables.bits(li._contexts(text)) == pytest.approx([bits_by_definition(t, text) for t in training.values()], rel=1e-5)


def test_scripts(spark):
    samples = {
        "ru": ("река течёт под зелёным холмом и ветер поёт", "ветер поёт под холмом"),
        "bg": ("реката тече под зеления хълм и вятърът пее", "вятърът пее под хълма"),
        "el": ("το ποτάμι κυλά κάτω από τον πράσινο λόφο", "ο λόφος και το ποτάμι"),
        "zh": ("河水在绿色的山下流过风在歌唱", "风在山下歌唱"),
        "ja": ("川は緑の丘の下を流れ、風が歌う", "風が丘の下で歌う"),
    }
    docs = spark.createDataFrame([(i, samples[lang][0], lang) for i, lang in enumerate([*samples] * 5)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(i, s[1]) for i, s in enumerate(samples.values())], "doc_id long, text string")
    found = li.identify_languages(asked, li.learn_languages(docs)).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)] == list(samples)
