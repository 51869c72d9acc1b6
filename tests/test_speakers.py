"""Similar and misspelt speakers against comparisons of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from oratio.operators.classify import classify_typed
from oratio.operators.conform import conform_columns
from oratio.plans import speakers
from oratio.schema import EMOTIONS
from oratio.sources.warehouse import read_table


def neighbours(tones, k=5):
    found = set()
    for own, tone in tones.items():
        others = sorted((round(math.dist(tone, t), 9), *who) for who, t in tones.items() if who != own)[:k]
        found |= {(*own, rank + 1, name, party) for rank, (_, name, party) in enumerate(others)}
    return found


def test_neighbours_of_the_corpus(spark, sf001):
    clean = classify_typed(conform_columns(read_table(spark, sf001, "speeches_typed")))
    tones = {(r.speaker_name, r.party_name): tuple(r)[2:] for r in speakers.speaker_tones(clean).collect()}
    found = speakers.similar_speakers(clean).collect()
    expected = neighbours(tones)
    assert len(found) == len(expected)
    # Rounding may fall either way at the last decimal, which a mean's order of summation decides.
    assert len({tuple(r)[:5] for r in found} & expected) >= 0.999 * len(expected)
    assert all(r.distance == pytest.approx(math.dist(tones[r[0], r[1]], tones[r[3], r[4]]), abs=2e-9) for r in found)


@pytest.mark.parametrize("many", [0, 1, 4, 300])
def test_neighbours_with_equal_and_distant_tones(spark, many):
    draw = random.Random(many)
    rows = []
    for i in range(many):
        scores = [1.0, 0.0, 0.0, 0.0, 0.0] if i % 3 == 0 else [draw.choice([0.0, 1.0, 2.0, 30.0]) for _ in EMOTIONS]
        rows.append((i, f"S{i % 150}", f"P{i // 150}", dt.datetime(2020, 1, 1), "text", *scores))
    if many:
        rows[0] = (*rows[0][:5], 1000.0, 0.0, 0.0, -999.0, 0.0)  # far from all others
    clean = classify_typed(spark.createDataFrame(rows, "row_id long, Speaker_name string, Speaker_party_name string, Date timestamp_ntz, Text string, " + ", ".join(f"{e} double" for e in EMOTIONS)))
    tones = {(r.speaker_name, r.party_name): tuple(r)[2:] for r in speakers.speaker_tones(clean).collect()}
    assert {tuple(r)[:5] for r in speakers.similar_speakers(clean).collect()} == neighbours(tones)


def test_neighbours_across_regions(spark, tmp_path, monkeypatch):
    """No task holds more than a region, however many speakers lie close together, and neighbours are found across regions."""
    monkeypatch.setattr(speakers, "REGION_TONES", 20)
    monkeypatch.setattr(speakers, "DISTANCES", 50)
    draw = random.Random(5)
    rows = [(f"S{i}", f"P{i % 3}", *[round(draw.gauss(0.2, 0.01 if i % 9 else 0.2), 2 if i % 2 else 6) for _ in EMOTIONS]) for i in range(400)]
    points = spark.createDataFrame(rows, "speaker_name string, party_name string, " + ", ".join(f"{e} double" for e in EMOTIONS))
    assert max(r["count"] for r in speakers._in_regions(points, f"{tmp_path}/regions").groupBy("region").count().collect()) <= 20
    monkeypatch.setattr(speakers, "speaker_tones", lambda clean: clean)
    assert {tuple(r)[:5] for r in speakers.similar_speakers(points).collect()} == neighbours({r[:2]: r[2:] for r in rows})


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_misspelt_names_match_all_pairs(spark, odd_dir):
    # Names made up for the test.
    names = ["Ann", "Anna", "Ana", "An", "A", "B", "anna", "Anna ", "Nana", "Änna", "Anna\U0001f600", "Anna\U0001f601", "NA", None, "", "Bob", "Bbo"]
    rows = [(n,) for i, n in enumerate(names) for _ in range(1 + i % 3)]
    for corpus in (spark.createDataFrame(rows, "Speaker_name string"), read_table(spark, odd_dir, "speeches_csv")):
        counts = {r.n: r.c for r in corpus.groupBy("Speaker_name").count().toDF("n", "c").collect()}
        kept = [n for n in counts if n and n not in ("NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan")]
        expected = set()
        for i, a in enumerate(kept):
            for b in kept[:i]:
                if abs(len(a) - len(b)) < 2 and one_apart(a, b):
                    rare, common = sorted((a, b), key=lambda n: (counts[n], [-ord(c) for c in n] + [1]))
                    expected.add((rare, counts[rare], common, counts[common]))
        found = speakers.misspelt_speakers(corpus).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
