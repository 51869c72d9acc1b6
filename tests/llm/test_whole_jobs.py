"""Ready-made jobs over a folder of small tables, against results worked out with plain Python; and all pipeline stages in a row.

All texts are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import random
import re
import zlib

import pytest

import corpus_pipeline
from oratio.llm import exact_dedup, language_id, license_scan, mixing, near_dedup, packing, quality_rules, quality_score, toxicity
from oratio.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed: int, words: int = 90) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["river", "stone", "walks", "under", "a", "green", "hill", "and", "sings"]) + str(draw.randrange(40)) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def rows():
    texts = [_prose(i) + (" ### $$$" * 30 if i % 5 == 0 else "") for i in range(240)]
    texts += [texts[1]] * 3 + [texts[2].replace(texts[2].split()[40], "changed", 1)]
    texts += [None, "", "one two", "Under the MIT License. mit  license, Apache-License!", "the General\nPublic license; general public licence", "you stupid idiot"]
    return [(i, t, "en" if i % 3 else None, ["a", "b", "c", None][i % 4], 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    extra = [(*r, f"size {r[0]}", r[0] * 2) for r in rows]
    spark.createDataFrame(extra, "doc_id long, text string, lang string, source string, n_chars long, size string, target long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 0), int(i % 7 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_copies(spark, folder, rows):
    for r in exact_dedup.newest_copies(spark, folder).collect():
        same = [i for i, t, *_ in rows if (t or "") == (rows[r.doc_id][1] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))


def test_near_copies(spark, folder):
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_classes(spark, folder).collect()}
    assert {i: c for i, c in found.items() if i != c} == {240: 1, 241: 1, 242: 1, 243: 2}


def test_quality_counts(spark, folder, rows):
    for r in quality_rules.quality_verdicts(spark, folder).collect():
        text = rows[r.doc_id][1] or ""
        words = WORD.findall(text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = len({i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (r.base_failed and r.kept)


def test_licence_phrases(spark, folder, rows):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in license_scan.licenses_found(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), rows[r.doc_id][1] or ""))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found})) and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_mix(spark, folder, rows):
    found = mixing.words_taken(spark, folder).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in found} == sizes and all(r.taken <= 3 * r["size"] for r in found)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert abs(sum(r.taken for r in found if r.source == source) - target) <= 3 * mixing.BLOCK_WORDS


def test_scores_leave_out_their_fold(spark, folder, rows):
    for job, folds, fold in ((toxicity.toxicity_scores, 5, 0), (quality_score.quality_scores, 4, 2), (language_id.document_languages, 3, 1)):
        found = job(spark, folder).collect()
        assert len(found) == len(rows) and all(r.held_out == (_fold(r.doc_id, folds) == fold) and 0 <= r.score <= 1 for r in found)
    quality = {r.doc_id: r.predicted for r in quality_score.quality_scores(spark, folder).collect() if r.held_out and r.doc_id < 240}
    assert quality == {i: int(i % 5 != 0) for i in quality}


def test_pipeline_from_start_to_end(spark, folder):
    shared = shared_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{shared}/oratio/*"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert len(set(glob.glob(f"{shared}/oratio/*")) - before) == 1
    held = {p.doc_id for p in pieces}
    assert held <= {i for i in range(240) if i % 5} and len(held) > 100
    sequences: dict[int, int] = {}
    for p in pieces:
        assert p.offset + p.length <= packing.SEQUENCE_TOKENS and len(p.tokens) == 4 * p.length
        sequences[p.sequence_id] = sequences.get(p.sequence_id, 0) + p.length
    assert sum(sequences.values()) == sum(p.length for p in pieces) and os.environ["TOKENIZER_DIR"]


def test_stages_keep_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = {tuple(r) for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "target"] and {tuple(r) for r in docs.collect()} <= known
