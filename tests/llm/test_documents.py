"""Training-data jobs on small tables with odd rows, against results worked out another way."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from datetime import datetime

import numpy as np
import pytest

import corpus_pipeline
from oratio.llm import exact_dedup, language_id, license_scan, mixing, near_dedup, packing, pseudonyms, quality_rules, quality_score, toxicity
from oratio.llm.text_stats import RATIOS, add_text_stats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["river", "stone", "walks", "under", "a", "green", "hill", "and", "sings"]) + str(draw.randrange(30)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: null, empty, blank, short, repeated, alike and one long; ``words`` clashes with names inside the jobs."""
    base = _prose(1, 200)
    near = base.replace(base.split()[100], "changed", 1)
    texts = [None, "", " \n\t", "one two", "ONE two", "one two", base, base, near, _prose(2, 150), _prose(3, 20_000), "a b c a b c a b c", "x\nx\n\nx"]
    rows = [(i, t, None, ["s1", "s2", None][i % 3], 0, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, texts, empty):
    found = exact_dedup.exact_duplicates(docs, keep="largest").collect()
    assert len(found) == len(texts)
    for r in found:
        text = dict(texts)[r.doc_id] or ""
        same = [i for i, t in texts if (t or "") == text]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({min(i for i, u in texts if (u or "") == (t or "")) for _, t in texts})
    assert exact_dedup.exact_duplicates(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    sets = {i: set(near_dedup.shingles(t).tolist()) for i, t in texts}
    lowest = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), lowest[i]) for i, s in sets.items()}
    assert lowest[8] == 6 and near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_of_the_pipeline(spark):
    words = [f"w{i}" for i in range(500)]
    changed = [*words[:200], *(f"new{i}" for i in range(50)), *words[250:]]
    pair = spark.createDataFrame([(i, " ".join(w), None, None, 0, "") for i, w in enumerate([words, changed])], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, pair, "").collect()] == [0]
    assert near_dedup.drop_near_duplicates(pair, shingle_words=4, similarity=85).count() == 2


def test_packing_is_gapless(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack_documents(docs, VOCABULARY, length=64).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(held)))
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    for doc_id, text in {r.doc_id: r.text for r in docs.collect() if r.doc_id != 9}.items():
        own = b"".join(p.tokens for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start))
        ids = [int.from_bytes(own[i : i + 4], "little") for i in range(0, len(own), 4)]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    assert packing.pack_documents(empty, VOCABULARY).count() == 0


def test_mixing_meets_targets(spark, docs, empty):
    rows = [(i, "w " * (20 + i % 50), None, f"s{min(i % 9, 3)}", 0, "") for i in range(1200)]
    placed, mix = mixing.mix_documents(spark.createDataFrame(rows, SCHEMA), block_words=16)
    size = {(r.source_no, r.position): r for r in placed.collect()}
    taken: dict[int, int] = {}
    by_doc: dict[tuple, int] = {}
    for r in mix.collect():
        taken[r.source_no] = taken.get(r.source_no, 0) + r.words
        by_doc[r.source_no, r.position] = by_doc.get((r.source_no, r.position), 0) + r.words
    assert all(n <= mixing.MAX_EPOCHS * size[k]["size"] for k, n in by_doc.items())
    targets = {r.source_no: r.target for r in size.values()}
    assert abs(sum(targets.values()) - sum(r["size"] for r in size.values())) < 1
    assert all(abs(taken[s] - t) <= 64 for s, t in targets.items())
    assert mixing.mixed_corpus(docs).columns == docs.columns
    assert mixing.mixed_corpus(empty).count() == 0


def test_text_statistics(docs, texts):
    found = {r.doc_id: r._stats for r in add_text_stats(docs).collect()}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = {r: 0 for r in runs}
        for r in runs:
            counts[r] += 1
        covered = {i + k for i, r in enumerate(runs) if counts[r] > 1 for k in range(3)}
        assert (found[doc_id].n_words, found[doc_id].n_repeat_words) == (len(words), len(covered))
    assert found[12].n_dup_lines == 2


def test_quality_is_learned(spark, docs, empty):
    rows = [(i, _prose(i, 80) + (" ### $$$" * 20 if i % 4 == 0 else ""), None, None, 0, "") for i in range(400)]
    corpus = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(300, None)], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(corpus, labels)
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4} and kept.columns == corpus.columns
    scored = quality_score.score_quality(corpus, quality_score.learn_quality(corpus, labels)).collect()
    assert all((r._score >= quality_score.GOOD) == bool(r.doc_id % 4) for r in scored)
    assert quality_rules.learn_rules(corpus, labels.limit(0)) == []
    assert quality_rules.keep_good_documents(empty, labels).count() == 0


def test_quality_weighs_all_pairs(spark):
    """At the learned weights the loss over every pair of a good and a bad document has no slope left."""
    # Made-up labels that the texts explain only in part.
    rows = [(i, _prose(i, 60) + " ### $$$" * (i % 7) + " A. B!" * (i % 5)) for i in range(300)]
    good = {i: int(i % 7 + i % 3 < 5) for i, _ in rows}
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality_score.learn_quality(corpus, spark.createDataFrame(list(good.items()), "doc_id long, quality int"))
    stats = {r.doc_id: [r._stats[k] for k in RATIOS] for r in add_text_stats(corpus).collect()}
    x = np.minimum(np.sqrt([stats[i] for i in good]), model.caps)
    scale = x.std(axis=0) + 1e-9
    is_good = np.array(list(good.values())) == 1
    pairs = ((x[is_good][:, None] - x[~is_good][None]) / scale).reshape(-1, len(RATIOS))
    weights = np.array(model.weights) * scale
    slope = quality_score.PENALTY * weights - (pairs / (1 + np.exp(pairs @ weights))[:, None]).mean(axis=0)
    assert np.abs(weights).max() > 0.5 and np.abs(slope).max() < 1e-4
    assert (x @ model.weights < model.cut).sum() == (~is_good).sum()


def test_toxicity_is_learned(spark, docs):
    rows = [(i, _prose(i, 60) + (" you idiot" if i % 4 == 0 else ""), None, None, 0, "") for i in range(300)]
    corpus = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in toxicity.score_toxicity(corpus, labels).collect())
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_disguised_insults(spark):
    # Made-up chat lines.
    texts = {"you $tupid": 1, "@sshole": 1, "1diot!!": 1, "b1tch, id1ot": 2, "1mbeci1e": 1, "!b1tch": 1, "!idiot": 0, "the 1st of 5 pigs, $5m": 0}
    found = toxicity.add_toxicity_features(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: r._hidden_insults for r in found} == texts


def test_languages(spark, docs, empty):
    samples = {"en": "the house stands where the river bends and the wind blows", "de": "das haus steht wo der fluss sich biegt und der wind weht"}
    corpus = spark.createDataFrame([(i, samples[lang], lang, None, 0, "") for i, lang in enumerate(["en", "de"] * 10)], SCHEMA)
    model = language_id.learn_languages(corpus)
    new = spark.createDataFrame([(1, "the wind and the river"), (2, "der wind und der fluss"), (3, "12 ..."), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify_languages(new, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert language_id.learn_languages(empty) == {}
    assert {r.lang_pred for r in language_id.identify_languages(docs, {}).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [(i, "the wind and the river", f"rare{i}" if i < 8 else "en") for i in range(1000)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_training=50)
    assert set(model) == {"en", *(f"rare{i}" for i in range(8))}
    assert 20 * 22 < model["en"][1].sum() < 100 * 22


def test_licenses(spark, docs):
    texts = [
        "Under the GNU Lesser General Public License, version 3.",
        "Released under the MIT license. See the Apache-License!",
        "licensed under CC BY-NC 4.0",
        "a licence to sing",
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = [({p.label for p in r._phrases}, {d.label for d in r._detections}) for r in sorted(found, key=lambda r: r.doc_id)]
    assert labels == [({"gpl"}, {"lgpl"}), ({"mit", "apache"}, {"mit", "apache"}), (set(), {"cc-by-nc"}), (set(), set())]
    assert license_scan.scan_licenses(docs).where("size(_detections) > 0").count() == 0


def test_license_versions_and_line_breaks(spark):
    texts = {
        "Licensed under GPLv3.": "gpl",
        "License: LGPLv2.1+": "lgpl",
        "an AGPLv3 licensed tool": "agpl",
        "the GPL2 license": "gpl",
        "Released\nunder the GPL, version 2": "gpl",
        "distributed -- under Apache2": "apache",
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.text: [d.label for d in r._detections] for r in found} == {t: [label] for t, label in texts.items()}


def test_ordinary_words_beside_license(spark):
    # Made-up sentences; the first four speak of no software licence.
    texts = {
        "My python license plate": [], "the elastic license office": [], "a driver license php developer": [], "an artistic licence": [],
        "licensed under the Python license": ["python"], "Elastic License 2.0": ["elastic"], "License: PHP 3.01": ["php"], "SPDX-License-Identifier: Ruby": ["ruby"],
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.text: [d.label for d in r._detections] for r in found} == texts


def test_wordings_begin_with_plain_words():
    for _, wording in license_scan.WORDINGS:
        assert re.fullmatch(r"[a-z0-9]+( [a-z0-9]+){3}", " ".join(wording.split()[:license_scan.KEY_WORDS])), wording
        re.compile(wording)


def test_notices_that_stand_alone(spark):
    texts = {
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
        "This program is free software; you can redistribute it and/or\n# modify it under the same terms as Perl itself.": "perl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "The contents of this file are subject to the Sun Public License Version 1.0": "spl",
        "The contents of this file are subject to the terms of the Common Development and Distribution License": "cddl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Distribution License v. 1.0": "edl",
        "This Open Software License (the \"License\") applies to any original work of authorship": "osl",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": "bsd",
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose with or without fee is hereby granted": "ntp",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.": "zlib",
        "This software is based in part on the work of the Independent JPEG Group.": "ijg",
        "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.": "cc0",
        "The author disclaims copyright to this source code. In place of a legal notice, here is a blessing": "blessing",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This file has been put into the public domain.": "public-domain",
        "You may not move, change, disable, or circumvent the license key functionality in the software": "elastic",
        "To the extent possible, the file was placed in a folder by people who use the software.": None,
        "You are free to copy the recipe, and you must give any other guests a plate.": None,
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {list(texts)[r.doc_id]: {d.label for d in r._detections} for r in found} == {t: {label} - {None} for t, label in texts.items()}


def test_license_texts_need_no_name(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce it in the documentation and/or other materials provided with the distribution.
 """
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal {} the Software without restriction, including the rights to use and copy it, and to
permit persons to whom the Software is furnished to do so"""
    isc = "Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee is hereby granted"
    texts = {
        bsd + "* THIS SOFTWARE IS PROVIDED BY THE AUTHOR": "bsd-2-clause",
        bsd + "* 3. The name of the author may not be used to endorse or promote products derived from this software.": "bsd-3-clause",
        mit.format("in") + ", subject to the following conditions:": "mit",
        mit.format("with") + ", subject to the following conditions:": "ncsa",
        mit.format("in") + '. THE SOFTWARE IS PROVIDED "AS IS"': "mit-0",
        isc + ", provided that the above copyright notice appears": "isc",
        isc + '. THE SOFTWARE IS PROVIDED "AS IS"': "0bsd",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Permission to use the river is hereby granted": None,
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.text: [d.label for d in r._detections] for r in found} == {t: [label] if label else [] for t, label in texts.items()}


def test_pseudonyms_keep_formats(spark, docs):
    # The personal data is made up for this test.
    text = "+1 (017) 555-7713, a.b-c9@mail1.example.com, 1980-02-29, 4111 1111 1111 1111, 10.2.3.255; not 4111111111111112"
    rows = spark.createDataFrame([(1, text), (2, f"again {text}")], "doc_id long, text string")
    one, two = (r.text for r in pseudonyms.pseudonymize(rows, "key").orderBy("doc_id").collect())
    assert two == f"again {one}" and one.endswith("; not 4111111111111112")
    shape = r"\+\d \(\d{3}\) \d{3}-\d{4}, \w\.\w-\w\w@mail1\.example\.com, \d{4}-\d\d-\d\d, \d{4} \d{4} \d{4} \d{4}, [\d.]+; .*"
    assert re.fullmatch(shape, one) and not any(part in one for part in text.split("; ")[0].split(", "))
    assert one != pseudonyms.pseudonymize(rows, "other").first().text
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymize(docs, "key").collect()} == {r.doc_id: r.text for r in docs.collect()}


def test_cards_beside_other_numbers(spark):
    # The card numbers are made up for this test.
    texts = [
        "4111 1111 1111 1111 12/25",
        "4111111111111111 123",
        "paid 12 4111111111111111",
        "12 345 67 4111 1111 1111 1111 9",
        "4111-1111-1111-1111 5500 0000 0000 0004",
        "4111111111111111 2001-02-03 4111111111111111",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in pseudonyms.pseudonymize(rows, "key").collect()}
    card = re.compile(r"4111([ -]?)1111\1?1111\1?1111|5500 0000 0000 0004")
    for i, text in enumerate(texts):
        assert not card.search(new[i])
        kept = "".join(r"\d" if c == "#" else re.escape(c) for c in card.sub(lambda m: re.sub(r"\d", "#", m[0]), text).replace("2001-02-03", "####-##-##"))
        assert re.fullmatch(kept, new[i])
    assert "2001-02-03" not in new[5]


def test_dates_keep_their_format(spark):
    # The dates are made up for this test.
    formats = {
        "1985-03-12": "%Y-%m-%d", "1985/03/12": "%Y/%m/%d", "12.03.1985": "%d.%m.%Y", "12/03/1985": "%d/%m/%Y",
        "03/25/1985": "%m/%d/%Y", "3/25/1985": "%m/%d/%Y", "5.3.1985": "%d.%m.%Y", "31/02/1985": None, "1985/13/13": None, "1.2.3.1985": None,
    }
    rows = spark.createDataFrame([(i, f"born {d}.") for i, d in enumerate(formats)], "doc_id long, text string")
    new = {r.doc_id: r.text[5:-1] for r in pseudonyms.pseudonymize(rows, "key").collect()}
    for i, (date, form) in enumerate(formats.items()):
        assert (new[i] == date) == (form is None)
        assert form is None or datetime.strptime(new[i], form)
    days = {datetime.strptime(new[i], form) for i, form in enumerate(formats.values()) if form and i < 4}
    assert len(days) == 1 and int(new[4].split("/")[1]) > 12
