"""Packing against plain first-fit and the tokenizer's own ids."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from oratio.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)


def test_tree_places_as_plain_first_fit():
    draw = random.Random(6)
    for _ in range(200):
        sizes = [draw.randrange(1, 21) for _ in range(draw.randrange(40))]
        bins, expected = [], {}
        for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            place = next((k for k, used in enumerate(bins) if used + sizes[item] <= 20), len(bins))
            bins += [0] * (place == len(bins))
            expected[item] = (place, bins[place])
            bins[place] += sizes[item]
        found = packing.first_fit_decreasing(sizes, 20)
        assert dict(enumerate(zip(*found, strict=True))) == expected


def test_ids_are_the_tokenizers_own():
    # Made-up texts, some with the vocabulary's own marks.
    texts = ["a <|endoftext|> b", "x<|startoftext|>", "<|endoftext", "Ünder_the  HILL's\n\ttop!? 12,5", "", "<|endoftext|>"]
    tokenizer, words = Tokenizer.from_file(VOCABULARY), packing.WordIds(VOCABULARY)
    for text in texts:
        ids = words.ids(text)
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == tokenizer.encode(text, add_special_tokens=False).ids
