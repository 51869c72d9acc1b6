"""Tell a text's language by how few bits each language's model needs to write it.

Prediction by partial matching: a model predicts the next byte from the bytes
before it. It looks up the longest context it knows; the counts of what followed
there give a probability, and the share kept for bytes never seen there passes to
the next shorter context. Counts are frozen after training, so a text's exact code
length is a sum over its bytes of numbers that can be worked out beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.llm.common import ranges, read_table

#: Bytes of context at most.
ORDER = 3
#: Letters a-z have a symbol each, all other ASCII shares one, and bytes beyond it fold into the rest.
SYMBOLS = 48
#: Documents to learn each language from, about; all if it has no more.
MAX_TRAINING = 6_000
#: Bytes of a text that are coded at once.
CHUNK = 1 << 20
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

_SYMBOL = np.array([b - 96 if 97 <= b <= 122 else 0 if b < 128 else 27 + b % 21 for b in range(256)], np.int64)


def _contexts(text: str) -> np.ndarray:
    """For every byte the number of the run of ``ORDER + 1`` symbols that ends with it; the text starts after blanks."""
    symbols = _SYMBOL[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    padded = np.concatenate((np.zeros(ORDER, np.int64), symbols))
    code = np.zeros(len(symbols), np.int64)
    for k in range(ORDER + 1):
        code = code * SYMBOLS + padded[k : k + len(symbols)]
    return code


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
            found.setdefault(lang, []).append(_contexts(text.as_py()).astype(np.int32))
        for lang, runs in found.items():
            seen, n = np.unique(np.concatenate(runs), return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(n, pa.int64())], ["lang", "run", "n"])


def learn_languages(docs: DataFrame, max_training: int = MAX_TRAINING) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per language the runs of symbols in its documents (``text, lang``) and how often each occurs.

    Of each language about ``max_training`` documents with a text are read, chosen by a hash of their
    ``doc_id``, or all if it has no more, so that rare languages are learned beside common ones.
    The number of different runs is bounded, so the model's size doesn't depend on the corpus.
    """
    given = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = given.groupBy("lang").agg(F.count(F.lit(1)).alias("_given"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) / 2**31 * F.col("_given")
    texts = given.join(F.broadcast(sizes), "lang").where(place < max_training).select("text", "lang")
    runs = texts.mapInArrow(_count_runs, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    found = runs.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("run", "n"))).alias("runs")).collect()
    return {r["lang"]: (np.array([x["run"] for x in r["runs"]], np.int64), np.array([x["n"] for x in r["runs"]], np.int64)) for r in sorted(found)}


def _shared_out(counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each context's row of counts: every symbol's chance, and what an unseen one's chance in the shorter context is multiplied by."""
    total, different = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    unseen = np.where(counts > 0, 0, shorter)
    left = unseen.sum(1, keepdims=True)
    # Where every symbol was seen nothing is left to share, and the counts alone decide.
    escape = np.where(left > 0, different, 0)
    known = np.maximum(total + escape, 1)
    passed_on = np.where(total > 0, escape / (known * np.maximum(left, 1e-300)), 1.0)
    return counts / known + unseen * passed_on, passed_on


@dataclass
class CodeLengths:
    """A language's bits for the last symbol of a run: those of the shorter run and its context, unless the whole run was seen.

    In a context seen ``t`` times with ``d`` different symbols, a symbol seen ``c`` times gets ``c / (t + d)``.
    The others share ``d / (t + d)`` in proportion to what the next shorter context gives them.
    Only runs that were seen take up memory at full length.
    """

    shorter: np.ndarray
    context: np.ndarray
    seen: np.ndarray
    saved: np.ndarray


def code_lengths(runs: np.ndarray, n: np.ndarray) -> CodeLengths:
    chance = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order in range(ORDER):
        counts = np.bincount(runs % SYMBOLS ** (order + 1), n, SYMBOLS ** (order + 1)).reshape(-1, SYMBOLS)
        chance, _ = _shared_out(counts, np.tile(chance, (len(counts) // len(chance), 1)))
    shorter = -np.log2(chance).astype(np.float32).ravel()
    context = np.zeros(SYMBOLS**ORDER, np.float32)
    held, row = np.unique(runs // SYMBOLS, return_inverse=True)
    counts = np.zeros((len(held), SYMBOLS))
    counts[row, runs % SYMBOLS] = n
    full, passed_on = _shared_out(counts, chance[held % SYMBOLS ** (ORDER - 1)])
    context[held] = -np.log2(np.maximum(passed_on[:, 0], 1e-300))
    bits = -np.log2(full[row, runs % SYMBOLS])
    return CodeLengths(shorter, context, runs, (bits - shorter[runs % SYMBOLS**ORDER] - context[runs // SYMBOLS]).astype(np.float32))


class Tables:
    """The code lengths of all languages, side by side."""

    def __init__(self, models: list[CodeLengths]):
        self.shorter, self.context = (np.stack([getattr(m, part) for m in models], axis=1) for part in ("shorter", "context"))
        runs = np.concatenate([m.seen for m in models])
        order = np.argsort(runs, kind="stable")
        self.language = np.repeat(np.arange(len(models), dtype=np.int16), [len(m.seen) for m in models])[order]
        self.saved = np.concatenate([m.saved for m in models])[order]
        self.begin = np.concatenate(([0], np.cumsum(np.bincount(runs, minlength=SYMBOLS ** (ORDER + 1))))).astype(np.int32)

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """The whole code length of a text's runs in each language."""
        total = self.shorter[runs % SYMBOLS**ORDER].sum(0, dtype=np.float64) + self.context[runs // SYMBOLS].sum(0, dtype=np.float64)
        at = ranges(self.begin[runs], self.begin[runs + 1])
        return total + np.bincount(self.language[at], self.saved[at], len(total))


@lru_cache(maxsize=1)
def _tables(model_id: str, model) -> Tables:
    return Tables([code_lengths(*m) for m in model.value.values()])


def identify_languages(docs: DataFrame, model: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``doc_id, lang_pred, score``: the language with the shortest code and its share of belief, from 0 to 1.

    Texts that are null or hold no letter, and all texts if no language was learned, are ``UNKNOWN`` with
    score 0. Of equally short codes the first language by name wins. Whole texts are coded, in chunks.
    """
    languages = list(model)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    model_id = str(shared._jbroadcast.id()) if languages else ""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _tables(model_id, shared) if languages else None
        for batch in batches:
            best, score = [], []
            for value in batch["text"]:
                text = value.as_py()
                if table is None or text is None or not LETTER.search(text):
                    best.append(UNKNOWN)
                    score.append(0.0)
                    continue
                bits = np.zeros(len(languages))
                for at in range(0, len(text), CHUNK):
                    bits += table.bits(_contexts(text[at : at + CHUNK]))
                belief = np.exp2(np.maximum(bits.min() - bits, -1000))
                best.append(languages[int(bits.argmin())])
                score.append(float(1 / belief.sum()))
            yield pa.record_batch([batch["doc_id"], pa.array(best, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of those whose language is given."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out(3, 1)).select("doc_id", "text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
