"""For each query text, the documents that match it best by their words, ranked exactly.

Documents are reduced to the words that any query uses. Each task puts its documents, a bounded
number at a time, into a tree: a document's words stand in order of their frequency in the corpus,
so documents that begin with the same common words share a path. Every subtree knows for each word the
most often that one of its documents holds it, and the least length among them, which bound the
score of all its documents. A query goes down the tree, best bound first, and leaves out subtrees
that can't reach its present top ranks.

Scores favour rare words and short documents; all but the logarithm in a word's weight is
integer arithmetic, so reruns and other partitions give the same ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oratio.llm.common import ranges, read_table, staged

TOP = 10
#: Query text searched for in one pass over the documents; longer lists of queries take more passes.
PASS_CHARS = 4_000_000
#: Words, each counted once per document, of the documents in one tree.
TREE_WORDS = 2_000_000
#: Documents below which a subtree is not split further, and words by which it is split at most.
LEAF_DOCS, MOST_LEVELS = 256, 24
#: Letters and digits; of ASCII only these are part of a word, and A-Z are lower-cased.
IN_WORDS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(IN_WORDS).split()


def _vectors(batches: Iterator[pa.RecordBatch], codes: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """``doc_id, n`` and a document's ``words`` out of ``codes``, each with its number of ``times``."""
    for batch in batches:
        lengths, words, times = [], [], []
        for text in batch["text"]:
            found = words_of(text.as_py())
            held, counts = np.unique(np.array([c for c in map(codes.get, found) if c is not None], np.int32), return_counts=True)
            lengths.append(len(found))
            words.append(held)
            times.append(counts.astype(np.int32))
        lists = [pa.array(column, pa.list_(pa.int32())) for column in (words, times)]
        yield pa.record_batch([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "words", "times"])


def _score(weight: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
    return weight * ((1_000_000_000 * times) // (1000 * times + 8 * length))


@dataclass
class Node:
    """Subtrees, or documents in a leaf, with the words that they hold.

    ``words``, ``times`` and ``owner`` list every word of every subtree, sorted by word; ``lengths`` has
    a value for each subtree.
    """

    words: np.ndarray
    times: np.ndarray
    owner: np.ndarray
    lengths: np.ndarray
    children: list[Node] | None = None
    doc_ids: np.ndarray | None = None

    def scores(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What each subtree's documents can score at most, or each document's score. Sums stay below 2**53, so they are exact."""
        begin, end = np.searchsorted(self.words, words), np.searchsorted(self.words, words, "right")
        at = ranges(begin, end)
        owner = self.owner[at]
        found = _score(np.repeat(weights, end - begin), self.times[at], self.lengths[owner])
        return np.bincount(owner, found, len(self.lengths)).astype(np.int64)


def _summary(node: Node) -> tuple[np.ndarray, np.ndarray, int]:
    """For all below ``node``: its words, the most times of each, and the least length."""
    first = np.flatnonzero(np.diff(node.words, prepend=-1))
    return node.words[first], np.maximum.reduceat(node.times, first) if len(first) else node.times, node.lengths.min()


def _joined(children: list[Node]) -> Node:
    summaries = [_summary(c) for c in children]
    words = np.concatenate([s[0] for s in summaries])
    order = np.argsort(words, kind="stable")
    owner = np.repeat(np.arange(len(children)), [len(s[0]) for s in summaries])
    times = np.concatenate([s[1] for s in summaries])
    return Node(words[order], times[order], owner[order], np.array([s[2] for s in summaries]), children=children)


def build_tree(doc_ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, words: np.ndarray, times: np.ndarray) -> Node:
    """The tree of documents whose ``sizes`` words follow each other in ``words``, the most frequent first."""
    starts = np.concatenate(([0], np.cumsum(sizes)))
    paths = np.full((len(sizes), MOST_LEVELS), -1)
    for level in range(MOST_LEVELS):
        deep = sizes > level
        paths[deep, level] = words[starts[:-1][deep] + level]
    docs = np.lexsort(paths.T[::-1])  # documents with a common path lie together
    paths = paths[docs]

    def leaf(low: int, high: int) -> Node:
        own = docs[low:high]
        at = ranges(starts[own], starts[own + 1])
        order = np.argsort(words[at], kind="stable")
        owner = np.repeat(np.arange(len(own)), sizes[own])
        return Node(words[at][order], times[at][order], owner[order], lengths[own], doc_ids=doc_ids[own])

    def grow(low: int, high: int, level: int) -> Node:
        while high - low > LEAF_DOCS and level < MOST_LEVELS and (paths[low:high, level] == paths[low, level]).all():
            level += 1
        if high - low <= LEAF_DOCS or level == MOST_LEVELS:
            return leaf(low, high)
        cuts = (low + 1 + np.flatnonzero(np.diff(paths[low:high, level]))).tolist()
        children, begin = [], low  # from begin on, small neighbours share a leaf
        for start, end in zip([low, *cuts], [*cuts, high], strict=True):
            if begin < start and end - begin > LEAF_DOCS:
                children.append(leaf(begin, start))
                begin = start
            if end - start > LEAF_DOCS:
                children.append(grow(start, end, level + 1))
                begin = end
        if begin < high:
            children.append(leaf(begin, high))
        return _joined(children)

    return grow(0, len(docs), 0)


class Ranks:
    """The best documents so far for one query."""

    def __init__(self, top: int):
        self.top, self.scores, self.doc_ids = top, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """The score below which no document gets in."""
        return self.scores[-1] if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.least()
        scores, doc_ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.doc_ids, doc_ids[good]))
        order = np.lexsort((doc_ids, -scores))[: self.top]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def search_tree(root: Node, words: np.ndarray, weights: np.ndarray, ranks: Ranks) -> None:
    """Put the tree's best documents for a query into ``ranks``, subtrees with the best bounds first."""
    waiting = [(ranks.least(), root)]
    while waiting:
        bound, node = waiting.pop()
        if bound < ranks.least():
            continue
        scores = node.scores(words, weights)
        if node.doc_ids is not None:
            ranks.add(scores, node.doc_ids)
        else:
            waiting += [(scores[i], node.children[i]) for i in np.argsort(scores, kind="stable") if scores[i] >= ranks.least()]


def _best(batches: Iterator[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], place: np.ndarray, docs: int, length: int, top: int) -> Iterator[pa.RecordBatch]:
    """``query, doc_id, score``: the best of the task's documents for each query. ``place`` orders words by frequency."""
    ranks = [Ranks(top) for _ in queries]

    def search(held: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(held).combine_chunks()
        sizes = table["words"].combine_chunks().value_lengths().to_numpy()
        words, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("words", "times"))
        words = place[words]
        order = np.lexsort((words, np.repeat(np.arange(len(sizes)), sizes)))
        relative = 10 + (90 * table["n"].to_numpy() * docs) // length
        root = build_tree(table["doc_id"].to_numpy(), relative, sizes, words[order], times[order])
        for (own, weights), best in zip(queries, ranks, strict=True):
            search_tree(root, own, weights, best)

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += len(batch["words"].flatten())
        if size > TREE_WORDS:
            search(held)
            held, size = [], 0
    if held:
        search(held)
    number = np.repeat(np.arange(len(ranks)), [len(r.scores) for r in ranks])
    columns = [number, *(np.concatenate([getattr(r, c) for r in ranks] or [number]) for c in ("doc_ids", "scores"))]
    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])


def _search_pass(docs: DataFrame, items: dict[int | None, list[bytes]], top: int) -> DataFrame:
    """``item_id, doc_id, score`` of each task's best documents for ``items``."""
    spark = docs.sparkSession
    codes = {word: i for i, word in enumerate(dict.fromkeys(w for words in items.values() for w in words))}
    vectors = staged(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
            lambda batches: _vectors(batches, codes), "doc_id long, n long, words array<int>, times array<int>"
        ),
        "search-vectors",
    )
    count, length = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(codes), np.int64)
    for word, n in vectors.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holders[word] = n
    place = np.empty(len(codes), np.int64)
    place[np.argsort(-holders, kind="stable")] = np.arange(len(codes))
    queries = []
    for words in items.values():
        own = sorted((int(place[c]), math.floor(1000 * math.log((2 * count + 2) / (2 * int(holders[c]) + 1)))) for c in {codes[w] for w in words})
        queries.append(tuple(np.array(own, np.int64).reshape(-1, 2).T))
    found = vectors.where("size(words) > 0").mapInArrow(
        lambda batches: _best(batches, queries, place, count, length, top), "query long, doc_id long, score long"
    )
    names = spark.createDataFrame(list(enumerate(items)), "query long, item_id long")
    return found.join(names, "query").select("item_id", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of ``docs`` (``doc_id, text``) for each of ``items`` (``item_id, text``).

    Words are runs of letters and digits, and whatever isn't ASCII; A-Z are lower-cased. Only documents
    that share a word with an item are ranked, equal scores by ``doc_id``. Rows repeated under one
    ``item_id`` are one item with the words of all; repeated documents are documents of their own. Null
    texts have no words. Empty tables give no rows, other columns are ignored.
    """
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    found = []
    for part in range(passes):
        words: dict[int | None, list[bytes]] = {}
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part)
        for item_id, text in own.select("item_id", F.col("text").cast("binary")).orderBy("item_id").collect():
            words.setdefault(item_id, []).extend(words_of(text))
        found.append(_search_pass(docs, words, top))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
