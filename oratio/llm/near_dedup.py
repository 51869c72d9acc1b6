"""Near duplicates: documents whose sets of shingles, runs of a few words, overlap by a given share or more.

Two sets that are so alike must share a token among the first few of each, in any order common to
all sets. With rare tokens first, most documents share none there and need no comparison.

1. Equal sets become one. The common order takes a fixed quarter of all hash values first, by how many
   sets hold them, and the rest by hash, so only that quarter is counted, each token in one shuffle.
   Tokens so frequent that one task would get a noticeable share of all rows aren't counted and come last.
2. Sets that share a prefix token, directly or through others, form a group. Links never leave it.
3. Unlike texts chain into large groups where each shares some token with the next. Similar sets share a prefix
   token in every common order, so a large group is split by further orders, each with another quarter of the
   hash values first. Each order asks for one more shared token, and no link is lost.
4. Within a group prefixes adapt. A set whose prefix tokens are frequent there, and would bring
   many candidates, gets a longer prefix, and a pair must then share as many more tokens before its
   sets are compared in full. Sets already known to be connected aren't compared.

Large groups are dealt out as pairs of blocks, so that no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oratio.llm.common import ranges, read_table, staged
from oratio.llm.components import connected_components

#: Words in a shingle, where no other number is given.
SHINGLE_WORDS = 4
#: Percent of the union that the intersection must reach, where no other share is given.
SIMILARITY = 85
#: Tokens below this hash, a quarter of them all, come first in the common order.
COUNTED_BELOW = -(2**63) + 2**62
#: Common orders tried in all, one for each quarter.
ORDERS = 4
#: Hash cells in which all tokens are counted first. A cell with over twice the mean holds a very frequent one.
CELLS = 4096
#: Bits of the bitmap that marks documents which may have a near duplicate: 8 MB.
MARKS = 2**26
#: Shingles in one block of a large group.
BLOCK_SHINGLES = 1_000_000
#: Additional tokens by which a prefix may grow.
MOST_SHARED = 8


def shingles(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted 64-bit hashes of a text's shingles; one for a text of fewer than ``shingle_words`` words.

    Only A-Z are lower-cased and only ASCII blanks part words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    mixed = np.full(len(words) - width + 1, width if width < shingle_words else 0, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed.view(np.int64))


def _least_overlap(size: np.ndarray | int, similarity: int) -> np.ndarray | int:
    """The least intersection of a set of ``size`` with any set similar to it."""
    return -(-similarity * size // 100)


def _in_order(tokens: np.ndarray, order: int) -> np.ndarray:
    """The tokens, renamed so that the quarter numbered ``order`` lies below ``COUNTED_BELOW``."""
    return np.sort(tokens ^ np.uint64(order << 62).view(np.int64)) if order else tokens


def _count_cells(batches: Iterator[pa.RecordBatch], shingle_words: int, order: int) -> Iterator[pa.RecordBatch]:
    held = np.zeros(CELLS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            tokens = _in_order(shingles(text.as_py(), shingle_words), order)
            held += np.bincount(tokens[tokens < COUNTED_BELOW] & (CELLS - 1), minlength=CELLS)
    cells = np.flatnonzero(held)
    yield pa.record_batch([pa.array(cells), pa.array(held[cells])], ["cell", "held"])


def _frequent_cells(docs: DataFrame, shingle_words: int, order: int = 0) -> np.ndarray:
    """For each cell, whether one of its tokens may be in a noticeable share of all sets."""
    counts = docs.select("text").mapInArrow(lambda batches: _count_cells(batches, shingle_words, order), "cell long, held long")
    held = np.zeros(CELLS, np.int64)
    for cell, n in counts.groupBy("cell").agg(F.sum("held")).collect():  # at most CELLS rows
        held[cell] = n
    return held > 2 * held.mean()


def _describe(batches: Iterator[pa.RecordBatch], shingle_words: int, similarity: int, frequent: np.ndarray, order: int) -> Iterator[pa.RecordBatch]:
    """Each text's set: its size and digest, the length of its prefix, the tokens to count and those that fill up the prefix if these are too few."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            tokens = _in_order(shingles(text.as_py(), shingle_words), order)
            late = frequent[tokens & (CELLS - 1)]
            first = (tokens < COUNTED_BELOW) & ~late
            counted, rest = tokens[first], tokens[~first]
            prefix = len(tokens) - _least_overlap(len(tokens), similarity) + 1
            fill = rest[np.argsort(late[~first], kind="stable")[: max(0, prefix - len(counted))]]
            rows.append((doc_id, len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()), prefix, counted, fill))
        columns = zip(*rows, strict=True) if rows else [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = ["doc_id", "n_shingles", "set_key", "prefix", "counted", "fill"]
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)


def _described(docs: DataFrame, shingle_words: int, similarity: int, order: int = 0) -> DataFrame:
    """The set of each of ``docs`` (``doc_id, text``), with what its prefix in the given order is made from."""
    frequent = _frequent_cells(docs, shingle_words, order)
    sets = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _describe(batches, shingle_words, similarity, frequent, order),
        "doc_id long, n_shingles long, set_key binary, prefix long, counted array<long>, fill array<long>",
    )
    return staged(sets, "shingle-sets")


def _groups(described: DataFrame, copies: DataFrame) -> DataFrame:
    """``node, component`` of the sets that share a prefix token with another, directly or through others.

    Documents in ``copies`` take part in the count of tokens only: leaving them out of it would move all tokens once more.
    """
    counted = described.select("doc_id", F.explode("counted").alias("token"))
    held = counted.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("sets > 1")
    own = Window.partitionBy("doc_id")
    late = held.withColumns({"place": F.row_number().over(own.orderBy("sets", "token")), "late": F.count(F.lit(1)).over(own)})
    # Tokens that no other set holds come first. They need no place, but take one.
    room = described.select("doc_id", (F.col("prefix") - F.size("counted")).alias("room"))
    early = late.join(room, "doc_id").where(F.col("place") <= F.col("room") + F.col("late"))
    early = early.join(copies, "doc_id", "left_anti").select("token", "doc_id")
    # No counted token is in a noticeable share of all sets, so one task can link each set with the first one.
    # Near copies share many tokens but mostly the same first set, so few of their links are distinct.
    first = F.min("doc_id").over(Window.partitionBy("token").orderBy("doc_id"))
    links = staged(early.select(F.col("doc_id").alias("a"), first.alias("b")).where("a > b"), "prefix-links")
    fill = described.where("size(fill) > 0").select("doc_id", "fill").join(copies, "doc_id", "left_anti").select("doc_id", F.explode("fill").alias("token"))
    fill = staged(fill, "prefix-fill")
    first = fill.groupBy("token").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    more = fill.join(first, "token").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a > b")
    return connected_components(links.union(more))


def _only_listed(texts: DataFrame, listed: DataFrame) -> DataFrame:
    """``texts`` without most rows whose ``node`` isn't in ``listed``, so that these needn't be shuffled in a join.

    The nodes' hashes are marked in a bitmap of fixed size. With very many nodes it fills up and lets more rows pass, but never drops one of them.
    """
    bit = (F.pmod(F.xxhash64("node"), F.lit(MARKS)) + 1).alias("bit")
    bucket, place = F.bitmap_bucket_number("bit").alias("bucket"), F.bitmap_bit_position("bit")
    marked = listed.select(bit).groupBy(bucket).agg(F.bitmap_construct_agg(place).alias("bits"))  # MARKS bits at most
    found = texts.select("node", "text", bit).select("node", "text", place.alias("place"), bucket).join(F.broadcast(marked), "bucket")
    return found.where("shiftright(int(conv(hex(substring(bits, int(place div 8) + 1, 1)), 16, 10)), int(place % 8)) & 1 = 1").select("node", "text")


def _with_blocks(groups: DataFrame) -> DataFrame:
    """``node, n_shingles, component, blocks`` of ``groups`` (without ``blocks``) that have several nodes."""
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count(F.lit(1)).alias("_nodes"))
    return staged(groups.join(blocks.where("_nodes > 1"), "component").select("node", "n_shingles", "component", "blocks").distinct(), "near-members")


def _split_large(members: DataFrame, docs: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """``members`` with groups of several blocks split by further orders, as long as there are any."""
    for order in range(1, ORDERS):
        large = members.where("blocks > 1")
        if large.isEmpty():
            break
        # Other texts that the bitmap lets pass can only join groups, and are gone after the join below.
        texts = _only_listed(docs.select(F.col("doc_id").alias("node"), "text"), large).withColumnRenamed("node", "doc_id")
        described = _described(texts, shingle_words, similarity, order)
        again = _groups(described, described.select("doc_id").limit(0)).select("node", F.col("component").alias("_again"))
        split = large.join(again, "node").withColumn("component", F.xxhash64("component", "_again"))  # equal hashes would only join groups
        columns = ["node", "n_shingles", "component"]
        members = _with_blocks(members.where("blocks = 1").select(columns).union(split.select(columns)))
    return members


def find_links(sets: list[np.ndarray], blocks: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a group, as pairs of positions; those already connected get none.

    With two different ``blocks`` only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    _, codes, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    codes = codes[np.lexsort((codes, held[codes], owner))]  # each set's tokens, rarest first
    place = np.arange(len(codes)) - starts[owner]
    base = sizes - _least_overlap(sizes, similarity) + 1
    # A longer prefix pays while its next token is held by fewer sets than the candidates it may spare.
    shared = np.ones(len(sets), np.int64)
    cost = np.array([held[codes[starts[i] : starts[i] + base[i]]].sum() - base[i] for i in range(len(sets))])
    for _ in range(MOST_SHARED - 1):
        following = np.minimum(starts[:-1] + base + shared - 1, starts[1:] - 1)
        grows = (base + shared <= sizes) & (shared < _least_overlap(sizes, similarity)) & (held[codes[following]] * 4 < cost)
        shared += grows
    in_prefix = place < (base + shared - 1)[owner]
    listed = np.flatnonzero(in_prefix)
    listed = listed[np.argsort(codes[listed], kind="stable")]
    holders, begins = owner[listed], np.searchsorted(codes[listed], np.arange(len(held) + 1))
    cross = blocks.min() != blocks.max()
    component, links, marked = np.arange(len(sets)), [], np.zeros(len(held), bool)
    for i in range(len(sets)):
        prefix = codes[starts[i] : starts[i] + base[i] + shared[i] - 1]
        counts = np.bincount(holders[ranges(begins[prefix], begins[prefix + 1])], minlength=len(sets))[:i]
        near = counts >= np.minimum(shared[:i], shared[i])
        near &= (component[:i] != component[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= similarity * np.maximum(sizes[:i], sizes[i]))
        if cross:
            near &= blocks[:i] != blocks[i]
        if len(others := np.flatnonzero(near)):
            marked[codes[starts[i] : starts[i + 1]]] = True
            hits = marked[codes[ranges(starts[others], starts[others + 1])]]
            common = np.add.reduceat(hits, np.concatenate(([0], np.cumsum(sizes[others])[:-1])), dtype=np.int64)
            marked[codes[starts[i] : starts[i + 1]]] = False
            for j in others[100 * common >= similarity * (sizes[others] + sizes[i] - common)]:
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    links.append((i, int(j)))
    return links


def _linked(table: pa.Table, similarity: int) -> pa.Table:
    ids = table["node"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.int64) for s in table["shingles"]]
    links = find_links(sets, table["block"].to_numpy(), similarity)
    return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})


def _with_shingles(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        full = pa.array([shingles(t.as_py(), shingle_words).tobytes() for t in batch["text"]], pa.binary())
        yield pa.record_batch([batch["node"], batch["component"], batch["blocks"], full], ["node", "component", "blocks", "shingles"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest ``doc_id`` that links lead to from each document.

    Documents are linked if their shingles of ``shingle_words`` words overlap by ``similarity`` percent or more.

    Null and blank texts have no shingles and link with nothing. Rows repeated under one ``doc_id``
    count as one document, linked with whatever one of them is. An empty table gives no rows.
    """
    described = _described(docs, shingle_words, similarity)
    sets = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("set_id"), F.count(F.lit(1)).alias("copies"))
    nodes = staged(
        described.select("doc_id", "n_shingles", "set_key").join(sets.where("copies > 1"), "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("node")),
        "equal-sets",
    )
    groups = _groups(described, nodes.where("doc_id <> node").select("doc_id"))
    sized = groups.join(nodes.where("doc_id = node").select("node", "n_shingles"), "node")
    members = _split_large(_with_blocks(staged(sized, "near-groups")), docs, shingle_words, similarity).drop("n_shingles").distinct()
    texts = _only_listed(docs.select(F.col("doc_id").alias("node"), "text"), members).join(members, "node")
    full = texts.mapInArrow(lambda batches: _with_shingles(batches, shingle_words), "node long, component long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = full.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def linked_in(table: pa.Table) -> pa.Table:
        return _linked(table, similarity)

    links = dealt.groupBy("component", "low", "high").applyInArrow(linked_in, "a long, b long")
    linked = staged(connected_components(links), "near-components")
    return nodes.join(linked, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each set of linked documents, columns as they were."""
    gone = staged(near_duplicates(docs, shingle_words, similarity).where("component_id <> doc_id").select("doc_id"), "near-copies")
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest ``doc_id`` among its near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, similarity=85)
