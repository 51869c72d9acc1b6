"""Pack documents into training sequences of a fixed length.

A document is tokenized and cut at every full sequence length; the pieces are
dealt into random groups of bounded size. Within a group they are placed by
first-fit decreasing: longest first, each into the first sequence with room.
A tournament tree over the sequences' free space finds that sequence in
logarithmic time.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.llm.common import read_table

SEQUENCE_TOKENS = 2048
#: Characters of text for one group, which one task packs in memory (about 25 MB of tokens).
GROUP_CHARS = 16_000_000
#: Ends every document.
END_ID = 1
#: Words whose ids a worker remembers before it starts anew.
CACHED_WORDS = 1_000_000
#: Marks that can follow a word; an apostrophe may belong to what comes after it.
MARKS = ".,;:!?*#$%&|<>()[]{}\"-_/+="
VOCABULARY = "word_bpe_49k.json"


class WordIds(dict):
    """Little-endian 32-bit token ids of words, made by the tokenizer when a word is first seen.

    The vocabulary's rules never join characters across a blank, nor letters with what follows
    them, so the ids of a text are those of its words and of the marks behind them, one after the
    other. Words are first remembered in lower case and without marks. Prose repeats its words, which makes this
    several times faster than tokenizing whole texts.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(vocabulary)
        # A text that holds one of the vocabulary's own marks, such as the end of a text, is tokenized whole.
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if len(letters) > 60 or not letters.isalpha() or max(letters) > "\xff":
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
            if len(word) < 8:
                self._keep(word, ids)
            return ids
        lower = letters.lower()
        if (ids := self.get(lower)) is None:
            spelled = lower if lower.isascii() else self.as_bytes.pre_tokenize_str(lower)[0][0]
            self._keep(lower, ids := _packed([t.id for t in self.model.tokenize(spelled)]))
            return ids + self[word[len(letters) :]] if len(word) > len(letters) else ids
        if len(word) > len(letters):
            ids += self[word[len(letters) :]]
        self._keep(word, ids)  # seen before in another form, so it is likely to return in this one
        return ids

    def _keep(self, word: str, ids: bytes) -> None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids

    def ids(self, text: str) -> bytes:
        if any(mark in text for mark in self.marks):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


word_ids = cache(WordIds)


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int) -> Iterator[pa.RecordBatch]:
    """Pieces of at most ``length`` tokens: ``doc_id, start, length, doc_tokens, tokens``."""
    words = word_ids(vocabulary)
    for batch in batches:
        rows: list[tuple] = []
        size = 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            tokens = words.ids(text.as_py() or "") + END_ID.to_bytes(4, "little")
            total = len(tokens) // 4
            for start in range(0, total, length):
                piece = tokens[4 * start : 4 * (start + length)]
                rows.append((doc_id, start, len(piece) // 4, total, piece))
                size += len(piece)
                if size > 16_000_000:
                    yield _pieces(rows)
                    rows, size = [], 0
        yield _pieces(rows)


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("tokens", pa.binary())])


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(PIECES)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)


def first_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each item and its offset there; no item is larger than ``capacity``.

    ``free[1]`` is the most free space in any bin; below each node stand the two that it is the
    larger of, down to the bins themselves. Of equal sizes the earlier item goes first.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, group_chars: int = GROUP_CHARS) -> DataFrame:
    """Where every piece of every document lies, with its tokens.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece; ``length``;
    ``doc_tokens``, the document's tokens with ``END_ID``; ``tokens``, little-endian unsigned
    32-bit ids; ``sequence_id`` and ``offset``, the tokens before it in that sequence. A null or
    empty text is a document of ``END_ID`` alone. Repeated rows are documents of their own. A very
    long text spreads over many groups. ``vocabulary`` is a file that all executors can read.
    """
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-chars // group_chars) or 1
    pieces = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _cut(batches, vocabulary, length), "doc_id long, start long, length long, doc_tokens long, tokens binary"
    )

    def place(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_pylist(), length)
        first = table["sequence_id"][0].as_py() << 32
        table = table.set_column(table.schema.get_field_index("sequence_id"), "sequence_id", pa.array([first + b for b in bins], pa.int64()))
        return table.append_column("offset", pa.array(offsets, pa.int64()))

    grouped = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return grouped.groupBy("sequence_id").applyInArrow(
        place, "doc_id long, start long, length long, doc_tokens long, tokens binary, sequence_id long, offset long"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in sequences and return a checksum of each piece's tokens in their stead."""
    packed = pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
