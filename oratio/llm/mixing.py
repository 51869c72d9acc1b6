"""Mix sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled by a hash and laid end to end, again and
again for up to ``MAX_EPOCHS`` passes. That endless text is cut into blocks of
equally many words. The mix is a row of slots: slot ``i`` takes the fractional
part of ``i`` times the golden ratio, finds the source in whose share of the
unit interval it falls, and takes that source's next block. Any stretch of the
mix therefore holds the sources close to their target shares.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oratio.llm.common import WORD, place_in_order, read_table, staged

#: Sources in code point order weigh 5, 2, 1, 5, 2, 1 and so on.
WEIGHTS = (5, 2, 1)
#: A source is read at most this often.
MAX_EPOCHS = 3
#: Words in a block. Each source's share is met to within a few blocks.
BLOCK_WORDS = 128
GOLDEN = (math.sqrt(5) - 1) / 2
#: Cells of the unit interval through which slots find their source by an equality join.
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source its number, size and target in words, and its share ``[low, high)`` of the unit interval.

    ``sizes`` has one row per document with ``source`` and ``size``. Targets share out the total by
    weight; one that exceeds ``MAX_EPOCHS`` times its source's size stops there, and the others take
    the excess by weight. So every target is the smaller of that limit and ``level * weight``. The
    level comes from running sums over the sources in the order in which they reach their limit.
    The windows here run over one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, 0)
    rest_weight = F.sum("weight").over(everything) - F.sum("weight").over(full_first) + F.col("weight")
    rest_words = F.sum("source_size").over(everything) - F.sum("limit").over(full_first) + F.col("limit")
    targets = (
        by_source.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(MAX_EPOCHS))
        .withColumn("level", rest_words / rest_weight)
        .withColumn("level", F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
    )
    up_to = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("target").over(everything)
    high = F.coalesce(F.try_divide(F.sum("target").over(up_to), total), F.lit(0.0))
    share = F.coalesce(F.try_divide(F.col("target"), total), F.lit(0.0))
    return targets.select("source", "source_no", "source_size", "target", (high - share).alias("low"), high.alias("high"))


def _slots(sources: DataFrame, block_words: int) -> int:
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    return round(total / block_words) or int(total > 0)


def draw_sources(sources: DataFrame, slots: int) -> DataFrame:
    """``slot, source_no``: the source of each slot of the mix."""
    cells = sources.where("high > low").select(
        "source_no", "low", "high", F.explode(F.expr(f"sequence(int(low * {CELLS}), least(int(high * {CELLS}), {CELLS - 1}))")).alias("cell")
    )
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), F.expr(f"(id + 0.5D) * {GOLDEN!r}D % 1").alias("point"))
    drawn = points.withColumn("cell", F.expr(f"int(point * {CELLS})")).join(cells, "cell")
    return drawn.where("point >= low and point < high").select("slot", "source_no")


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot, source_no, block``, with each source's blocks counted from 0."""
    slots = _slots(sources, block_words)
    # Slot numbers, spread over the whole range of 64-bit integers, keep their order.
    spread = F.expr(f"bigint((slot - {slots // 2}) * {(2**63 - 1) // max(1, slots)})")
    return place_in_order(draw_sources(sources, slots), "source_no", spread, {"block": F.lit(1)}, slots)


def _placed(docs: DataFrame, sources: DataFrame, rows: int, seed: int) -> DataFrame:
    known = docs.join(sources, docs["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    order = F.xxhash64(F.lit(seed), "doc_id")
    return place_in_order(known, "source_no", order, {"start": F.col("size"), "position": F.lit(1)}, rows)


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents with their places, and the mix: which words of which document each slot takes.

    The first table has ``doc_id, size, source_size, target, source_no, position``, a row per document;
    the second ``slot, source_no, position, from_word, words``. A null text has no words, a null source
    is a source of its own, and documents without words are in no slot. Repeated rows are documents of
    their own. The same input always gives the same mix.
    """
    sized = staged(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    sources = staged(source_targets(sized), "mix-sources")
    placed = staged(_placed(sized, sources, sized.count(), seed), "mix-places")
    passes = placed.where("size > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1))))
    passes = passes.withColumn("first", F.col("start") + F.col("epoch") * F.col("source_size"))
    pieces = passes.select(
        "source_no",
        "position",
        "first",
        "size",
        F.explode(F.expr(f"sequence(first div {block_words}, (first + size - 1) div {block_words})")).alias("block"),
    )
    begin = F.greatest("first", F.col("block") * block_words)
    end = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = pieces.select("source_no", "block", "position", (begin - F.col("first")).alias("from_word"), (end - begin).alias("words"))
    return placed, schedule(sources, block_words).join(pieces, ["source_no", "block"]).drop("block")


def mixed_corpus(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """Whole documents in the amounts of the mix, with the columns of ``docs``, whatever their names.

    A document appears once for each scheduled block that holds its first word, so at most
    ``MAX_EPOCHS`` times; documents without words stay as they are.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), row)
    sizes = staged(sized.select("source", "size"), "mix-sizes")
    sources = staged(source_targets(sizes), "mix-sources")
    blocks = draw_sources(sources, _slots(sources, block_words)).groupBy("source_no").agg(F.count(F.lit(1)).alias("blocks"))
    placed = _placed(sized, sources.join(blocks, "source_no", "left").fillna(0, ["blocks"]), sizes.count(), seed)
    times = F.expr(f"size(filter(sequence(0, {MAX_EPOCHS - 1}), e -> (start + e * source_size) div {block_words} < blocks))")
    times = F.when(F.col("size") == 0, F.lit(1)).otherwise(times)
    return placed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times))).select(*[F.col(f"_row.`{c}`") for c in docs.columns])


def words_taken(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's size and target, and how many of its words the mix takes."""
    placed, mix = mix_documents(read_table(spark, folder, "documents"))
    taken = mix.groupBy("source_no", "position").agg(F.sum("words").alias("taken"))
    return placed.join(taken, ["source_no", "position"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), "source"
    )
