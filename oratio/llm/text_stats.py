"""Counts over whole texts that tell ordinary prose from junk, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oratio.llm.common import WORD

#: Counts as they are, then shares that don't depend on a text's length.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_stops")
RATIOS = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "capital_share": "n_capitals / word_chars",
    "stops_per_word": "n_stops / n_words",
}
RUN = 3


def add_text_stats(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``_stats`` holding ``COUNTS`` and ``RATIOS``.

    * ``word_chars``: characters in words; ``n_symbols``: characters out of ``#*$%&|<>``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words inside runs of three words that the text holds at least twice;
    * ``n_capitals``: upper-case letters; ``n_stops``: characters out of ``.!?,;:``.

    A null or blank text has no words and all counts and ratios 0. Repeated runs are found by
    sorting the hashes of all runs of one text, so a very long text costs no more per word.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    run_hash = ", ".join(f"get(_words, i + {k})" for k in range(RUN))
    runs = words.withColumn(
        "_runs",
        F.expr(f"""CASE WHEN size(_words) >= {RUN} THEN
            sort_array(transform(sequence(0, size(_words) - {RUN}), i -> struct(xxhash64({run_hash}) AS hash, i AS at)))
            ELSE cast(array() AS array<struct<hash: bigint, at: int>>) END"""),
    ).withColumn("_lines", F.expr(r"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE '[^\\x20\\x09-\\x0D]')"))
    again = runs.withColumn(
        "_again",
        F.expr("""sort_array(transform(
            filter(_runs, (r, i) -> r.hash <=> get(_runs, i - 1).hash OR r.hash <=> get(_runs, i + 1).hash), r -> r.at))"""),
    )
    # A run covers three words, or fewer when the next repeated run starts inside it.
    covered = f"aggregate(_again, struct(0 AS words, -{RUN} AS last), (a, at) -> struct(a.words + least({RUN}, at - a.last) AS words, at AS last), a -> a.words)"
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.expr(covered),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stops": F.regexp_count(text, F.lit("[.!?,;:]")),
    }
    counted = again.withColumn("_counts", F.struct(*[c.cast("long").alias(k) for k, c in counts.items()]))
    ratio = {k: F.coalesce(F.try_divide(*[F.col(f"_counts.{x}") for x in v.split(" / ")]), F.lit(0.0)).alias(k) for k, v in RATIOS.items()}
    stats = F.struct("_counts.*", *ratio.values())
    return counted.withColumn("_stats", stats).drop("_words", "_runs", "_lines", "_again", "_counts")


def labelled_stats(docs: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[list[float], int]]:
    """Ratios and label of at most ``most`` labelled documents, chosen by a hash of their ``doc_id``.

    ``most`` bounds what is broadcast and collected. Null labels are left out.
    """
    some = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = add_text_stats(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")).select("_stats", "_label").collect()
    return [([float(r["_stats"][k]) for k in RATIOS], int(r["_label"])) for r in rows]
