"""Joins between the corpus, the dimensions and the facts.

Dimension sides (parties, politicians, days) are bounded by the number of
parties, speakers and calendar days, not by the corpus, so Spark's
size-based planning (and adaptive execution at run time) broadcasts them;
when statistics say a side is too large, the same plans fall back to
shuffle joins. The fact-to-scores join pairs two tables that both grow with
the corpus and is left to a sort-merge join on the score id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oratio.schema import EMOTIONS


def first_id_per_key(dim: DataFrame, *keys: str) -> DataFrame:
    """One id per natural key, the smallest, so a key stored under two ids resolves once."""
    return dim.filter(F.col("id").isNotNull()).groupBy(*keys).agg(F.min("id").alias("id"))


def lookup_party(rows: DataFrame, party: DataFrame, name_col: str = "party_name",
                 id_col: str = "party_id") -> DataFrame:
    """Attach the party id for each row's party name (NULL when unknown)."""
    ids = first_id_per_key(party, "name").select(F.col("name").alias("__party_name"), F.col("id").alias(id_col))
    return rows.join(ids, rows[name_col] == F.col("__party_name"), "left").drop("__party_name")


def speaker_lookup(party: DataFrame, politician: DataFrame) -> DataFrame:
    """(speaker name, party name) to politician id, built from the two small dimensions.

    A party name resolves to its smallest party id, and a (name, party id)
    pair to its smallest politician id, so the corpus needs one lookup join
    instead of two.
    """
    parties = first_id_per_key(party, "name").select(F.col("name").alias("__lookup_party"),
                                                      F.col("id").alias("__lookup_party_id"))
    pols = first_id_per_key(politician, "name", "party")
    return pols.join(parties, pols["party"] == parties["__lookup_party_id"]).select(
        F.col("name").alias("__lookup_speaker"), "__lookup_party", F.col("id").alias("__lookup_speaker_id")
    )


def lookup_speaker_by_names(rows: DataFrame, lookup: DataFrame, id_col: str = "speaker_id") -> DataFrame:
    """Attach the politician id of each row's (speaker name, party name); NULLs never match."""
    cond = (rows["speaker_name"] == lookup["__lookup_speaker"]) & (rows["party_name"] == lookup["__lookup_party"])
    return (rows.join(lookup, cond, "left").drop("__lookup_speaker", "__lookup_party")
            .withColumnRenamed("__lookup_speaker_id", id_col))


def lookup_date(rows: DataFrame, date_dim: DataFrame, date_col: str = "speech_date",
                id_col: str = "date_id") -> DataFrame:
    """Attach the calendar id of each row's day (NULL when the calendar lacks it)."""
    ids = first_id_per_key(date_dim, "date").select(F.col("date").alias("__day"), F.col("id").alias(id_col))
    return rows.join(ids, rows[date_col] == F.col("__day"), "left").drop("__day")


def join_speech_politician(speech: DataFrame, politician: DataFrame) -> DataFrame:
    """Each speech with its speaker row; NULL or unknown speakers drop out."""
    s = speech.select(F.col("id").alias("speech_id"), F.col("speaker"))
    p = politician.select(F.col("id").alias("speaker_id"), F.col("name").alias("speaker_name"),
                          F.col("party").alias("party_id"))
    return s.join(p, s["speaker"] == p["speaker_id"], "inner").select(
        "speech_id", "speaker_id", "speaker_name", "party_id"
    )


def join_politician_party(politician: DataFrame, party: DataFrame) -> DataFrame:
    """Every politician with its party name, NULL when the party is NULL or unknown."""
    p = politician.select(F.col("id").alias("politician_id"), F.col("name").alias("speaker_name"),
                          F.col("party").alias("party_id"))
    pa = party.select(F.col("id").alias("__pid"), F.col("name").alias("party_name"))
    return p.join(pa, p["party_id"] == pa["__pid"], "left").select(
        "politician_id", "speaker_name", "party_id", "party_name"
    )


def join_speech_scores(speech: DataFrame, nrc: DataFrame) -> DataFrame:
    """Each speech with its stored score vector; NULL or unknown score ids drop out."""
    s = speech.select(F.col("id").alias("speech_id"), F.col("speaker").alias("speaker_id"), "nrc_encoding")
    n = nrc.select(F.col("id").alias("__nrc_id"), *EMOTIONS)
    return s.join(n, s["nrc_encoding"] == n["__nrc_id"], "inner").select("speech_id", "speaker_id", *EMOTIONS)


def with_speaker_names(rows: DataFrame, wh: dict[str, DataFrame]) -> DataFrame:
    """Attach speaker and party names to rows with a ``speaker`` id: politician (inner), party (left)."""
    p = wh["politician"].select(F.col("id").alias("__pol_id"), F.col("name").alias("speaker_name"),
                                F.col("party").alias("__party"))
    pa = wh["party"].select(F.col("id").alias("__party_id"), F.col("name").alias("party_name"))
    return (
        rows.join(p, rows["speaker"] == p["__pol_id"], "inner")
        .join(pa, F.col("__party") == pa["__party_id"], "left")
        .drop("__pol_id", "__party", "__party_id", "speaker")
    )


def speaker_speeches(wh: dict[str, DataFrame]) -> DataFrame:
    """Speeches with speaker name and party name: speech -> politician (inner) -> party (left).

    Keeps ``speech_id`` and ``nrc_encoding`` for the score join.
    """
    s = wh["speech"].select(F.col("id").alias("speech_id"), "speaker", "nrc_encoding")
    return with_speaker_names(s, wh).select("speech_id", "nrc_encoding", "speaker_name", "party_name")


def speeches_with_scores(wh: dict[str, DataFrame], how: str = "inner") -> DataFrame:
    """Speeches joined to their score rows first, then to their speaker and party names.

    Joining on the score id before anything else keeps the two fact tables'
    co-location when they are bucketed on it; the name joins that follow are
    against small, broadcast dimensions. With ``how="left"`` unscored
    speeches stay, with NULL scores and ``__nrc_id``.
    """
    s = wh["speech"].select(F.col("id").alias("speech_id"), "speaker", "nrc_encoding")
    n = wh["nrc_encoding"].select(F.col("id").alias("__nrc_id"), *EMOTIONS)
    scored = s.join(n, s["nrc_encoding"] == n["__nrc_id"], how)
    return with_speaker_names(scored, wh)
