"""Runnable jobs: each takes a SparkSession and the folder of exported tables.

The folder holds the corpora (``speeches_csv.parquet``: the corpus exactly as
a CSV reader returns it, all text; ``speeches_typed.parquet``: the corpus
with its own types) and an exported warehouse (``wh_<table>.parquet``).
Each job returns a DataFrame; jobs that load write their warehouse under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.functions import scores
from oratio.functions.dates import parse_written_date, written_date_status
from oratio.operators import checks, dimensions, joins, sketches
from oratio.operators.classify import accepted_rows, classify_typed, classify_written, rejected_rows, stored_scores
from oratio.operators.conform import conform_columns
from oratio.operators.keys import assign_dense_ids, pin, with_speech_keys
from oratio.operators.ranking import top_k
from oratio.plans import breaks, confidence, estimates, incremental, load, membership, merge_speakers, repair, reports, speakers, trends
from oratio.schema import EMOTIONS, PROPORTIONAL, RAW
from oratio.session import work_dir
from oratio.sources.warehouse import read_exported_warehouse, read_table


def _wh(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_exported_warehouse(spark, tables_dir)


# Warehouse reports.

def total_speeches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of speeches in the warehouse."""
    return reports.total_speeches(_wh(spark, tables_dir))


def top_speakers_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the most speeches."""
    return reports.top_speakers_by_count(_wh(spark, tables_dir))


def speech_counts_by_speaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speech count of every speaker."""
    return reports.speech_counts_by_speaker(_wh(spark, tables_dir))


def speaker_emotion_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five mean scores and the scored speech count of every speaker."""
    return reports.speaker_emotion_means(_wh(spark, tables_dir))


def highest_anger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the highest mean anger."""
    return reports.rank_speakers(_wh(spark, tables_dir), "anger", highest=True)


def lowest_anger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the lowest mean anger."""
    return reports.rank_speakers(_wh(spark, tables_dir), "anger", highest=False)


def highest_disgust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the highest mean disgust."""
    return reports.rank_speakers(_wh(spark, tables_dir), "disgust", highest=True)


def lowest_disgust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the lowest mean disgust."""
    return reports.rank_speakers(_wh(spark, tables_dir), "disgust", highest=False)


def highest_fear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the highest mean fear."""
    return reports.rank_speakers(_wh(spark, tables_dir), "fear", highest=True)


def lowest_fear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the lowest mean fear."""
    return reports.rank_speakers(_wh(spark, tables_dir), "fear", highest=False)


def highest_joy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the highest mean joy."""
    return reports.rank_speakers(_wh(spark, tables_dir), "joy", highest=True)


def lowest_joy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the lowest mean joy."""
    return reports.rank_speakers(_wh(spark, tables_dir), "joy", highest=False)


def highest_sadness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the highest mean sadness."""
    return reports.rank_speakers(_wh(spark, tables_dir), "sadness", highest=True)


def lowest_sadness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten speakers with the lowest mean sadness."""
    return reports.rank_speakers(_wh(spark, tables_dir), "sadness", highest=False)


def party_emotion_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five mean scores and the scored speech count of every party."""
    return reports.party_emotion_means(_wh(spark, tables_dir))


def monthly_emotion_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five mean scores and the scored speech count of every calendar month."""
    return reports.monthly_emotion_means(_wh(spark, tables_dir))


def warehouse_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve warehouse reports as one long result."""
    return reports.warehouse_report_suite(_wh(spark, tables_dir))


# Exported corpora.

def _written_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus exactly as a CSV reader returns it: every value text."""
    return read_table(spark, tables_dir, "speeches_csv")


def _typed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "speeches_typed")


def _clean_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_written(conform_columns(_written_corpus(spark, tables_dir)))


def _clean_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_typed(conform_columns(_typed_corpus(spark, tables_dir)))


# Integrity checks of the exported warehouse.

def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicated values of every primary and unique key."""
    return checks.check_unique(_wh(spark, tables_dir), prefix="wh_")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in required columns, one row per row and column."""
    return checks.check_not_null(_wh(spark, tables_dir), prefix="wh_")


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that point at no parent row."""
    return checks.check_foreign_keys(_wh(spark, tables_dir), prefix="wh_")


def warehouse_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of every declared constraint."""
    return checks.integrity_report(_wh(spark, tables_dir), prefix="wh_")


def unreferenced_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score rows no speech refers to."""
    return checks.unreferenced_scores(_wh(spark, tables_dir))


def date_dim_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing from the calendar between its first and last day."""
    return checks.date_dim_gaps(_wh(spark, tables_dir)["date_dim"])


# Warehouse joins.

def join_speech_politician(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each speech with its speaker row."""
    wh = _wh(spark, tables_dir)
    return joins.join_speech_politician(wh["speech"], wh["politician"])


def join_politician_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every politician with its party name."""
    wh = _wh(spark, tables_dir)
    return joins.join_politician_party(wh["politician"], wh["party"])


def join_speech_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each speech with its stored scores."""
    wh = _wh(spark, tables_dir)
    return joins.join_speech_scores(wh["speech"], wh["nrc_encoding"])


# Corpus steps of the raw profile.

def conform_written_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written corpus narrowed to row_id and the nine columns loads use."""
    return conform_columns(_written_corpus(spark, tables_dir))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each written date as a day, with its status: ok, missing or malformed."""
    corpus = _written_corpus(spark, tables_dir)
    return corpus.select(
        F.col("row_id"),
        F.col("Date").alias("date_raw"),
        parse_written_date(F.col("Date")).alias("speech_date"),
        written_date_status(F.col("Date")).alias("date_status"),
    )


def fill_missing_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five written scores as numbers (missing 0.0, unreadable NULL) and a bad-score flag."""
    clean = _clean_written(spark, tables_dir)
    return clean.select("row_id", *EMOTIONS, "has_bad_score")


def reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a raw-profile load does not insert, with the first reason that applies."""
    return rejected_rows(_clean_written(spark, tables_dir))


def party_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct party name of the written corpus, with an id."""
    return dimensions.party_dim(_clean_written(spark, tables_dir))


def politician_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (speaker, party) pair of the written corpus, with an id."""
    pairs = dimensions.politician_pairs(_clean_written(spark, tables_dir))
    return assign_dense_ids(pairs, ["speaker_name", "party_name"]).select(
        "id", F.col("speaker_name").alias("name"), "party_name"
    )


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest valid date of the written corpus."""
    return dimensions.date_bounds(_clean_written(spark, tables_dir))


def date_dim_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free calendar over the written corpus's valid dates."""
    return dimensions.date_dim_observed(_clean_written(spark, tables_dir))


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported party dimension merged with the corpus's new party names."""
    party = _wh(spark, tables_dir)["party"]
    names = _clean_written(spark, tables_dir).select(F.col("party_name").alias("name"))
    return dimensions.insert_if_absent(party, names, "name")


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A generated speech key per corpus row, pinned once so every use sees the same key."""
    corpus = _written_corpus(spark, tables_dir).select("row_id")
    keyed = with_speech_keys(corpus, "speech_key", source_col=None)
    return pin(keyed, work_dir(spark, "speech-keys")).select("row_id", "speech_key")


def load_summary_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts a raw-profile load of the written corpus reports."""
    return load.load_summary(_clean_written(spark, tables_dir), RAW)


def corpus_reports_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve reports of the written corpus as if loaded under the raw profile."""
    return reports.corpus_report_suite(_clean_written(spark, tables_dir))


# Corpus steps of the proportional profile.

def typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed corpus narrowed to row_id and the nine columns loads use."""
    return conform_columns(_typed_corpus(spark, tables_dir))


def score_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed speech's score total and how many scores are missing."""
    corpus = _typed_corpus(spark, tables_dir)
    return corpus.select("row_id", scores.score_total(EMOTIONS).alias("total"),
                         scores.missing_score_count(EMOTIONS).alias("missing_scores"))


def zero_total_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed speeches whose score total is exactly zero."""
    return _clean_typed(spark, tables_dir).filter(F.col("total") == 0).select("row_id", "all_missing")


def normalize_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed speech's scores as shares of their total."""
    return _clean_typed(spark, tables_dir).select("row_id", *EMOTIONS)


def scores_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored score rows of the proportional profile: one per input row, in single precision."""
    clean = _clean_typed(spark, tables_dir)
    return clean.select("row_id", *stored_scores(clean))


def skipped_rows_proportional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows a proportional-profile load skips, with the reason."""
    return rejected_rows(_clean_typed(spark, tables_dir)).withColumnRenamed("reject_reason", "reason")


def load_summary_proportional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts a proportional-profile load of the typed corpus reports."""
    return load.load_summary(_clean_typed(spark, tables_dir), PROPORTIONAL)


def corpus_reports_proportional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve reports of the typed corpus as if loaded under the proportional profile."""
    return reports.corpus_report_suite(_clean_typed(spark, tables_dir))


def load_proportional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the typed corpus into a new warehouse and return its speeches, read back."""
    target = work_dir(spark, "warehouse-proportional")
    result = load.load_proportional(spark, f"{tables_dir.rstrip('/')}/speeches_typed.parquet", target)
    return load.loaded_speeches(result.tables(spark))


# Trends and comparisons.

def party_emotion_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's emotions as a 30-day moving average over the written corpus's calendar."""
    return trends.party_emotion_trend(_clean_written(spark, tables_dir))


def party_switch_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speakers' mean emotion shares before and after each change of party."""
    return trends.party_switch_tone(_clean_typed(spark, tables_dir))


def compare_load_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the written and the typed corpus agree on who shows most of each emotion."""
    return trends.compare_profiles(_clean_written(spark, tables_dir), _clean_typed(spark, tables_dir))


def word_emotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word of the typed corpus, the mean emotion shares of the speeches that use it."""
    return trends.word_emotions(_typed_corpus(spark, tables_dir))


def merge_speaker_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse's speakers with different spellings of one name merged, and their speech counts."""
    return merge_speakers.merge_speaker_variants(_wh(spark, tables_dir), work_dir(spark, "merged-speakers"))


def party_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which party each speaker of the written corpus belonged to and when; every speech's period is written to a table."""
    return membership.trace_membership(_clean_written(spark, tables_dir), work_dir(spark, "speech-periods"))


def load_partyless_speeches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the written corpus together with the speeches that only lack a party, and return those."""
    return membership.load_with_found_parties(spark, _written_corpus(spark, tables_dir), work_dir(spark, "warehouse-found-parties"))


def tone_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which each party's tone changed, and its tone between them."""
    return breaks.tone_breaks(_clean_typed(spark, tables_dir))


def similar_speakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every speaker of the typed corpus the five others closest in tone."""
    return speakers.similar_speakers(_clean_typed(spark, tables_dir))


def misspelt_speakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of speaker names in the written corpus that differ by one character."""
    return speakers.misspelt_speakers(_written_corpus(spark, tables_dir))


def ranking_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speakers of the ten emotion rankings and how sure their places are."""
    return confidence.ranking_confidence(_wh(spark, tables_dir))


def repair_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mended copy of the warehouse, whose speeches are returned with their scores."""
    return repair.repair_warehouse(_wh(spark, tables_dir), work_dir(spark, "warehouse-repaired"))


# Estimates.

def score_unscored_speeches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated scores of typed speeches without any, and of every tenth, which isn't learned from."""
    return estimates.estimate_scores(_typed_corpus(spark, tables_dir), F.pmod("row_id", F.lit(10)) != 0)


def approx_top_speakers_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated ten most active speakers, in one bounded-memory pass."""
    return sketches.approx_top_speakers(_wh(spark, tables_dir))


def approx_distinct_speakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct speakers per party and overall."""
    return sketches.approx_distinct_speakers(_clean_written(spark, tables_dir))


# Incremental refresh of the activity ranking.

def incremental_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most active speakers after adding the corpus's accepted rows to the warehouse's counts.

    Counts are stored per batch (the warehouse's own speeches form the first
    batch), so refreshing after a batch reads only the small stored counts.
    """
    store = work_dir(spark, "speaker-counts")
    incremental.record_batch_counts(reports.speech_counts_by_speaker(_wh(spark, tables_dir)), store, "warehouse")
    accepted = accepted_rows(_clean_written(spark, tables_dir))
    batch_counts = accepted.groupBy("speaker_name", "party_name").agg(F.count(F.lit(1)).alias("speech_count"))
    incremental.record_batch_counts(batch_counts, store, "speeches_csv")
    return top_k(incremental.stored_counts(spark, store), "speech_count")
