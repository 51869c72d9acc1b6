"""Which party each speaker belonged to and when, and speeches that only lack the party.

A speaker's day belongs to the party with most of the speaker's speeches on it. A period is an
unbroken run of such days. All of it is worked out on one row per speaker, party and day, so a
speaker who gives a third of all speeches has no more rows than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oratio.operators.classify import accepted_rows
from oratio.operators.keys import pin
from oratio.plans.incremental import append_clean
from oratio.plans.load import clean_corpus, load_corpus
from oratio.schema import RAW
from oratio.session import work_dir
from oratio.sources.warehouse import read_rejects, write_table

#: Name of the appended batch, and of the table beside the warehouse's own, that hold recovered speeches.
RECOVERED = "recovered"


def party_periods(clean: DataFrame) -> DataFrame:
    """``speaker_name, party_name, first_day, last_day, speeches``: one row per speaker and period.

    Only accepted rows count, and blanks around names don't. Of parties with equally many speeches on a
    day the first by name has it. ``speeches`` are all the speaker's on the period's days. A return to an earlier party
    opens a new period, days without a speech end none.
    """
    rows = accepted_rows(clean).select(F.trim("speaker_name").alias("speaker_name"), F.trim("party_name").alias("party_name"), "speech_date")
    by_party = rows.groupBy("speaker_name", "speech_date", "party_name").agg(F.count(F.lit(1)).alias("n"))
    days = by_party.groupBy("speaker_name", "speech_date").agg(
        F.min(F.struct(-F.col("n"), "party_name")).getField("party_name").alias("party_name"), F.sum("n").alias("n")
    )
    in_order = Window.partitionBy("speaker_name").orderBy("speech_date")
    changed = F.coalesce(F.col("party_name") != F.lag("party_name").over(in_order), F.lit(True))
    return (
        days.withColumn("_changed", changed.cast("int"))
        .withColumn("_period", F.sum("_changed").over(in_order))
        .groupBy("speaker_name", "party_name", "_period")
        .agg(F.min("speech_date").alias("first_day"), F.max("speech_date").alias("last_day"), F.sum("n").alias("speeches"))
        .drop("_period")
    )


def speech_periods(clean: DataFrame, periods: DataFrame) -> DataFrame:
    """``row_id, first_day``: every accepted speech with the period that holds its day."""
    speeches = accepted_rows(clean).select("row_id", F.trim("speaker_name").alias("speaker_name"), "speech_date")
    own = F.col("speech_date").between(F.col("first_day"), F.col("last_day"))
    return speeches.join(periods.select("speaker_name", "first_day", "last_day"), "speaker_name").where(own).select("row_id", "first_day")


def trace_membership(clean: DataFrame, mapping_path: str) -> DataFrame:
    """The periods; every speech's ``row_id`` and ``first_day`` are written to ``mapping_path``."""
    periods = pin(party_periods(clean), work_dir(clean.sparkSession, "party-periods"))
    speech_periods(clean, periods).write.mode("overwrite").parquet(mapping_path)
    return periods


def only_party_missing(clean: DataFrame) -> Column:
    """Whether a row of :func:`~oratio.operators.classify.classify_written` is rejected for nothing but its missing party."""
    present = F.col("speaker_name").isNotNull() & F.col("party_name").isNull() & (F.col("date_status") == "ok")
    return present & ~F.col("has_bad_score") & (F.col("reject_reason") == "missing_field")


def find_parties(clean: DataFrame, periods: DataFrame) -> DataFrame:
    """The clean rows that only lack a party, with that of their speaker at the time and ``inside_period``.

    That is the latest period begun by then, or else the speaker's first one. ``inside_period`` is false
    where its last speech came earlier, or its first one later. Both are NULL for a speaker without any period.
    """
    known = periods.groupBy(F.col("speaker_name").alias("_speaker")).agg(F.sort_array(F.collect_list(F.struct("first_day", "last_day", "party_name"))).alias("_periods"))
    rows = clean.where(only_party_missing(clean)).drop("party_name").join(known, F.trim("speaker_name") == F.col("_speaker"), "left")
    begun = F.expr("filter(_periods, p -> p.first_day <= speech_date)")
    period = rows.withColumn("_period", F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("_periods", F.lit(1))))
    inside = F.col("speech_date").between(F.col("_period.first_day"), F.col("_period.last_day"))
    return period.withColumns({"party_name": F.col("_period.party_name"), "inside_period": inside}).drop("_speaker", "_periods", "_period")


def load_with_found_parties(spark: SparkSession, corpus: DataFrame, warehouse_dir: str) -> DataFrame:
    """Load a written corpus and add the speeches that only lack a party, each with that of its speaker at the time.

    Returns ``row_id, speaker_name, speech_date, party_name, inside_period`` for every such speech. Those
    that found a party lie in the warehouse as a batch of their own, named ``recovered``, and their ``row_id`` and
    ``inside_period`` in a table of that name. The others stay among the rejects. ``corpus`` needs a unique ``row_id``.
    """
    load_corpus(spark, corpus, warehouse_dir, RAW)
    clean = clean_corpus(corpus, RAW)
    periods = pin(party_periods(clean), work_dir(spark, "party-periods"))
    found = pin(find_parties(clean, periods), work_dir(spark, "found-parties"))
    recovered = found.where("party_name IS NOT NULL")
    append_clean(spark, recovered.withColumn("reject_reason", F.lit(None).cast("string")), warehouse_dir, RAW, RECOVERED, key_offset=0)
    recovered.select("row_id", "inside_period").write.mode("overwrite").parquet(f"{warehouse_dir.rstrip('/')}/{RECOVERED}")
    rejects = read_rejects(spark, warehouse_dir).join(recovered.select("row_id"), "row_id", "left_anti")
    write_table(pin(rejects, work_dir(spark, "rejects")), warehouse_dir, "rejects")
    return found.select("row_id", "speaker_name", "speech_date", "party_name", "inside_period")
