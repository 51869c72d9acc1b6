"""Building the party, politician and calendar dimensions.

Dimensions are built from **all** clean rows, including rows a load later
rejects, exactly as the original loaders fill them before inserting
speeches. Names are compared exactly: no trimming, case or Unicode folding,
so 'X' and 'X ' are two parties and a speaker under two parties is two
politicians.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.functions.dates import date_parts
from oratio.operators.keys import assign_dense_ids
from oratio.schema import CALENDAR_END, CALENDAR_START


def distinct_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """Distinct combinations of ``columns`` in which every value is present."""
    return rows.select(*columns).dropna().distinct()


def party_dim(clean: DataFrame) -> DataFrame:
    """Every distinct non-missing party name, with a dense id."""
    names = distinct_keys(clean, "party_name").withColumnRenamed("party_name", "name")
    return assign_dense_ids(names, ["name"]).select("id", "name")


def politician_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (speaker name, party name) pairs with both present."""
    return distinct_keys(clean, "speaker_name", "party_name")


def politician_dim(clean: DataFrame, party: DataFrame) -> DataFrame:
    """Every distinct (name, party) pair with both present, with a dense id and the party's id."""
    pairs = politician_pairs(clean).join(
        party.select(F.col("name").alias("party_name"), F.col("id").alias("party")), "party_name"
    )
    return assign_dense_ids(pairs.select(F.col("speaker_name").alias("name"), "party"), ["name", "party"]).select(
        "id", "name", "party"
    )


def date_bounds(clean: DataFrame, lo: str = "speech_date", hi: str = "speech_date") -> DataFrame:
    """One row: the earliest and latest valid date of all rows (both NULL if none)."""
    return clean.agg(F.min(lo).alias("min_date"), F.max(hi).alias("max_date"))


def generate_calendar(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every day from ``lo`` to ``hi`` of each bounds row, both included; none if lo > hi.

    The number of days is bounded by the date range, not by the data.
    """
    days = F.when(F.col(lo) <= F.col(hi), F.sequence(F.col(lo), F.col(hi)))
    return bounds.select(F.col(lo), F.explode(days).alias("date"))


def _date_dim(calendar: DataFrame) -> DataFrame:
    day, month, year = date_parts(F.col("date"))
    return calendar.select(
        (F.datediff(F.col("date"), F.col("lo")) + 1).cast("long").alias("id"),
        "date",
        day.alias("day"),
        month.alias("month"),
        year.alias("year"),
    )


def date_dim_observed(clean: DataFrame, lo: str = "speech_date", hi: str = "speech_date",
                      default_start: dt.date = CALENDAR_START, default_end: dt.date = CALENDAR_END) -> DataFrame:
    """A gap-free calendar from the earliest to the latest valid date; id 1 is the first day.

    ``lo`` and ``hi`` name the columns holding each row's first and last day
    (the same column for corpus rows). A corpus with no valid date gets the
    default range.
    """
    bounds = date_bounds(clean, lo, hi).select(
        F.coalesce(F.col("min_date"), F.lit(default_start)).alias("lo"),
        F.coalesce(F.col("max_date"), F.lit(default_end)).alias("hi"),
    )
    return _date_dim(generate_calendar(bounds))


def date_dim_fixed(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar from ``start`` to ``end`` whatever the input; id 1 is ``start``."""
    bounds = spark.range(1).select(F.lit(start).alias("lo"), F.lit(end).alias("hi"))
    return _date_dim(generate_calendar(bounds))


def max_id(dim: DataFrame, id_col: str = "id") -> int:
    """The largest id of a dimension, 0 when empty (one scalar to the driver)."""
    value = dim.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def insert_if_absent(dim: DataFrame, candidates: DataFrame, key: str = "name",
                     start: int | Column | None = None) -> DataFrame:
    """Existing rows unchanged (``is_new`` false) plus candidate keys not yet present.

    New rows get ids above the current maximum, so existing ids never change.
    Keys compare exactly; running the merge on its own output adds nothing.
    """
    new_keys = (
        candidates.select(key).dropna().distinct()
        .join(dim.select(key).dropna().distinct(), key, "left_anti")
    )
    first_new = max_id(dim) + 1 if start is None else start
    added = assign_dense_ids(new_keys, [key], start=first_new)
    other = [c for c in dim.columns if c not in ("id", key)]
    added = added.select("id", key, *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in other])
    return (
        dim.select("id", key, *other).withColumn("is_new", F.lit(False))
        .unionByName(added.withColumn("is_new", F.lit(True)))
    )
