"""Dimension building, surrogate keys and insert-if-absent against brute-force versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from oratio.operators.dimensions import insert_if_absent
from oratio.operators.keys import assign_dense_ids
from oratio.plans import jobs
from oratio.schema import MISSING_TOKENS


def _names(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_dense_ids_are_consecutive_and_deterministic(spark):
    keys = spark.createDataFrame([(f"k{i:03d}",) for i in range(257)], "name string")
    first = {r.name: r.id for r in assign_dense_ids(keys, ["name"], start=5, buckets=7).collect()}
    again = {r.name: r.id for r in assign_dense_ids(keys.repartition(3), ["name"], start=5, buckets=7).collect()}
    assert sorted(first.values()) == list(range(5, 5 + 257))
    assert first == again


def test_party_and_politician_dims_match_brute_force(spark, odd_dir):
    corpus = spark.read.parquet(f"{odd_dir}/speeches_csv.parquet").collect()

    def present(v):
        return v is not None and v not in MISSING_TOKENS

    parties = {r.Speaker_party_name for r in corpus if present(r.Speaker_party_name)}
    pairs = {(r.Speaker_name, r.Speaker_party_name) for r in corpus
             if present(r.Speaker_name) and present(r.Speaker_party_name)}
    party = jobs.party_dim(spark, odd_dir).collect()
    politician = jobs.politician_dim(spark, odd_dir).collect()
    assert {r.name for r in party} == parties and len(party) == len(parties)
    assert len({r.id for r in party}) == len(party)
    assert {(r.name, r.party_name) for r in politician} == pairs and len(politician) == len(pairs)
    assert len({r.id for r in politician}) == len(politician) and all(r.id is not None for r in politician)


def test_insert_if_absent_adds_only_new_names_once(spark, odd_dir):
    merged = jobs.insert_if_absent(spark, odd_dir)
    existing = spark.read.parquet(f"{odd_dir}/wh_party.parquet")
    old = merged.filter(~F.col("is_new"))
    new = merged.filter(F.col("is_new"))
    assert sorted(map(tuple, old.select("id", "name").collect())) == sorted(map(tuple, existing.collect()))
    top = existing.agg(F.max("id")).first()[0]
    new_rows = new.collect()
    assert all(r.id > top for r in new_rows) and len({r.id for r in new_rows}) == len(new_rows)
    assert not set(r.name for r in new_rows) & set(_names(existing, "name"))
    again = insert_if_absent(merged.drop("is_new"), merged.select("name"), "name")
    assert again.filter(F.col("is_new")).count() == 0


def test_surrogate_keys_unique_and_stable(spark, odd_dir):
    keys = jobs.surrogate_keys(spark, odd_dir)
    first = {r.row_id: r.speech_key for r in keys.collect()}
    second = {r.row_id: r.speech_key for r in keys.collect()}
    total = spark.read.parquet(f"{odd_dir}/speeches_csv.parquet").count()
    assert first == second and len(first) == total and len(set(first.values())) == total


def test_observed_calendar_has_no_gaps(spark, odd_dir):
    cal = jobs.date_dim_observed(spark, odd_dir)
    stats = cal.agg(F.min("date").alias("lo"), F.max("date").alias("hi"), F.count("*").alias("n"),
                    F.min("id").alias("first"), F.max("id").alias("last")).first()
    assert stats.n == (stats.hi - stats.lo).days + 1 == stats.last and stats.first == 1
