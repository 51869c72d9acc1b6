"""Speakers who resemble each other: in the tone of their speeches, or in the spelling of their names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oratio.functions.missing import is_missing
from oratio.operators.aggregates import GROUP
from oratio.operators.classify import accepted_rows
from oratio.operators.keys import pin
from oratio.schema import EMOTIONS, SPEAKER
from oratio.session import work_dir

NEIGHBOURS = 5
#: Tones that are compared in one task. More are split by their values.
REGION_TONES = 2_000
#: Distances worked out at a time.
DISTANCES = 1_000_000
#: Distances are rounded to so many decimals.
DECIMALS = 9


def speaker_tones(clean: DataFrame) -> DataFrame:
    """Each speaker's mean scores over accepted rows without a NaN."""
    known = ~F.greatest(*[F.isnan(e) for e in EMOTIONS])
    return accepted_rows(clean).where(known).groupBy(*GROUP).agg(*[(F.avg(e) + F.lit(0.0)).alias(e) for e in EMOTIONS])


def _in_regions(points: DataFrame, folder: str) -> DataFrame:
    """``points`` with the ``region`` of each: those of over ``REGION_TONES`` points are halved along their widest emotion, again and again."""
    split, n = points.withColumn("region", F.lit(0).cast("long")), 0
    while True:
        split = pin(split, f"{folder}/regions-{n}")
        # Where the median is also the largest value, the middle parts the rest from it.
        ways = []
        for i, e in enumerate(EMOTIONS):
            low, high, middle = F.min(e), F.max(e), F.percentile_approx(e, 0.5)
            cut = F.when(middle < high, middle).otherwise((low + high) / 2)
            ways.append(F.struct((high - low).alias("span"), F.lit(i).alias("at"), cut.alias("cut"), high.alias("high")))
        widest = split.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.array_max(F.array(*ways)).alias("way"))
        large = pin(widest.where((F.col("n") > REGION_TONES) & (F.col("way.cut") < F.col("way.high"))).select("region", "way"), f"{folder}/large-{n}")
        if large.isEmpty():
            return split
        above = F.array(*EMOTIONS)[F.col("way.at")] > F.col("way.cut")
        half = F.when(F.col("way").isNull(), F.col("region")).otherwise(F.xxhash64("region", above))  # equal hashes would only join regions
        split, n = split.join(large, "region", "left").withColumn("region", half).drop("way"), n + 1


def _closest(asked: np.ndarray, tones: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some of ``asked`` at a time, the places of the ``k`` closest ``tones`` and their distances. Of equal distances the first counts."""
    rows = max(1, DISTANCES // max(1, len(tones)))
    for start in range(0, len(asked), rows):
        squares = np.zeros((len(asked[start : start + rows]), len(tones)))
        for own, other in zip(asked[start : start + rows].T, tones.T, strict=True):
            squares += (own[:, None] - other) ** 2
        distances = np.floor(np.sqrt(squares) * 10**DECIMALS + 0.5) / 10**DECIMALS
        places = np.argsort(distances, axis=1, kind="stable")[:, :k]
        yield places, np.take_along_axis(distances, places, axis=1)


def _tones(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[e].to_numpy() for e in EMOTIONS])


def _nearest(points: DataFrame, k: int, folder: str) -> DataFrame:
    """For each tone of ``points`` the ``k`` closest named speakers, by ``place``.

    The ``k`` closest in a tone's own region tell how far away others can be at most. Only regions within that reach are searched.
    """
    regions = _in_regions(points, folder)
    tone = ", ".join(f"{e} double" for e in EMOTIONS)

    def reach(table: pa.Table) -> pa.Table:
        asked = np.unique(_tones(table), axis=0)
        far = [d[:, -1] if d.shape[1] == k else np.full(len(d), np.inf) for _, d in _closest(asked, _tones(table), k)]
        return pa.table([*asked.T, np.concatenate(far)], [*EMOTIONS, "far"])

    def search(asked: pa.Table, table: pa.Table) -> pa.Table:
        table = table.sort_by([(g, "ascending") for g in GROUP])
        own, found = _tones(asked), list(_closest(_tones(asked), _tones(table), k))
        places = np.concatenate([p for p, _ in found]) if found else np.empty((0, 0), np.int64)
        others = table.select(GROUP).take(pa.array(places.ravel()))
        distances = np.concatenate([d.ravel() for _, d in found]) if found else np.empty(0)
        return pa.table([*np.repeat(own, places.shape[1], axis=0).T, distances, *others.columns], [*EMOTIONS, "distance", *[f"other_{g}" for g in GROUP]])

    # The regions are small but take long to compare, so they are spread by number instead of by size.
    tasks = regions.count() // REGION_TONES + 1
    spread = regions.repartition(tasks, "region")
    asked = pin(spread.groupBy("region").applyInArrow(reach, f"{tone}, far double"), f"{folder}/asked")
    bounds = regions.groupBy("region").agg(*[f(e).alias(f"{name}_{e}") for e in EMOTIONS for name, f in (("low", F.min), ("high", F.max))])
    gaps = [F.greatest(F.col(f"low_{e}") - F.col(e), F.col(e) - F.col(f"high_{e}"), F.lit(0.0)) for e in EMOTIONS]
    within = F.sqrt(sum((g * g for g in gaps), F.lit(0.0))) <= F.col("far") * (1 + 1e-9) + 2 * 10**-DECIMALS
    reached = asked.join(F.broadcast(bounds), within).select("region", *EMOTIONS)  # bounds: one row for many speakers
    names = ", ".join(f"other_{g} string" for g in GROUP)
    reached = pin(reached, f"{folder}/reached").repartition(tasks, "region")
    found = reached.groupBy("region").cogroup(spread.groupBy("region")).applyInArrow(search, f"{tone}, distance double, {names}")
    order = Window.partitionBy(*EMOTIONS).orderBy("distance", *[f"other_{g}" for g in GROUP])
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def similar_speakers(clean: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``speaker_name, party_name, rank, other_speaker_name, other_party_name, distance``: each speaker's ``k`` closest others by tone.

    Equal distances are ordered by name. Speakers are looked up in regions of similar tones instead of in pairs, and no task
    holds more than one region. Of speakers with the same tone only the first ``k + 1`` by name can be anyone's neighbours, so a tone that many share costs no more.
    """
    folder = work_dir(clean.sparkSession, "speaker-tones")
    tones = pin(speaker_tones(clean), f"{folder}/tones")
    alike = Window.partitionBy(*EMOTIONS).orderBy(*GROUP)
    points = tones.withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= k + 1).drop("_n")
    found = pin(_nearest(points, k + 1, folder), f"{folder}/nearest")
    others = tones.join(found, list(EMOTIONS)).where(~((F.col("speaker_name") == F.col("other_speaker_name")) & (F.col("party_name") == F.col("other_party_name"))))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy("place")).alias("rank")
    return others.select(*GROUP, rank, "other_speaker_name", "other_party_name", "distance").where(F.col("rank") <= k)


def misspelt_speakers(corpus: DataFrame) -> DataFrame:
    """``rare_name, rare_rows, common_name, common_rows``: pairs of speaker names that differ by one character.

    The names are those of all rows, taken as written. Every name is listed without each of its characters
    in turn. Two names of equal length match if they agree without the character at the same place, and a shorter one if it
    equals a longer one without some character. So all pairs are found by equality joins, and no names are compared in pairs.
    """
    names = corpus.where(~is_missing(SPEAKER)).groupBy(F.col(SPEAKER).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    names = pin(names, work_dir(corpus.sparkSession, "speaker-names"))
    without = names.where("length(name) > 0").withColumn("at", F.explode(F.expr("sequence(1, length(name))")))
    without = without.withColumn("rest", F.expr("concat(left(name, at - 1), substring(name, at + 1))"))
    other = without.select("at", "rest", F.col("name").alias("other"), F.col("rows").alias("other_rows"))
    replaced = without.join(other, ["at", "rest"]).where("name < other").select("name", "rows", "other", "other_rows")
    shorter = names.select(F.col("name").alias("rest"), F.col("rows").alias("other_rows"))
    removed = without.join(shorter, "rest").select("name", "rows", F.col("rest").alias("other"), "other_rows").distinct()
    pairs = replaced.union(removed).select(F.struct("rows", "name").alias("a"), F.struct(F.col("other_rows").alias("rows"), F.col("other").alias("name")).alias("b"))
    # Of equally frequent names the later one counts as the rare one.
    first_is_rare = (F.col("a.rows") < F.col("b.rows")) | (F.col("a.rows") == F.col("b.rows")) & (F.col("a.name") > F.col("b.name"))
    rare, common = F.when(first_is_rare, F.col("a")).otherwise(F.col("b")), F.when(first_is_rare, F.col("b")).otherwise(F.col("a"))
    return pairs.select(rare.alias("r"), common.alias("c")).selectExpr("r.name AS rare_name", "r.rows AS rare_rows", "c.name AS common_name", "c.rows AS common_rows")
