"""How far the places in the emotion rankings are due to chance: a bootstrap in one pass over the speeches.

Instead of drawing whole tables anew, every speech is taken a random number of times, which
follows the Poisson distribution with mean 1. Speeches of one speaker with the same score are drawn together, so the work
grows with the number of different scores per speaker. Each task keeps the best speakers of every
drawing only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oratio.operators.aggregates import GROUP
from oratio.operators.keys import pin
from oratio.operators.ranking import tie_break
from oratio.plans.reports import scored_speeches
from oratio.schema import EMOTIONS, TOP_K
from oratio.session import work_dir

DRAWINGS = 2000
#: The outer points of a mean need more drawings than a place does, but only for the speakers in the reports.
MORE_FOR_BOUNDS = 10
#: Speakers whose drawings one task holds.
SPEAKERS_PER_TASK = 1000
#: Random numbers drawn at once.
BLOCK = 4_000_000
LOW, HIGH = 0.025, 0.975


def drawn_means(speaker: np.ndarray, score: np.ndarray, speeches: np.ndarray, drawings: int, seed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The speakers and their mean score in each drawing, NaN where none of their speeches was drawn.

    The arrays list how often each speaker has each score and are sorted by speaker. The same ``seed`` gives the same means.
    """
    begin = np.flatnonzero(np.diff(speaker, prepend=speaker[0] - 1))
    random = np.random.default_rng(seed)
    means = np.empty((len(begin), drawings))
    step = max(1, BLOCK // len(speaker))
    for first in range(0, drawings, step):
        times = random.poisson(speeches[:, None], (len(speaker), min(step, drawings - first)))
        drawn = np.add.reduceat(times, begin)
        total = np.add.reduceat(times * score[:, None], begin)
        means[:, first : first + step] = np.where(drawn > 0, total / np.maximum(drawn, 1), np.nan)
    return speaker[begin], np.round(means, 12)


def _sorted_columns(table: pa.Table) -> list[np.ndarray]:
    table = table.sort_by([("speaker", "ascending"), ("score", "ascending")])
    return [table[c].to_numpy() for c in ("speaker", "score", "speeches")]


def ranking_confidence(wh: dict[str, DataFrame], drawings: int = DRAWINGS, k: int = TOP_K) -> DataFrame:
    """The ``k`` speakers with the highest and lowest mean of each emotion, and how sure their place is.

    ``top_ten_share`` is the share of drawings in which the speaker is among the report's ``k``; ``low`` and ``high``
    enclose the speaker's mean in 95 percent of drawings, and are NULL for a single speech. NULL and NaN scores
    don't count. Reruns give the same rows.
    """
    spark = next(iter(wh.values())).sparkSession
    folder = work_dir(spark, "ranking-confidence")
    entries = F.explode(F.array(*[F.struct(F.lit(i).alias("emotion"), F.col(e).cast("double").alias("score")) for i, e in enumerate(EMOTIONS)]))
    scores = scored_speeches(wh).select(*GROUP, entries.alias("_e")).select(*GROUP, "_e.*").where("score IS NOT NULL AND NOT isnan(score)")
    scores = pin(scores.groupBy(*GROUP, "emotion", "score").agg(F.count(F.lit(1)).alias("speeches")), f"{folder}/scores")
    # Numbers in the order of names, which break ties. One row per speaker.
    names = pin(scores.select(*GROUP).distinct().withColumn("speaker", F.row_number().over(Window.orderBy(*tie_break())).cast("long")), f"{folder}/names")
    same = [F.col(f"s.{g}").eqNullSafe(F.col(f"n.{g}")) for g in GROUP]
    scores = scores.alias("s").join(names.alias("n"), same[0] & same[1]).select("speaker", "emotion", "score", "speeches")

    means = scores.groupBy("emotion", "speaker").agg((F.sum(F.col("score") * F.col("speeches")) / F.sum("speeches")).alias("value"), F.sum("speeches").alias("speeches"))
    sides = means.withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1))))
    best = Window.partitionBy("emotion", "sign").orderBy(F.col("value") * F.col("sign"), "speaker")
    ranked = pin(sides.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), f"{folder}/ranked")

    def leaders(key: tuple, table: pa.Table) -> pa.Table:
        speakers, drawn = drawn_means(*_sorted_columns(table), drawings, [key[0].as_py(), key[1].as_py()])
        found = []
        for sign in (1, -1):
            values = np.where(np.isnan(drawn), np.inf, sign * drawn)
            for n, order in enumerate(np.argsort(values, axis=0, kind="stable")[:k].T):
                held = [{"value": values[i, n], "speaker": speakers[i]} for i in order if values[i, n] < np.inf]
                found.append((key[0].as_py(), sign, n, held))
        kind = pa.list_(pa.struct([("value", pa.float64()), ("speaker", pa.int64())]))
        columns = zip(*found, strict=True)
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), kind), strict=True)], ["emotion", "sign", "drawing", "leaders"])

    tasks = F.pmod(F.xxhash64("speaker"), F.lit(names.count() // SPEAKERS_PER_TASK + 1)).alias("task")
    led = scores.select("*", tasks).groupBy("emotion", "task").applyInArrow(leaders, "emotion int, sign int, drawing int, leaders array<struct<value: double, speaker: long>>")
    drawn = led.groupBy("emotion", "sign", "drawing").agg(F.slice(F.sort_array(F.flatten(F.collect_list("leaders"))), 1, k).alias("leaders"))
    shares = drawn.select("emotion", "sign", F.explode("leaders.speaker").alias("speaker")).groupBy("emotion", "sign", "speaker").agg((F.count(F.lit(1)) / drawings).alias("top_ten_share"))

    def bounds(key: tuple, table: pa.Table) -> pa.Table:
        _, drawn = drawn_means(*_sorted_columns(table), drawings * MORE_FOR_BOUNDS, [key[0].as_py(), key[1].as_py(), 1])
        low, high = np.nanquantile(drawn[0], [LOW, HIGH])
        return pa.table({"emotion": [key[0].as_py()], "speaker": [key[1].as_py()], "low": [low], "high": [high]}, pa.schema([("emotion", pa.int32()), ("speaker", pa.int64()), ("low", pa.float64()), ("high", pa.float64())]))

    several = ranked.where("speeches > 1").select("emotion", "speaker").distinct()
    spread = scores.join(several, ["emotion", "speaker"]).groupBy("emotion", "speaker").applyInArrow(bounds, "emotion int, speaker long, low double, high double")
    report = F.concat(F.when(F.col("sign") == 1, "lowest_").otherwise("highest_"), F.get(F.lit(list(EMOTIONS)), "emotion")).alias("report")
    return (
        ranked.join(shares, ["emotion", "sign", "speaker"], "left").join(spread, ["emotion", "speaker"], "left").join(names, "speaker")
        .select(report, "rank", *GROUP, "speeches", "value", F.coalesce("top_ten_share", F.lit(0.0)).alias("top_ten_share"), "low", "high")
    )
