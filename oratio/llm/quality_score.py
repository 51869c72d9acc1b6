"""Score documents' quality from pairwise preferences.

A Bradley-Terry model: that one document is preferred to another has a chance that
grows with the difference of their scores. Scores are weighted sums of a text's
statistics, so the weights follow from a logistic loss on the differences of
statistics between a good and a bad document. All pairs of labelled documents count:
documents of one label and nearly the same score enter the loss as one sum, so no pair
is listed. A quantile of the scores parts good from bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.llm.common import read_table, staged
from oratio.llm.language_id import held_out
from oratio.llm.text_stats import RATIOS, add_text_stats

#: Score given to the quantile that parts good from bad.
GOOD = 0.7
PENALTY = 1e-3
#: Steps of Newton's method at most, and the change of a weight below which it ends.
STEPS, SETTLED = 50, 1e-3
#: Slices of equal width into which scores are sorted to sum up pairs.
SLICES = 1000


@dataclass(frozen=True)
class QualityModel:
    """Weights for the ratios' square roots, each capped at ``caps``; ``cut`` is the score that maps to ``GOOD``."""

    weights: tuple[float, ...]
    caps: tuple[float, ...]
    cut: float
    spread: float

    def score(self, stats: Column) -> Column:
        total = F.lit(0.0)
        for ratio, weight, cap in zip(RATIOS, self.weights, self.caps, strict=True):
            total = total + F.least(F.sqrt(stats[ratio]), F.lit(cap)) * weight
        return 1 / (1 + F.exp(-((total - self.cut) / self.spread + float(np.log(GOOD / (1 - GOOD))))))


def _with_stats(docs: DataFrame) -> DataFrame:
    return docs if "_stats" in docs.columns else add_text_stats(docs)


def _weighted(x: list[Column], weights: np.ndarray) -> Column:
    return sum((c * float(w) for c, w in zip(x, weights, strict=True)), F.lit(0.0))


def _pair_loss(labelled: DataFrame, x: list[Column], weights: np.ndarray, most: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over all pairs of a good and a bad document, with its gradient and curvature.

    ``x`` lies between 0 and ``most``, which bounds the scores and so the slices.
    """
    k = len(x)
    low, high = np.minimum(weights * most, 0).sum(), np.maximum(weights * most, 0).sum()
    place = F.floor((_weighted(x, weights) - float(low)) * float(SLICES / max(high - low, 1e-9))).alias("slice")
    upper = np.triu_indices(k)
    sums = [F.sum(c) for c in x] + [F.sum(x[i] * x[j]) for i, j in zip(*upper, strict=True)]
    rows = np.array(labelled.groupBy("good", place).agg(F.count(F.lit(1)), *sums).drop("slice").collect(), dtype=float)  # two for each slice at most
    good, bad = rows[rows[:, 0] == 1, 1:], rows[rows[:, 0] == 0, 1:]
    margin = (good[:, 1 : k + 1] @ weights / good[:, 0])[:, None] - bad[:, 1 : k + 1] @ weights / bad[:, 0]
    pairs = good[:, 0].sum() * bad[:, 0].sum()
    doubt = np.exp(-np.logaddexp(0, margin))
    loss = good[:, 0] @ np.logaddexp(0, -margin) @ bad[:, 0] / pairs + PENALTY / 2 * weights @ weights
    gradient = (bad[:, 0] @ doubt.T @ good[:, 1 : k + 1] - good[:, 0] @ doubt @ bad[:, 1 : k + 1]) / -pairs + PENALTY * weights
    unsure = doubt * (1 - doubt)
    squares, curvature = (unsure @ bad[:, 0]) @ good[:, k + 1 :] + (good[:, 0] @ unsure) @ bad[:, k + 1 :], np.zeros((k, k))
    curvature[upper] = squares
    curvature = curvature + np.triu(curvature, 1).T
    mixed = good[:, 1 : k + 1].T @ unsure @ bad[:, 1 : k + 1]
    return float(loss), gradient, (curvature - mixed - mixed.T) / pairs + PENALTY * np.eye(k)


def _preferences(labelled: DataFrame, x: list[Column], most: np.ndarray) -> np.ndarray:
    """The weights with the smallest loss, by Newton's method; a step that makes the loss grow is halved."""
    weights = np.zeros(len(x))
    loss, gradient, curvature = _pair_loss(labelled, x, weights, most)
    step = -np.linalg.solve(curvature, gradient)
    for _ in range(STEPS):
        if np.abs(step).max() < SETTLED:
            break
        tried = _pair_loss(labelled, x, weights + step, most)
        if tried[0] > loss:
            step = step / 2
            continue
        weights, (loss, gradient, curvature) = weights + step, tried
        step = -np.linalg.solve(curvature, gradient)
    return weights


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (``doc_id, quality``). Without labels of both kinds every document scores ``GOOD``.

    Texts are measured unless ``docs`` has their ``_stats`` already.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).cast("int").alias("good"))
    measured = _with_stats(docs).select("doc_id", *[F.sqrt(F.col("_stats")[r]).alias(r) for r in RATIOS])
    labelled = staged(measured.join(known, "doc_id").drop("doc_id"), "quality-labelled")
    # Rounded values bound what an exact quantile has to count.
    highest = [F.percentile(F.when(F.col("good") == 1, F.round(r, 4)), F.lit(0.995)) for r in RATIOS]
    spreads = [F.stddev_pop(F.when(F.col("good") == 1, F.col(r))) for r in RATIOS]
    n, n_good, *reach = labelled.agg(F.count(F.lit(1)), F.sum("good"), *highest, *spreads).first()
    if not n_good or n_good == n:
        return QualityModel((0.0,) * len(RATIOS), (1.0,) * len(RATIOS), 0.0, 1.0)
    # Beyond what almost all good documents reach, more of a thing says little more.
    caps = np.array(reach[: len(RATIOS)]) + 3 * np.array(reach[len(RATIOS) :]) + 0.05
    capped = [F.least(F.col(r), F.lit(float(cap))) for r, cap in zip(RATIOS, caps, strict=True)]
    scale = np.array(labelled.agg(*[F.stddev_pop(c) for c in capped]).first()) + 1e-9
    weights = _preferences(labelled, [c / float(s) for c, s in zip(capped, scale, strict=True)], caps / scale) / scale
    total = _weighted(capped, weights)
    spread = labelled.agg(F.stddev_pop(total)).first()[0] / 4 + 1e-9
    # As many labelled documents fall below the cut as are labelled bad; it lies midway to the next one.
    cut = labelled.agg(F.percentile(F.round(total / spread, 4), F.lit((n - n_good - 0.5) / (n - 1)))).first()[0] * spread
    return QualityModel(tuple(map(float, weights)), tuple(map(float, caps)), cut, spread)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``_score`` from 0 to 1, ``GOOD`` or more for good ones. Null and empty texts are scored on zero statistics."""
    return _with_stats(docs).withColumn("_score", model.score(F.col("_stats"))).drop("_stats")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from three quarters of the labelled documents."""
    docs = staged(add_text_stats(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "_stats"), "text-stats")
    model = learn_quality(docs, read_table(spark, folder, "labels").where(~held_out(4, 2)))
    return score_quality(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("_score").alias("score"), (F.col("_score") >= GOOD).cast("int").alias("predicted")
    )
