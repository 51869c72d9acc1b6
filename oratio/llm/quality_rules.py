"""Quality rules learned as a decision list.

Sequential covering: a rule is grown as a conjunction of thresholds, each chosen
to single out low-quality documents among those that no earlier rule covers, on
two thirds of the labelled documents. The last third prunes it: conditions that
don't help there are cut from its end. Rules are added while they stay precise.
The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.llm.common import read_table
from oratio.llm.text_stats import RATIOS, add_text_stats, labelled_stats

#: Labelled documents to learn from, at most. More of them hardly move the thresholds.
MAX_LABELLED = 10_000
MAX_RULES = 8
MAX_CONDITIONS = 3
#: Share of low-quality documents that a rule must reach among those it covers when pruned.
MIN_PRECISION = 0.9
#: Documents that a rule must cover at least.
MIN_COVERED = 8
THRESHOLDS = 48


@dataclass(frozen=True)
class Condition:
    """``ratio`` above (or not above) a threshold."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        values = x[:, list(RATIOS).index(self.ratio)]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, stats: Column) -> Column:
        value = stats[self.ratio]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(x) for c in rule], initial=True)


def _grow(x: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until only low-quality documents are covered."""
    rule: Rule = ()
    inside = np.ones(len(x), dtype=bool)
    while len(rule) < MAX_CONDITIONS and not bad[inside].all():
        before = np.log2(bad[inside].mean())
        best, best_gain = None, 1e-9
        for k, ratio in enumerate(RATIOS):
            for threshold in np.unique(np.quantile(x[inside, k], np.linspace(0, 1, THRESHOLDS))):
                for above in (True, False):
                    new = inside & ((x[:, k] > threshold) if above else (x[:, k] <= threshold))
                    hits = bad[new].sum()
                    if hits and (gain := hits * (np.log2(hits / new.sum()) - before)) > best_gain:
                        best, best_gain = Condition(ratio, above, float(threshold)), gain
        if best is None:
            break
        values = x[inside, list(RATIOS).index(best.ratio)]
        upper = values > best.threshold
        if upper.any() and not upper.all():  # halfway between the two sides, so that neither lies at the edge
            best = replace(best, threshold=float((values[~upper].max() + values[upper].min()) / 2))
        rule, inside = (*rule, best), inside & best.holds(x)
    return rule


def _prune(rule: Rule, x: np.ndarray, bad: np.ndarray) -> tuple[Rule, float]:
    """The beginning of ``rule`` that separates best on documents it wasn't grown on, and its precision there."""
    found: tuple[float, Rule, float] = (-np.inf, (), 0.0)
    for k in range(1, len(rule) + 1):
        inside = _covered(rule[:k], x)
        if inside.sum() >= MIN_COVERED:
            precision = bad[inside].mean()
            found = max(found, (2 * precision - 1 + 1e-3 * np.log(inside.sum()), rule[:k], precision), key=lambda f: f[0])
    return found[1], found[2]


def learn_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules for low quality from ``labels`` (``doc_id, quality``; 0 is low), in the order in which they apply.

    Without labels of both kinds, or when nothing separates them, the list is empty and rejects nothing.
    """
    rows = labelled_stats(docs, labels, "quality", max_labelled)
    rows.sort()
    x = np.array([r[0] for r in rows]).reshape(-1, len(RATIOS))
    bad = np.array([r[1] == 0 for r in rows], dtype=bool)
    prunes = np.arange(len(x)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and bad[~prunes].any() and bad[prunes].any():
        rule, precision = _prune(_grow(x[~prunes], bad[~prunes]), x[prunes], bad[prunes])
        if precision < MIN_PRECISION:
            break
        rules.append(rule)
        left = ~_covered(rule, x)
        x, bad, prunes = x[left], bad[left], prunes[left]
    return rules


def rule_number(rules: list[Rule], stats: Column) -> Column:
    """The number, from 1, of the first rule that a document meets; null if it meets none."""
    verdict = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column(stats)
        verdict = F.when(meets, F.lit(k)).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with ``_stats``, ``_base_failed``, ``_rule`` and ``_kept``.

    Texts of fewer than 50 words, or with over half of their words in repeated runs, fail whatever
    the rules say; so do null and empty texts. Ties and repeated rows are judged alike.
    """
    judged = add_text_stats(docs)
    failed = (F.col("_stats.n_words") < 50) | (100 * F.col("_stats.n_repeat_words") > 50 * F.col("_stats.n_words"))
    judged = judged.withColumns({"_base_failed": failed, "_rule": rule_number(rules, F.col("_stats"))})
    return judged.withColumn("_kept", ~F.col("_base_failed") & F.col("_rule").isNull())


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base limits and all rules learned from ``labels``, columns as they were."""
    judged = judge_quality(docs, learn_rules(docs, labels))
    # Exploding no or one element filters like where(). Spark would push a where() below the statistics
    # and work them out again for every limit that mentions them.
    once = F.when(F.col("_kept"), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return judged.withColumn("_once", F.explode(once)).select(*[F.col(f"`{c}`") for c in docs.columns])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = judge_quality(docs, learn_rules(docs, read_table(spark, folder, "labels")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"_stats.{c}" for c in counts], F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"), F.col("_rule").alias("rule"))
