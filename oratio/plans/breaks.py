"""Days on which a party's emotional tone changed.

A party's days are cut into stretches whose speeches differ little from the stretch's mean. Each
cut costs a penalty that grows with the party's usual variation, so chance alone makes few.
Speeches are summed per party and day first; what one task searches is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oratio.operators.classify import accepted_rows
from oratio.schema import EMOTIONS

#: Sums that differ by at most this share of the cost without cuts count as equal.
EQUAL = 1e-9
#: Below this share of all squares, costs are rounding errors and the tone is constant.
CONSTANT = 1e-13


def cut_days(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> list[int]:
    """Where the best stretches begin, the first at 0, followed by the number of days.

    ``counts`` and ``squares`` have a value for each day, ``sums`` a row of means' numerators. The cost of
    a stretch is the sum of squared differences from its means. Of equally good cuts the fewest win, then the earliest.
    """
    days, n = len(counts), counts.sum()
    mean = sums.sum(axis=0) / n
    centred = squares - 2 * sums @ mean + counts * (mean @ mean)  # smaller numbers, so less is lost in rounding
    rows = np.concatenate(([0], np.cumsum(counts)))
    totals = np.vstack((np.zeros(len(mean)), np.cumsum(sums - counts[:, None] * mean, axis=0)))
    spread = np.concatenate(([0.0], np.cumsum(centred)))
    whole = spread[-1] - (totals[-1] @ totals[-1]) / n
    if whole <= CONSTANT * squares.sum():
        return [0, days]
    penalty, equal = whole / n * np.log(n), EQUAL * whole
    best, cuts, following = np.zeros(days + 1), np.zeros(days + 1, np.int64), np.full(days + 1, days)
    best[days], cuts[days] = -penalty, -1  # the last stretch ends without a cut
    for day in range(days - 1, -1, -1):
        moved = totals[day + 1 :] - totals[day]
        cost = spread[day + 1 :] - spread[day] - np.einsum("ij,ij->i", moved, moved) / (rows[day + 1 :] - rows[day])
        value = cost + penalty + best[day + 1 :]
        good = np.flatnonzero(value <= value.min() + equal)
        chosen = good[np.argmin(cuts[day + 1 :][good])]
        best[day], cuts[day], following[day] = value[chosen], cuts[day + 1 + chosen] + 1, day + 1 + chosen
    bounds = [0]
    while bounds[-1] < days:
        bounds.append(int(following[bounds[-1]]))
    return bounds


def _stretches(table: pa.Table) -> pa.Table:
    table = table.sort_by("speech_date")
    counts = table["n"].to_numpy()
    sums = np.column_stack([table[e].to_numpy() for e in EMOTIONS])
    bounds = np.array(cut_days(counts.astype(float), sums, table["squares"].to_numpy()))
    begin, end = bounds[:-1], bounds[1:] - 1
    speeches = np.add.reduceat(counts, begin)
    means = np.add.reduceat(sums, begin, axis=0) / speeches[:, None]
    columns = {"party_name": table["party_name"].take(pa.array(begin)), "first_day": table["speech_date"].take(pa.array(begin)), "last_day": table["speech_date"].take(pa.array(end)), "speeches": speeches}
    return pa.table(columns | {f"average_{e}": means[:, i] for i, e in enumerate(EMOTIONS)})


def tone_breaks(clean: DataFrame) -> DataFrame:
    """One row per party and stretch: its first and last day, its speeches and their mean scores.

    Counts accepted rows without a NaN score. A party whose tone never changed has one row.
    """
    known = ~F.greatest(*[F.isnan(e) for e in EMOTIONS])
    rows = accepted_rows(clean).where(known).select("party_name", "speech_date", *[F.col(e).cast("double").alias(e) for e in EMOTIONS])
    squares = sum((F.col(e) * F.col(e) for e in EMOTIONS), F.lit(0.0))
    daily = rows.groupBy("party_name", "speech_date").agg(F.count(F.lit(1)).alias("n"), F.sum(squares).alias("squares"), *[F.sum(e).alias(e) for e in EMOTIONS])
    means = ", ".join(f"average_{e} double" for e in EMOTIONS)
    return daily.groupBy("party_name").applyInArrow(_stretches, f"party_name string, first_day date, last_day date, speeches long, {means}")
