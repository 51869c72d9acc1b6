"""Cutting large CSV files into records in many tasks, although quoted texts hold line breaks.

Spark splits a file into lines, but a line break may stand inside a quoted text. Whether it does
depends on all quotes before it: a record begins where their number is even, as quotes inside
a text are doubled. So the quotes of each part of a file are counted first, and running
totals tell each part whether it begins inside a text. Then every part is cut into records on its
own. Only records that cross the border of two parts are put together in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oratio.operators.keys import pin
from oratio.session import work_dir

#: ``file`` and ``part`` say where a record begins. ``piece`` is 0 for a whole record, 1 for one that goes on in the next part, 2 for what continues one.
RECORDS = pa.schema([("file", pa.int64()), ("part", pa.int64()), ("first", pa.bool_()), ("piece", pa.int32()), ("record", pa.string())])
_KEEP_PARTS = "spark.sql.files.minPartitionNum"


@contextmanager
def _same_parts(spark: SparkSession) -> Iterator[None]:
    """Let Spark split files alike in all jobs, even if executors come or go between them."""
    if spark.conf.get(_KEEP_PARTS, None):
        yield
        return
    spark.conf.set(_KEEP_PARTS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_KEEP_PARTS)


class _Part:
    """The lines of one part of a file, as they come."""

    def __init__(self, file: int, part: int, inside: bool):
        self.file, self.part = file, part
        self.quotes = int(inside)  # counted so far, in effect
        self.begun = not inside  # whether a record has begun here
        self.waiting: list[str] = []  # lines, or several joined, of the record that isn't finished

    def add(self, lines: pa.Array) -> list[tuple]:
        """Take more lines and return the pieces that they finish."""
        counts = pc.count_substring(lines, '"').to_numpy()
        before = self.quotes + np.cumsum(counts) - counts
        self.quotes += int(counts.sum())
        starts = np.flatnonzero(before % 2 == 0)
        head = lines.slice(0, starts[0] if len(starts) else len(lines))
        self.waiting += head.to_pylist()
        if not len(starts):
            return []
        found = self.finish() if self.waiting else []
        self.begun = True
        bounds = pa.array([*starts, len(lines)], pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(bounds, lines), "\n").to_pylist()
        self.waiting = [joined.pop()]
        return found + [(0, record) for record in joined]

    def finish(self, ends: bool = False) -> list[tuple]:
        """What waits as one piece. ``ends`` if the part does, so that an open quote goes on in the next."""
        piece = 2 if not self.begun else int(ends and self.quotes % 2 == 1)
        return [(piece, "\n".join(self.waiting))] if self.waiting else []


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, first = None, False

    def described(pieces: list[tuple]) -> pa.RecordBatch:
        nonlocal first
        rows = []
        for piece, record in pieces:
            record = record if piece == 1 else record.removesuffix("\r")
            if record or piece:  # blank lines between records don't count
                rows.append((current.file, current.part, first, piece, record))
                first = False
        columns = zip(*rows, strict=True) if rows else [()] * len(RECORDS)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, RECORDS, strict=True)], schema=RECORDS)

    for batch in batches:
        file, part = batch["file"].to_numpy(), batch["part"].to_numpy()
        borders = np.flatnonzero(np.diff(file) | np.diff(part)) + 1
        for begin, end in zip([0, *borders], [*borders, len(file)], strict=True):
            if begin == end:
                continue
            if current is None or (current.file, current.part) != (file[begin], part[begin]):
                if current:
                    yield described(current.finish(ends=True))
                current = _Part(int(file[begin]), int(part[begin]), batch["inside"][int(begin)].as_py())
                first = current.part == 0
            yield described(current.add(batch["value"].slice(begin, end - begin)))
    if current:
        yield described(current.finish(ends=True))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record, first``: the records of all CSV files under ``path``, header lines included and marked as ``first``.

    Each record is as it stands in its file, without the line break that ends it. Blank lines
    between records are left out. Quotes must stand around whole fields, and those inside be doubled. The records are
    written once under the shared folder. A text that crosses a border is joined by the task that gets the record.
    """
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part")]
    lines = spark.read.option("lineSep", "\n").text(path).select("value", *place)
    with _same_parts(spark):
        quotes = lines.groupBy("file", "part").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
        earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        inside = quotes.select("file", "part", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
        # A row for each part, so some 20 bytes for every 128 MB of text.
        cut = lines.join(F.broadcast(inside), ["file", "part"]).select("file", "part", "inside", "value")
        pieces = pin(cut.mapInArrow(_cut, "file long, part long, first boolean, piece int, record string"), work_dir(spark, "csv-records"))
    so_far = Window.partitionBy("file").orderBy("part", F.desc("piece")).rowsBetween(Window.unboundedPreceding, 0)
    chained = pieces.where("piece > 0").withColumn("chain", F.count_if(F.col("piece") == 1).over(so_far))
    parts = F.sort_array(F.collect_list(F.struct("part", "record", "first")))
    joined = chained.groupBy("file", "chain").agg(parts.alias("parts")).select(
        F.array_join("parts.record", "\n").alias("record"), F.exists("parts.first", lambda first: first).alias("first")
    )
    return pieces.where("piece = 0").select("record", "first").union(joined)
