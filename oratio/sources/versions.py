"""A warehouse that readers always see whole: every load is a version of its own, and one mark says which counts.

Tables of a new version are written and checked in a new folder while readers go on with the old
one. An empty file then marks it as published; creating that file is a single step on any file system.
A load that stops midway leaves no mark, and the next one writes over what it left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from oratio.operators.checks import integrity_report
from oratio.schema import WAREHOUSE_TABLES
from oratio.sources.warehouse import read_warehouse

MARK = "published-"


class NotPublishedError(RuntimeError):
    """The new version is incomplete or breaks a constraint; readers keep the old one."""


class PublishedWarehouse:
    """The versions under ``root``, a folder that is given over to them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: list[int] = []
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._files = hadoop.Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def folder(self, version: int) -> str:
        return f"{self.root}/version-{version:09d}"

    def versions(self) -> list[int]:
        """Numbers of all published versions, the oldest first."""
        marks = self._files.globStatus(self._path(f"{self.root}/{MARK}*")) or []
        return sorted(int(m.getPath().getName().removeprefix(MARK)) for m in marks)

    def read(self) -> dict[str, DataFrame]:
        """The five tables of the version published at this moment. What is published later doesn't change them."""
        published = self.versions()
        if not published:
            raise NotPublishedError(f"nothing is published under {self.root}")
        return read_warehouse(self.spark, self.folder(published[-1]))

    def publish(self, write: Callable[[str], object], verify: bool = True) -> int:
        """Let ``write`` put the five tables into a new folder, check them and publish all at once.

        With ``verify`` every declared key, NOT NULL and reference constraint must hold. Of the versions
        published through this object, those older than the previous one are removed; readers of the previous one
        can finish. Of two that publish at the same time, one fails.
        """
        version = max(self.versions(), default=0) + 1
        write(self.folder(version))
        missing = [t for t in WAREHOUSE_TABLES if not self._files.exists(self._path(f"{self.folder(version)}/{t}/_SUCCESS"))]
        failed = [] if missing or not verify else integrity_report(read_warehouse(self.spark, self.folder(version))).where("NOT passed").collect()
        if missing or failed:
            raise NotPublishedError(f"incomplete tables: {missing}; broken constraints: {[tuple(r) for r in failed]}")
        self._files.create(self._path(f"{self.root}/{MARK}{version:09d}"), False).close()
        self._made.append(version)
        while len(self._made) > 2:
            old = self._made.pop(0)
            self._files.delete(self._path(f"{self.root}/{MARK}{old:09d}"), False)
            self._files.delete(self._path(self.folder(old)), True)
        return version
