"""Where jobs keep their intermediate and output tables.

Jobs that stage data or write a warehouse of their own need a folder every
executor can reach. It comes from the session's ``spark.checkpoint.dir``,
the shared folder a cluster names for checkpoints, so a job never falls back
to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return base.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/oratio/{purpose}-{uuid.uuid4().hex[:12]}"
