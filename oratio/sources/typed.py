"""Reading a speech corpus from a file that carries its own types (Parquet).

Dates are wall-clock timestamps without a time zone, scores are doubles;
NaN stays NaN and NULL stays NULL. Columns bind by name.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from oratio.sources.csv import CorpusNotFoundError


def read_typed_corpus(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a typed corpus file."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise CorpusNotFoundError(path) from err
        raise
