"""Exports of the running-totals store (one row per cell) and the consumer-commit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

COMMIT_COLUMNS = ("group_id", "topic", "partition", "offset", "commit_ts", "metadata")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a cell export: row_key, family, qualifier, value (and cell_ts when present)."""
    return spark.read.parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Read the offset-commit history of the consumer groups."""
    return spark.read.parquet(path).select(*COMMIT_COLUMNS)
