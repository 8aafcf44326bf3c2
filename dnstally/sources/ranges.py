"""The client IP range table: one row per address range with its province and user type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.session import snapshot as checkpoint_snapshot

RANGE_COLUMNS = ("range_id", "location", "int_startip", "int_endip", "user_type")


def read_ranges(spark: SparkSession, path: str, *more: str) -> DataFrame:
    """Read the range table from Parquet, bounds as numbers and user type as text, unchanged.

    `more` names further columns to keep.
    """
    return spark.read.parquet(path).select(
        F.col("range_id").cast("bigint"),
        F.col("location").cast("int"),
        F.col("int_startip").cast("bigint"),
        F.col("int_endip").cast("bigint"),
        F.col("user_type").cast("string"),
        *more,
    )


def jdbc_range_options(
    host: str, database: str, table: str, user: str, password: str, port: int = 3306
) -> dict[str, str]:
    """JDBC options for the range table on a MySQL server."""
    return {
        "url": f"jdbc:mysql://{host}:{port}/{database}",
        "dbtable": table,
        "user": user,
        "password": password,
        "fetchsize": "10000",
    }


def read_ranges_jdbc(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read the range table over JDBC. A later province filter is pushed into the query."""
    df = spark.read.format("jdbc").options(**options).load()
    return df.select(
        F.col("range_id").cast("bigint"),
        F.col("location").cast("int"),
        F.col("int_startip").cast("bigint"),
        F.col("int_endip").cast("bigint"),
        F.col("user_type").cast("string"),
    )


def snapshot(df: DataFrame) -> DataFrame:
    """Materialise a table once and cut its lineage, so a run never sees later edits.

    Uses a reliable checkpoint, written to the cluster's shared checkpoint folder.
    """
    return checkpoint_snapshot(df)
