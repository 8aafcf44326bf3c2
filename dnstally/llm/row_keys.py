"""Keys for rows whose own identifiers may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstally.session import new_work_dir


def with_row_keys(rows: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own, and the name of its column, which no column had before.

    They are written once below the checkpoint folder, since Spark would number them anew each time
    it computes them.
    """
    taken = {c.lower() for c in rows.columns}
    key = next(name for i in range(len(taken) + 1) if (name := f"row_{i}") not in taken)
    path = new_work_dir(rows.sparkSession, "rows")
    rows.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path), key


def keyed_texts(rows: DataFrame, key: str) -> DataFrame:
    """doc_id and text of rows with a key, with a doc_id that no other row has.

    It sorts like the row's own doc_id, null last, and then by the row's key, which is its field `row`.
    """
    return rows.select(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.col(key).alias("row")).alias("doc_id"), "text")
