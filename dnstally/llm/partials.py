"""Fixed-size tables of numbers that every task fills in part and Spark adds up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIAL_SCHEMA = "row int, weight double, cells array<float>"


def partial_table(cells: np.ndarray, weight: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's part: the rows of `cells` that have a weight, in the layout of PARTIAL_SCHEMA."""
    rows = np.flatnonzero(weight)
    if len(rows):
        flat = pa.array(cells[rows].astype(np.float32).ravel())
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * cells.shape[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(weight[rows], pa.float64()), pa.ListArray.from_arrays(offsets, flat)],
            names=["row", "weight", "cells"],
        )


def added_up(partials: DataFrame, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sums of cells and weights over all tasks' parts, as arrays of `rows` by `width` and `rows`.

    Only the sums reach the driver, so what it holds depends on the table's shape alone.
    """
    sums = [F.sum(F.get("cells", F.lit(i))).alias(f"c{i}") for i in range(width)]
    total = partials.groupBy("row").agg(F.sum("weight").alias("weight"), *sums).toArrow()
    cells, weight = np.zeros((rows, width), np.float32), np.zeros(rows)
    at = total.column("row").to_numpy()
    weight[at] = total.column("weight").to_numpy()
    for i in range(width):
        cells[at, i] = total.column(f"c{i}").to_numpy()
    return cells, weight
