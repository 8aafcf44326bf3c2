"""Running maxima over ordered rows, computed in bounded pieces.

Several jobs need, for each row, the largest value among the rows before it in some order within
a group (a province's ranges, a partition's offsets). A single window over the whole group would
put the group in one task, and a group can be arbitrarily large. Instead the rows are cut into
chunks of a key that never decreases along the order (for example start >> 16): a window over
each chunk gives the in-chunk part, a window over one row per chunk carries the maxima of earlier
chunks, and a join puts the two together. A chunk is bounded by its key range, and the carry
window sees one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_prior_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value: Column,
    chunk: Column,
    out: str,
) -> DataFrame:
    """Add `out`: the max of `value` over earlier rows of the same group, null if none.

    `order_cols` must sort rows within a group, and `chunk` must not decrease along that order.
    Null group keys form their own group.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_chunk", chunk).withColumn("_v", value)
    earlier_in_chunk = (
        Window.partitionBy(*group_cols, "_chunk")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keyed = keyed.withColumn("_in", F.max("_v").over(earlier_in_chunk))

    earlier_chunks = (
        Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = (
        keyed.groupBy(*group_cols, "_chunk")
        .agg(F.max("_v").alias("_cmax"))
        .withColumn("_carry", F.max("_cmax").over(earlier_chunks))
        .select(*[F.col(c).alias(f"_g_{i}") for i, c in enumerate(group_cols)], F.col("_chunk").alias("_g_chunk"), "_carry")
    )
    cond = F.col("_chunk").eqNullSafe(F.col("_g_chunk"))
    for i, c in enumerate(group_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{i}"))
    joined = keyed.join(carry, cond, "left")
    return joined.withColumn(out, F.greatest(F.col("_in"), F.col("_carry"))).drop(
        "_chunk", "_v", "_in", "_carry", "_g_chunk", *[f"_g_{i}" for i in range(len(group_cols))]
    )
