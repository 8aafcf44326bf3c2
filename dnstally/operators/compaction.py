"""Which batches of the live job can be folded into the totals, by its journal.

A journal row is (stream_id, batch_id, state): 'committed' says that a batch's counts are complete,
'compacted' that the totals include the stream's batches up to that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstally.functions.keys import KEY_PARTS

BATCH = ["stream_id", "batch_id"]


def included_batches(journal: DataFrame) -> DataFrame:
    """stream_id and `included`, the last batch that the totals include; only streams that have one."""
    return journal.where("state = 'compacted'").groupBy("stream_id").agg(F.max("batch_id").alias("included"))


def foldable_batches(deltas: DataFrame, journal: DataFrame) -> DataFrame:
    """The batches that can be added to the totals now.

    Those are each stream's committed batches after the last included one, up to the first batch,
    named in either table, whose commit record is missing.
    """
    done = F.coalesce(F.col("state") == "committed", F.lit(False))
    named = journal.select(*BATCH, done.alias("done")).unionByName(deltas.select(*BATCH, F.lit(False).alias("done")))
    later = (
        named.groupBy(*BATCH)
        .agg(F.max("done").alias("done"))
        .join(included_batches(journal), "stream_id", "left")
        .where(F.col("included").isNull() | (F.col("batch_id") > F.col("included")))
    )
    missing = later.where(~F.col("done")).groupBy("stream_id").agg(F.min("batch_id").alias("missing"))
    ready = later.join(missing, "stream_id", "left")
    return ready.where(F.col("missing").isNull() | (F.col("batch_id") < F.col("missing"))).select(*BATCH)


def counts_of(batches: DataFrame, deltas: DataFrame) -> DataFrame:
    """The new counts of some batches, as the new side of a merge. Rows written twice count once."""
    rows = deltas.select(*BATCH, *KEY_PARTS, "query_count").distinct()
    return rows.join(batches, BATCH, "left_semi").select(*KEY_PARTS, F.col("query_count").alias("new_count"))
