"""Replay of the log against answer caches.

Query times are whole seconds, so what a cache does within one second follows from a short summary: if it
has no live answer, it looks up the second's first lines until one brings an answer that lives at all. The
lines of a key are therefore counted second by second before they are put in order, and the replay reads one
row for each second, however busy a name is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["cache", "domain", "qtype"]
MISSES_SCHEMA = "shared boolean, hour string, misses bigint"


def seconds_of_keys(lines: DataFrame) -> DataFrame:
    """One row for each KEY and second (at, unix seconds) with lines: hour; misses, the lookups of a cache
    that has no live answer then; until, when the answer it then holds expires, or null if none lives.

    `cache` is a resolver, or null for the cache that all share.
    """
    caches = F.explode(F.array(F.col("resolver"), F.lit(None).cast("string"))).alias("cache")
    rows = lines.select(caches, "domain", "qtype", "hour", "at", "lifetime", F.struct("timestamp", "partition", "offset").alias("place"))
    second = [*KEY, "hour", "at"]
    living = F.when(F.col("lifetime") > 0, F.struct("place", "lifetime"))
    seconds = rows.groupBy(*second).agg(F.min(living).alias("first"), F.sum((F.col("lifetime") == 0).cast("long")).alias("dead"))
    until = F.col("at") + F.col("first.lifetime")
    # Only seconds with both kinds need to know how many lookups came before the first living answer.
    mixed = seconds.where("dead > 0 AND first IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in second], F.col("first.place").alias("_place"))
    same = F.lit(True)
    for c in second:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    early = rows.where("lifetime = 0").join(mixed, same & (F.col("place") < F.col("_place"))).groupBy(*second).agg(F.count("*").alias("n"))
    early = early.select(*[F.col(c).alias(f"_{c}") for c in second], "n")
    misses = F.when(F.isnull("first"), F.col("dead")).otherwise(F.coalesce("n", F.lit(0)) + 1)
    return seconds.join(early, same, "left").select(*second, misses.alias("misses"), until.alias("until"))


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Misses of each hour, from rows in order of key and second. Only the last key's expiry is carried on."""
    last, expiry = None, None
    for batch in batches:
        missed = []
        for *key, at, until in zip(*(batch[c] for c in ("shared", *KEY, "at", "until"))):
            if key != last:
                last, expiry = key, at
            missed.append(at >= expiry)
            if at >= expiry and until == until:
                expiry = until
        yield batch[np.array(missed, dtype=bool)].groupby(["shared", "hour"], as_index=False)["misses"].sum()


def cache_savings(lines: DataFrame) -> DataFrame:
    """Per hour: lines, lookups if each resolver has its own cache, and lookups if all share one.

    `lines` has each line once: domain, qtype, resolver, hour, at (query time in unix seconds), lifetime
    (seconds), and timestamp, partition, offset for the order within a second. A cache answers while query
    time < time of the lookup + its lifetime. Caches start empty and never fill up.
    """
    seconds = seconds_of_keys(lines).select(
        F.isnull("cache").alias("shared"), F.coalesce("cache", F.lit("")).alias("cache"), "domain", "qtype", "hour", "at", "misses",
        F.col("until").cast("double").alias("until"),
    )
    ordered = seconds.repartition("shared", *KEY).sortWithinPartitions("shared", *KEY, "at")
    missed = ordered.mapInPandas(_replay, MISSES_SCHEMA)
    total = lambda shared: F.coalesce(F.sum(F.when(F.col("shared") == shared, F.col("misses"))), F.lit(0))
    by_hour = missed.groupBy("hour").agg(total(False).alias("separate_misses"), total(True).alias("shared_misses"))
    counts = lines.groupBy("hour").agg(F.count("*").alias("query_count"))
    return counts.join(by_hour, "hour", "left").select(
        "hour", "query_count", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("separate_misses", "shared_misses")]
    )
