"""Jobs over the running-totals store: read it, merge new counts into it, write it back as
cells, export a day, check it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.functions.keys import KEY_PARTS
from dnstally.operators import compaction as B
from dnstally.operators import store as S
from dnstally.plans.counting import five_minute_counts
from dnstally.plans.reports import enriched_counts
from dnstally.plans.tables import Tables
from dnstally.session import new_work_dir, snapshot
from dnstally.streaming.store import BatchStore, replace_day, totals_by_day


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Store cells back as columns: key parts, total and day per row key."""
    return S.read_totals(Tables(spark, folder).cells())


def merge_batch(store: BatchStore, batch_id: int, stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a batch's new counts into the totals before it, as a new snapshot; safe to repeat."""
    return store.apply("totals", batch_id, stored, lambda totals: S.merge_counts(totals, new))


def sink_batch(store: BatchStore, batch_id: int, cells: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a batch's new counts into the store's cells before it; safe to repeat."""

    def merged(before: DataFrame) -> DataFrame:
        return S.sink_cells(S.merge_counts(S.read_totals(before), new), before)

    return store.apply("cells", batch_id, cells, merged)


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals plus the log's new five-minute counts, one row per key on either side."""
    stored = S.read_totals(Tables(spark, folder).cells())
    new = S.new_totals_side(five_minute_counts(spark, folder))
    return merge_batch(BatchStore(spark, new_work_dir(spark, "merge")), 0, stored, new)


def enriched_merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals plus new counts whose keys carry each name's main domain and level."""
    stored = S.read_totals(Tables(spark, folder).cells())
    new = S.new_totals_side(enriched_counts(spark, folder), "main_domain", "domain_level")
    return merge_batch(BatchStore(spark, new_work_dir(spark, "merge")), 0, stored, new)


def count_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The store after the merge, in cell layout: new cells for updated keys, others as stored."""
    new = S.new_totals_side(five_minute_counts(spark, folder))
    return sink_batch(BatchStore(spark, new_work_dir(spark, "cells")), 0, Tables(spark, folder).cells(), new)


def day_export(spark: SparkSession, folder: str, day: str = "20260302", path: str | None = None) -> DataFrame:
    """One day's merged totals, written to a table partitioned by day, where only that day is replaced."""
    path = path or new_work_dir(spark, "days")
    S.write_day(S.totals_of_day(merge_counts(spark, folder), day), path)
    return S.read_days(spark, path).where(F.col("day") == day).select(*KEY_PARTS, "day", "total_count")


def day_recount(spark: SparkSession, folder: str, day: str = "20260302") -> DataFrame:
    """The totals after a repair: one day counted anew from the log, all other days as stored."""
    of_day = F.substring("hour", 1, 8)
    counts = five_minute_counts(spark, folder).where(of_day == day)
    stored = S.read_totals(Tables(spark, folder).cells())
    store = BatchStore(spark, new_work_dir(spark, "recount"))
    store.write("totals", 0, stored.select(*KEY_PARTS, of_day.alias("day"), "total_count"))
    store.commit(0)
    recounted = S.new_totals_side(counts).withColumnRenamed("new_count", "total_count")
    replace_day(store, 1, day, recounted.select(*KEY_PARTS, of_day.alias("day"), "total_count"))
    return totals_by_day(store)


def rekey_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals under keys with each name's real main domain and level, as a new snapshot.

    Cells that cannot be read as totals are set aside beside it.
    """
    t = Tables(spark, folder)
    store = BatchStore(spark, new_work_dir(spark, "rekey"))
    store.write("set_aside", 0, S.unreadable_cells(t.cells()))
    return store.apply("totals", 0, S.read_totals(t.cells()), lambda totals: S.rekeyed_totals(totals, t.settings.domains))


def fold_batches(store: BatchStore, number: int, stored: DataFrame, deltas: DataFrame, journal: DataFrame) -> DataFrame:
    """Add the live job's complete batches to the totals, as snapshot `number`.

    The snapshot counts once its commit record is there. Only then are the folded batches retired, by
    journal rows that say how far each stream is included; other batches wait for the next run.
    """
    batches = snapshot(B.foldable_batches(deltas, journal))
    merged = store.apply("totals", number, stored, lambda totals: S.merge_counts(totals, B.counts_of(batches, deltas)))
    last = batches.groupBy("stream_id").agg(F.max("batch_id").alias("batch_id"))
    store.publish("journal", number, last.select("*", F.lit("compacted").alias("state"), F.current_timestamp().alias("logged_at")))
    return merged.select(*KEY_PARTS, "day", "total_count")


def store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The totals with the live job's complete batches folded in."""
    t = Tables(spark, folder)
    deltas, journal = (spark.read.parquet(t.path(name)) for name in ("count_deltas", "batch_log"))
    return fold_batches(BatchStore(spark, new_work_dir(spark, "compaction")), 0, S.read_totals(t.cells()), deltas, journal)


def reconcile(stored: DataFrame, counts: DataFrame, differences: str | None = None) -> DataFrame:
    """Compare stored totals with five-minute counts, hour by hour.

    Keys are compared without main domain and level, which the counts do not have. An hour needs repair
    if any key differs and the log still has the hour. Keys that differ are written to `differences`,
    if given, with both counts.
    """
    key = ["slot", "hour", "domain", "target_ip", "user_type", "province"]
    none = F.lit(None).cast("bigint")
    sides = stored.select(*key, none.alias("log"), F.col("total_count").alias("stored")).unionByName(
        counts.select(*key, F.col("query_count").alias("log"), none.alias("stored"))
    )
    keys = snapshot(sides.groupBy(*key).agg(F.sum("log").alias("log"), F.sum("stored").alias("stored")))
    if differences:
        keys.where(~F.col("log").eqNullSafe(F.col("stored"))).write.parquet(differences)
    found = keys.groupBy("hour").agg(
        F.coalesce(F.sum("log"), F.lit(0)).alias("log_count"),
        F.coalesce(F.sum("stored"), F.lit(0)).alias("stored_count"),
        F.count_if(F.col("stored").isNull()).alias("missing_keys"),
        F.count_if(F.col("log").isNull()).alias("extra_keys"),
        F.count_if(F.col("stored") < F.col("log")).alias("low_keys"),
        F.count_if(F.col("stored") > F.col("log")).alias("high_keys"),
        F.count("log").alias("_in_log"),
    )
    differs = F.col("missing_keys") + F.col("extra_keys") + F.col("low_keys") + F.col("high_keys") > 0
    return found.withColumn("needs_repair", differs & (F.col("_in_log") > 0)).drop("_in_log")


def totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose running totals differ from a recount of the log, with the kinds of difference."""
    counts = five_minute_counts(spark, folder)
    return reconcile(store_compaction(spark, folder), counts, new_work_dir(spark, "differences"))


def store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed keys and cells of the store, one row per key and problem."""
    return S.store_problems(Tables(spark, folder).cells())
