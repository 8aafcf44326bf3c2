"""Jobs over log positions and consumer commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnstally.operators import offsets as O
from dnstally.plans.tables import Tables
from dnstally.session import new_work_dir
from dnstally.sources.log import distinct_messages

JOB_GROUP = "dnscount-750000"


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Consumed offset range per partition and the next offset to save.

    The progress table is written first, and then the group's commits that follow from it.
    """
    path = new_work_dir(spark, "progress")
    O.offset_ranges(Tables(spark, folder).log(all_topics=True, spread=False)).write.parquet(f"{path}/ranges")
    progress = spark.read.parquet(f"{path}/ranges")
    O.as_commits(progress, JOB_GROUP).write.parquet(f"{path}/commits")
    return progress


def latest_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Current committed offset of each group for each partition."""
    return O.latest_commits(Tables(spark, folder).commits())


def resume_from_offsets(spark: SparkSession, folder: str, group_id: str = JOB_GROUP) -> DataFrame:
    """Messages the group has not processed yet, from its saved or the earliest retained offset."""
    t = Tables(spark, folder)
    return O.resume_from_offsets(t.log(all_topics=True, spread=False), t.commits(), group_id)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group is behind the end of each partition."""
    t = Tables(spark, folder)
    return O.consumer_lag(t.log(all_topics=True), t.commits())


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets missing inside each partition's retained range."""
    return O.offset_gaps(Tables(spark, folder).log(all_topics=True))


def ingest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes per partition per broker minute."""
    return O.ingest_rate(Tables(spark, folder).log(all_topics=True))


def dedup_replayed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log with rows landed twice removed, one row per message."""
    return distinct_messages(Tables(spark, folder).log(all_topics=True))


def producer_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sent more than once by producers, with copies and first and last arrival."""
    return O.producer_duplicates(Tables(spark, folder).log(all_topics=True))
