"""The streaming jobs, run over a folder's log until all of it is consumed.

Each call starts the live job in a fresh folder below the cluster's checkpoint root, lets it
process everything available, and returns what the job's store then holds. On a cluster the
same functions of dnstally.streaming.job run on a Kafka source with an interval trigger.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dnstally.config import JobSettings
from dnstally.operators import offsets as O
from dnstally.operators import reports as R
from dnstally.plans.offsets import JOB_GROUP
from dnstally.plans.tables import Tables
from dnstally.session import new_work_dir
from dnstally.sources.log import kafka_options, read_log_stream, starting_offsets
from dnstally.streaming.alerts import ALERT_SCHEMA, start_alerts
from dnstally.streaming.archive import QUERY_COLUMNS, archive_log, archived_queries
from dnstally.streaming.job import (
    StreamSettings,
    from_resume_points,
    start_counts,
    start_landing,
    stream_status_counts,
    stream_totals,
)
from dnstally.streaming.store import BatchStore


def file_glob(path: str) -> str:
    """A glob matching exactly one file: the file stream source watches globs or folders."""
    return f"{path[:-1]}[{path[-1]}]"


def _log_stream(t: Tables, batch_files: int | None = None) -> DataFrame:
    path = file_glob(t.path("dns_log"))
    return read_log_stream(t.spark, "parquet", path=path, topic=t.settings.log.topic, max_files_per_trigger=batch_files)


def run_counting(spark: SparkSession, folder: str, settings: JobSettings | None = None) -> tuple[Tables, BatchStore]:
    """Run the live counting job over the folder's log until it is consumed."""
    t = Tables(spark, folder, settings or JobSettings())
    root = new_work_dir(spark, "counts")
    query = start_counts(spark, _log_stream(t), t.ranges(), root, t.settings, StreamSettings())
    query.awaitTermination()
    return t, BatchStore(spark, root)


def stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The totals store after the live job consumed the whole topic."""
    t, store = run_counting(spark, folder)
    return stream_totals(store, t.cells()).drop("new_count")


def start_from_offsets(
    spark: SparkSession, folder: str, root: str, settings: JobSettings | None = None, stream: StreamSettings | None = None
) -> StreamingQuery:
    """Start the live job on a folder's log, from the saved offsets of the consumer group that `stream` names."""
    t = Tables(spark, folder, settings or JobSettings())
    stream = stream or StreamSettings(group_id=JOB_GROUP)
    saved = O.latest_commits(t.commits().where(F.col("group_id") == stream.group_id))
    points = O.resume_points(O.partition_bounds(t.log(spread=False)), saved)
    lines = from_resume_points(_log_stream(t, stream.batch_limit), points, root)
    return start_counts(spark, lines, t.ranges(), root, t.settings, stream)


def kafka_source(t: Tables, servers: str, partitions: int, stream: StreamSettings) -> dict[str, str]:
    """Options of the Kafka source that starts the job's topic at the offsets its group has saved."""
    topic = t.settings.log.topic
    saved = O.latest_commits(t.commits().where(F.col("group_id") == stream.group_id))
    return kafka_options(
        servers, topic, stream.group_id, max_offsets_per_trigger=stream.batch_limit, start=starting_offsets(saved, topic, partitions)
    )


def start_on_kafka(
    spark: SparkSession, folder: str, root: str, servers: str, partitions: int, settings: JobSettings, stream: StreamSettings
) -> StreamingQuery:
    """Start the live job on a Kafka topic, with the ranges and the saved offsets of a folder."""
    t = Tables(spark, folder, settings)
    lines = read_log_stream(spark, "kafka", **kafka_source(t, servers, partitions, stream))
    return start_counts(spark, lines, t.ranges(), root, settings, replace(stream, in_order=True))


def resumed_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The totals after the live job counted only what its consumer group had not processed yet."""
    root = new_work_dir(spark, "resumed")
    start_from_offsets(spark, folder, root).awaitTermination()
    return stream_totals(BatchStore(spark, root), Tables(spark, folder).cells())


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per validation status counted by the live job over the whole topic."""
    _, store = run_counting(spark, folder)
    return stream_status_counts(store)


def stream_top_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most queried names per five-minute slot, from the live job's per-slot counts."""
    _, store = run_counting(spark, folder)
    counts = store.deltas().groupBy("hour", "slot", "domain").agg(
        F.sum("new_count").cast("bigint").alias("query_count")
    )
    return R.top_ranked(counts, ["hour", "slot"], [F.desc("query_count"), F.asc("domain")], 10).select(
        "hour", "slot", "rank", "domain", "query_count"
    )


def log_source(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's messages, each once, as landed by a streaming read from the earliest offset."""
    t = Tables(spark, folder)
    root = new_work_dir(spark, "landing")
    start_landing(spark, _log_stream(t), root).awaitTermination()
    return BatchStore(spark, root).messages().drop("batch")


def archive_new(spark: SparkSession, folder: str, root: str, settings: JobSettings | None = None) -> BatchStore:
    """Add the messages of all topics that the archive below `root` does not have yet."""
    store = BatchStore(spark, root)
    archive_log(Tables(spark, folder).log(all_topics=True, spread=False), store, settings or JobSettings())
    return store


def query_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed query of the log in typed columns, kept by day; other messages are set aside."""
    return archived_queries(archive_new(spark, folder, new_work_dir(spark, "archive"))).select(*QUERY_COLUMNS)


def watch(spark: SparkSession, folder: str, root: str, blocklist: DataFrame, stream: StreamSettings | None = None) -> StreamingQuery:
    """Start raising alerts on a folder's log for what a blocklist (column entry) covers."""
    t = Tables(spark, folder)
    stream = stream or StreamSettings()
    return start_alerts(spark, _log_stream(t, stream.batch_limit), blocklist, root, t.settings, stream)


def blocklist_alerts(spark: SparkSession, folder: str, blocklist: DataFrame) -> DataFrame:
    """One alert for each line of the log, read as a stream, that a blocklist (column entry) covers."""
    root = new_work_dir(spark, "alerts")
    watch(spark, folder, root, blocklist).awaitTermination()
    return BatchStore(spark, root).committed_only("alerts", ALERT_SCHEMA).drop("batch")
