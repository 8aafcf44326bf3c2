"""The live counting job on Structured Streaming.

The log topic is read as a stream; every micro-batch is validated, looked up and counted inside
foreachBatch, and written as replaceable per-batch folders (see streaming.store). Totals are the
stored totals plus the committed batches' deltas, so they do not depend on batch boundaries,
arrival order, empty batches, restarts or a batch replayed after a failure, and a late line
raises its old slot's total. No watermark is used: the job has no lateness limit, and keeping
state in Spark's state store would grow without bound; the delta folders are that state.

Exactly-once per message: the source's checkpoint hands each offset range to one batch id,
copies of a message inside a batch are collapsed, and offsets that earlier committed batches
already consumed (a producer that landed a run twice) are skipped. Batches record their offsets as
runs without gaps, so messages may arrive in any order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dnstally.config import JobSettings
from dnstally.operators import counts as C
from dnstally.operators import lines as L
from dnstally.operators import offsets as O
from dnstally.operators import store as S
from dnstally.operators.ranges import ProvinceRanges, check_ranges, province_ranges
from dnstally.sources.log import MESSAGE_ID, distinct_messages, spread_by_message
from dnstally.streaming.store import BatchStore


@dataclass
class StreamSettings:
    """Trigger of the live job: a processing-time interval, or all available data then stop."""

    interval_seconds: int | None = None  # None: process what is available, then stop
    query_name: str | None = None
    group_id: str | None = None  # consumer group whose offsets are saved with each batch
    batch_limit: int | None = None  # files, or Kafka offsets, that one batch takes at most
    in_order: bool = False  # the source hands over each partition's offsets in order, as Kafka does


def ranges_snapshot(spark: SparkSession, ranges: DataFrame, root: str, settings: JobSettings) -> ProvinceRanges:
    """The province's checked ranges, snapshotted into the job folder when it first starts.

    A bad table is refused before anything is written. A restart reuses the snapshot, so edits
    to the range table never change how already consumed offsets (or a replayed batch) count.
    """
    store = BatchStore(spark, root)
    saved = store.published("ranges")
    if saved is not None:
        return check_ranges(saved, settings.province_code, settings.lookup)
    checked = province_ranges(ranges, settings.province_code, settings.lookup)
    store.publish("ranges", 0, checked.df)
    return replace(checked, df=store.published("ranges"))


def from_resume_points(lines: DataFrame, points: DataFrame, root: str) -> DataFrame:
    """A stream's messages from each partition's resume_offset on, and all of other partitions.

    The points are kept in the job folder when it first starts. A restart goes on from the stream's
    checkpoint and keeps the first points, whatever has been committed since.
    """
    store = BatchStore(points.sparkSession, root)
    if store.published("starts") is None:
        store.publish("starts", 0, points.select("topic", "partition", "resume_offset"))
    joined = lines.join(store.published("starts"), ["topic", "partition"], "left")
    return joined.where(F.col("offset") >= F.coalesce("resume_offset", F.lit(0))).select(*lines.columns)


STARTS_SCHEMA = "topic string, partition int, resume_offset bigint"


def next_offsets(store: BatchStore, consumed: DataFrame, stream: StreamSettings) -> DataFrame:
    """Where the group goes on, for all partitions, once the runs `consumed` are done.

    Offsets that Kafka leaves out, such as transaction marks, would hold back an unbroken run for
    good, so a source in order saves the highest end.
    """
    if stream.in_order:
        return O.as_commits(consumed, stream.group_id)
    starts = store.published("starts")
    return O.unbroken_commits(consumed, store.spark.createDataFrame([], STARTS_SCHEMA) if starts is None else starts, stream.group_id)


def consumed_runs(seen: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs of offsets `seen` together with a batch's own, merged, in one partition.

    They are few, so they are sent to one task once they are merged. Merging them in that task would
    make it hold the working memory of every shuffle partition, and those grow with the log.
    """
    return O.merged_runs(seen.unionByName(runs.select(*seen.columns))).repartition(1)


def record_progress(messages: DataFrame, batch_id: int, seen: DataFrame, store: BatchStore, stream: StreamSettings) -> None:
    """Write what a batch consumed, what all batches have consumed by now, and the group's offsets."""
    runs = O.offset_runs(messages)
    store.write("progress", batch_id, runs)
    consumed = consumed_runs(seen, runs).persist()
    try:
        store.write("consumed", batch_id, consumed)
        if stream.group_id:
            store.write("offsets", batch_id, next_offsets(store, consumed, stream))
    finally:
        consumed.unpersist()


def unseen_messages(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The batch's messages once each, without the offsets that `seen` has."""
    fresh = O.without_runs(batch, seen)
    return distinct_messages(spread_by_message(fresh).select(*MESSAGE_ID, "key", "value", "timestamp"))


def count_batch(
    batch: DataFrame,
    batch_id: int,
    store: BatchStore,
    ranges: ProvinceRanges,
    settings: JobSettings,
    stream: StreamSettings = StreamSettings(),
) -> None:
    """Validate, look up and count one micro-batch and write its folders, commit record last.

    The classified lines are persisted once and feed every output of the batch; a batch with no
    new message, or one that is committed already, writes nothing.
    """
    seen = store.not_yet(batch_id)
    if seen is None:
        return
    messages = unseen_messages(batch, seen)
    columns = (*MESSAGE_ID, "value", "timestamp", "slot", "hour", "domain", "target_ip", "province")
    classified = L.classify_lines(messages, ranges, settings, columns=columns).persist()
    try:
        if classified.isEmpty():
            return
        store.begin(batch_id)
        counts = C.five_minute_counts(classified.where(F.col("status") == "ok"))
        delta = S.new_totals_side(counts).withColumn("day", F.substring("hour", 1, 8))
        store.write("deltas", batch_id, delta, partition_by="day")
        rejects = classified.where(F.col("status") != "ok").select(*MESSAGE_ID, "value", "timestamp", "status")
        store.write("rejects", batch_id, rejects, partition_by="status")
        store.write("statuses", batch_id, L.status_counts(classified))
        record_progress(classified, batch_id, seen, store, stream)
        store.commit(batch_id)
    finally:
        classified.unpersist()


def start_counts(
    spark: SparkSession,
    lines: DataFrame,
    ranges: DataFrame,
    root: str,
    settings: JobSettings | None = None,
    stream: StreamSettings | None = None,
) -> StreamingQuery:
    """Start the live job on a streaming DataFrame of log messages (LOG_SCHEMA columns).

    `root` is the job's folder on shared storage; the stream checkpoint lives below it, so a
    restart with the same root resumes where the last committed batch ended.
    """
    settings = settings or JobSettings()
    stream = stream or StreamSettings()
    store = BatchStore(spark, root)
    checked = ranges_snapshot(spark, ranges, root, settings)

    def process(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch, batch_id, store, checked, settings, stream)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
    if stream.query_name:
        writer = writer.queryName(stream.query_name)
    if stream.interval_seconds:
        writer = writer.trigger(processingTime=f"{stream.interval_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_totals(store: BatchStore, stored_cells: DataFrame | None, up_to: int | None = None) -> DataFrame:
    """The totals store as of the last committed batch (or batch `up_to`); new_count is the deltas' part.

    Before any compaction: the stored totals plus every committed delta. After one: the newest
    snapshot plus the deltas of the batches after the last one it includes.
    """
    snapshot = store.latest_snapshot()
    since = snapshot.agg(F.max("last_batch")).first()[0]
    deltas = store.deltas(since)
    if since is None:
        if stored_cells is not None:
            stored = S.read_totals(stored_cells)
        else:
            stored = store.spark.createDataFrame([], S.TOTALS_SCHEMA)
    else:
        stored = snapshot
    if up_to is not None:
        deltas = deltas.where(F.col("batch") <= up_to)
    return S.merge_counts(stored, deltas.drop("batch", "day")).select(*S.KEY_PARTS, "day", "new_count", "total_count")


def compact(store: BatchStore, stored_cells: DataFrame | None) -> int | None:
    """Fold the committed deltas into a new totals snapshot; returns the last batch it includes.

    The snapshot is a new version beside the older ones, written once and never edited; readers
    use it from the moment it is complete, with only later deltas on top, so deltas stop piling
    up in every read. Returns None when no batch is committed yet.
    """
    last = store.committed().agg(F.max("batch")).first()[0]
    if last is None:
        return None
    mark = F.lit(last).cast("bigint")
    totals = stream_totals(store, stored_cells, up_to=last).drop("new_count")
    store.publish("snapshots", last, totals.withColumn("last_batch", mark).withColumn("version", mark))
    return last


def stream_status_counts(store: BatchStore) -> DataFrame:
    """Lines per validation status over all committed batches."""
    return store.statuses().groupBy("status").agg(F.sum("line_count").cast("bigint").alias("line_count"))


def land_batch(batch: DataFrame, batch_id: int, store: BatchStore) -> None:
    """Write one micro-batch of raw messages (each once), then its progress and commit record."""
    seen = store.not_yet(batch_id)
    if seen is None:
        return
    messages = unseen_messages(batch, seen).persist()
    try:
        if messages.isEmpty():
            return
        store.begin(batch_id)
        store.write("messages", batch_id, messages)
        record_progress(messages, batch_id, seen, store, StreamSettings())
        store.commit(batch_id)
    finally:
        messages.unpersist()


def start_landing(
    spark: SparkSession, lines: DataFrame, root: str, stream: StreamSettings | None = None
) -> StreamingQuery:
    """Land a topic's messages, each once, with a checkpoint below `root`."""
    stream = stream or StreamSettings()
    store = BatchStore(spark, root)
    writer = lines.writeStream.foreachBatch(lambda df, i: land_batch(df, i, store)).option(
        "checkpointLocation", f"{root.rstrip('/')}/checkpoint"
    )
    if stream.interval_seconds:
        writer = writer.trigger(processingTime=f"{stream.interval_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()
