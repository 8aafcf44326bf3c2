"""Alerts on the live log: lines that ask for a blocked name or are answered from a blocked network.

Every micro-batch writes its alerts as it arrives, below the job's folder (see streaming.store). The
blocklist is copied there when the job first starts, so a restart or a repeated batch judges lines alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dnstally.config import JobSettings
from dnstally.operators.blocklist import blocked_lines
from dnstally.operators.lines import parse_lines
from dnstally.session import snapshot
from dnstally.sources.log import MESSAGE_ID
from dnstally.streaming.job import StreamSettings, record_progress, unseen_messages
from dnstally.streaming.store import BatchStore

ALERT_SCHEMA = (
    "topic string, partition int, offset bigint, client_ip string, domain string, blocked_name string, "
    "blocked_network string, batch bigint"
)


def alert_batch(batch: DataFrame, batch_id: int, store: BatchStore, blocklist: DataFrame, settings: JobSettings) -> None:
    """Write the alerts of a batch's new messages, then its commit record; a committed batch is left as it is."""
    seen = store.not_yet(batch_id)
    if seen is None:
        return
    messages = unseen_messages(batch, seen)
    lines = snapshot(parse_lines(messages, settings, keep_lookups_only=True, carry=(*MESSAGE_ID, "src_ip", "domain", "answers")))
    store.begin(batch_id)
    alerts = blocked_lines(lines, blocklist).withColumnRenamed("src_ip", "client_ip")
    store.write("alerts", batch_id, alerts.select(*MESSAGE_ID, "client_ip", "domain", "blocked_name", "blocked_network"))
    record_progress(messages, batch_id, seen, store, StreamSettings())
    store.commit(batch_id)


def start_alerts(
    spark: SparkSession, lines: DataFrame, blocklist: DataFrame, root: str, settings: JobSettings, stream: StreamSettings | None = None
) -> StreamingQuery:
    """Start watching a streaming DataFrame of log messages; a restart with the same root goes on from there."""
    stream = stream or StreamSettings()
    store = BatchStore(spark, root)
    if store.published("blocklist") is None:
        store.publish("blocklist", 0, blocklist.select("entry"))
    fixed = store.published("blocklist")
    writer = lines.writeStream.foreachBatch(lambda batch, i: alert_batch(batch, i, store, fixed, settings))
    writer = writer.option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
    if stream.interval_seconds:
        return writer.trigger(processingTime=f"{stream.interval_seconds} seconds").start()
    return writer.trigger(availableNow=True).start()
