"""The query archive: the raw log as a typed table, kept by day of the query.

Every message is written once, either as a typed query or, with the reason, as it came. Both lie in one
table, `queries/batch=<n>/attempt=<a>/reason=<r>/day=<d>/`, so a run reads the log's text once and readers
of a few days open only those days' files. Runs record the offsets that they read, and later ones skip
them, so archiving the same log again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnstally.config import JobSettings
from dnstally.functions.domains import normalize_domain
from dnstally.functions.network import answer_entries
from dnstally.functions.times import day_text, query_instant
from dnstally.operators.lines import fence, with_field_checks, with_fields
from dnstally.sources.log import MESSAGE_ID
from dnstally.streaming.job import StreamSettings, record_progress, unseen_messages
from dnstally.streaming.store import BatchStore

QUERY_COLUMNS = {
    "topic": "string",
    "partition": "int",
    "offset": "bigint",
    "arrived_at": "timestamp",
    "client_ip": "string",
    "domain": "string",
    "query_time": "timestamp",
    "answers": "array<string>",
    "qtype": "int",
    "rcode": "int",
    "ttl": "int",
    "resolver": "string",
}
ARCHIVE_SCHEMA = ", ".join(f"`{c}` {t}" for c, t in QUERY_COLUMNS.items()) + (
    ", key string, value string, batch bigint, reason string, day string"
)
TYPED = "none"


def _number(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]+\z"), text).try_cast("int")


def typed_queries(messages: DataFrame, settings: JobSettings) -> DataFrame:
    """Each message as a typed query (reason TYPED, with its day), or unchanged with the reason why not.

    Reasons, the first that applies: too_few_fields; field_0 to field_3, a field that breaks its rule;
    bad_time, a time that does not exist. Fields after the fourth may be missing or malformed, which
    gives null, and names are kept whether or not they are valid.
    """
    checked = with_field_checks(with_fields(messages, settings), settings)
    field = lambda i: F.get("fields", i)
    reason = F.when(~F.col("enough_fields"), F.lit("too_few_fields"))
    for i in range(len(settings.log.rules)):
        reason = reason.when(~F.col(f"f{i}_ok"), F.lit(f"field_{i}"))
    parsed = checked.withColumn("query_time", query_instant(field(2)))
    parsed = parsed.withColumn("reason", reason.when(F.isnull("query_time"), F.lit("bad_time")).otherwise(F.lit(TYPED)))
    parsed = fence(parsed, [*MESSAGE_ID, "key", "value", "timestamp", "fields", "query_time", "reason"])

    typed = F.col("reason") == TYPED
    values = {
        "client_ip": field(0),
        "domain": normalize_domain(field(1)),
        "query_time": F.col("query_time"),
        "answers": answer_entries(field(3)),
        "qtype": _number(field(4)),
        "rcode": _number(field(5)),
        "ttl": _number(field(6)),
        "resolver": F.nullif(field(7), F.lit("")),
    }
    return parsed.select(
        *MESSAGE_ID,
        F.col("timestamp").alias("arrived_at"),
        *[F.when(typed, value).alias(name) for name, value in values.items()],
        *[F.when(~typed, F.col(c)).alias(c) for c in ("key", "value")],
        "reason",
        F.when(typed, day_text(field(2))).alias("day"),
    )


def archive_batch(log: DataFrame, batch_id: int, store: BatchStore, settings: JobSettings) -> None:
    """Archive the messages of a batch that no earlier batch has; a committed batch is left as it is."""
    seen = store.not_yet(batch_id)
    if seen is None:
        return
    store.begin(batch_id)
    path = store.write("queries", batch_id, typed_queries(unseen_messages(log, seen), settings), ["reason", "day"])
    written = store.spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    record_progress(written.select(*MESSAGE_ID), batch_id, seen, store, StreamSettings())
    store.commit(batch_id)


def archive_log(log: DataFrame, store: BatchStore, settings: JobSettings) -> None:
    """Archive what is new in a log, as the batch after the last one."""
    last = store.committed().agg(F.max("batch")).first()[0]
    archive_batch(log, 0 if last is None else last + 1, store, settings)


def archived_queries(store: BatchStore) -> DataFrame:
    """The typed queries, with the day that their files lie under."""
    return store.committed_only("queries", ARCHIVE_SCHEMA).where(F.col("reason") == TYPED).select(*QUERY_COLUMNS, "day")


def set_aside_messages(store: BatchStore) -> DataFrame:
    """The messages that could not be typed, as they came, with the reason."""
    rows = store.committed_only("queries", ARCHIVE_SCHEMA).where(F.col("reason") != TYPED)
    return rows.select(*MESSAGE_ID, "key", "value", F.col("arrived_at").alias("timestamp"), "reason")
