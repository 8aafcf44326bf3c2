"""The DNS log: a Kafka topic of delimited resolver lines, read as a batch table or a stream.

Every reader yields the same columns, `key, value, topic, partition, offset, timestamp`, so batch
jobs, streams and tests share the downstream transforms.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

MESSAGE_ID = ("topic", "partition", "offset")

# Kafka consumer settings of the original deployment mapped to Spark's Kafka source options.
EARLIEST = -2
_OFFSET_RESET = {"smallest": "earliest", "earliest": "earliest", "largest": "latest", "latest": "latest"}


def read_log(spark: SparkSession, path: str, topic: str | None = None, spread: bool = True) -> DataFrame:
    """Read a landed copy of the log (Parquet) with the declared message schema.

    With `spread`, a scan that yields fewer partitions than the session can run at once (a small
    log in one row group) is hash-partitioned on the message id, so the CPU-heavy parsing runs
    on every core. Large logs scan in many splits and are left alone.
    """
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return spread_by_message(df) if spread else df


def spread_by_message(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition on the message id when the input has fewer partitions than `partitions`
    (default: the session's parallelism). Removing copies later needs no further shuffle, since
    copies of a message share its id and land in the same partition."""
    try:
        target = partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()  # plans the scan's splits; runs nothing
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    if current >= target:
        return df
    return df.repartition(target, *MESSAGE_ID)


def starting_offsets(saved: DataFrame, topic: str, partitions: int) -> str:
    """Where Spark's Kafka source starts a topic with so many partitions, as its option text.

    `saved` has a row per partition with its next offset. Others start at the earliest message.
    """
    at = {r["partition"]: r["offset"] for r in saved.where(F.col("topic") == topic).select("partition", "offset").dropna().collect()}
    return json.dumps({topic: {str(p): at.get(p, EARLIEST) for p in range(partitions)}})


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    group_id: str | None = None,
    offset_reset: str = "smallest",
    max_offsets_per_trigger: int | None = None,
    start: str | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source that read one topic the way the job's consumer did.

    Offsets are tracked by the query checkpoint, so no auto-commit setting is passed; expired
    offsets are skipped rather than failing the query. `start` is a text of starting_offsets; it and
    `offset_reset` matter only when a query starts without a checkpoint.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": start or _OFFSET_RESET[offset_reset],
        "failOnDataLoss": "false",
        "includeHeaders": "false",
    }
    if group_id:
        options["groupIdPrefix"] = group_id
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_log_stream(
    spark: SparkSession,
    source: str = "parquet",
    path: str | None = None,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    **kafka: str,
) -> DataFrame:
    """The log as a streaming DataFrame with LOG_SCHEMA columns.

    source='kafka' reads the topic through Spark's Kafka source (pass kafka_options()); any file
    format reads landed log files with the declared schema, never an inferred one, and keeps only
    `topic` when it is given.
    """
    if source == "kafka":
        raw = spark.readStream.format("kafka").options(**kafka).load()
        return raw.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    reader = spark.readStream.format(source).schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(path)
    return df.where(F.col("topic") == topic) if topic is not None else df


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows landed twice are identical in every column, and so is anything computed from them, so
    a plain distinct over the projected columns (which must include the message id) keeps one
    row per message. That is a hash aggregate keyed by the id and its columns: the shuffle is
    uniform however skewed the content is, and it needs no sort. Project the columns you need
    before calling this so the shuffle carries only them.
    """
    missing = [c for c in MESSAGE_ID if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_messages needs the message id columns, missing {missing}")
    return df.distinct()
