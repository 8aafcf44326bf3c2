"""Replay-safe output of the live job: folders that are written once, and a commit record that says
which of them count.

Layout below the job's root folder:

    deltas/batch=<n>/attempt=<a>/day=<d>/     new five-minute counts of batch n
    rejects/batch=<n>/attempt=<a>/status=<s>/ rejected raw lines of batch n
    statuses/batch=<n>/attempt=<a>/           lines per status in batch n
    progress/batch=<n>/attempt=<a>/           runs of offsets that batch n consumed
    consumed/batch=<n>/attempt=<a>/           runs of offsets that all batches up to n consumed
    offsets/batch=<n>/attempt=<a>/            where the consumer group goes on after batch n
    commits/block=<n / 1000>/                 one row per commit: batch n counts, with the files of attempt a
    ranges/<folder>/                          the range snapshot taken when the job first started
    starts/<folder>/                          the offset at which the job first started each partition
    snapshots/<folder>/                       totals folded from the stored totals and deltas up to a batch
    <table>_log/                              one row for each complete folder of the three tables above

A batch that is run again writes new folders beside the old ones. Readers see those of its last
commit, so a repeat that fails at any point leaves the committed rows as they were, and totals never
count a batch twice or half. Every reader declares its schema, so a store whose batches were all
empty still reads as an empty table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnstally.functions.keys import KEY_PARTS

DELTA_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in KEY_PARTS]
    + [T.StructField("new_count", T.LongType()), T.StructField("batch", T.LongType()), T.StructField("day", T.StringType())]
)
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("message_count", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
CONSUMED_SCHEMA = "topic string, partition int, from_offset bigint, until_offset bigint"
OFFSETS_SCHEMA = "group_id string, topic string, partition int, offset bigint, commit_ts timestamp"
COMMIT_SCHEMA = "committed_at timestamp, batch bigint, attempt string, block bigint"

# Batches whose commit records lie in one folder, so that finding the last one reads no more than that.
COMMIT_BLOCK = 1000
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in KEY_PARTS]
    + [
        T.StructField("day", T.StringType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("last_batch", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)
PUBLISHED_SCHEMA = "version bigint, folder string"
REPLACED_SCHEMA = "day string, batch bigint"
DAY_TOTALS_SCHEMA = ", ".join(f"{c} string" for c in (*KEY_PARTS, "day")) + ", total_count bigint, batch bigint"
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("batch", T.LongType()),
    ]
)


def _with_attempt(schema: T.StructType | str) -> str:
    fields = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return f"{fields}, attempt string"


class BatchStore:
    """The per-batch folders of one job (see the module description)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[int, str] = {}

    def path(self, kind: str, batch_id: int | None = None, attempt: str | None = None) -> str:
        parts = [self.root, kind]
        if batch_id is not None:
            parts.append(f"batch={batch_id}")
        if attempt is not None:
            parts.append(f"attempt={attempt}")
        return "/".join(parts)

    # writing -----------------------------------------------------------------------------

    def begin(self, batch_id: int) -> None:
        """Start writing a batch, or writing it again: from here on its tables go to new folders."""
        self._attempts[batch_id] = f"a{uuid.uuid4().hex}"

    def write(self, kind: str, batch_id: int, df: DataFrame, partition_by: str | list[str] | None = None) -> str:
        """Write the batch's table of `kind` and return its folder. It counts once the batch is committed."""
        if batch_id not in self._attempts:
            self.begin(batch_id)
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        path = self.path(kind, batch_id, self._attempts[batch_id])
        writer.parquet(path)
        return path

    def commit(self, batch_id: int) -> None:
        """Record that every output of the batch is complete; written after all of them."""
        if batch_id not in self._attempts:
            self.begin(batch_id)
        record = self.spark.range(0, 1, 1, 1).select(
            F.current_timestamp().alias("committed_at"),
            F.lit(batch_id).cast("bigint").alias("batch"),
            F.lit(self._attempts.pop(batch_id)).alias("attempt"),
        )
        record.write.mode("append").parquet(f"{self.path('commits')}/block={batch_id // COMMIT_BLOCK}")

    def publish(self, kind: str, version: int, df: DataFrame) -> None:
        """Write a table to a folder of its own, then record it. A write that never finished has no record."""
        folder = uuid.uuid4().hex
        df.write.parquet(f"{self.path(kind)}/{folder}")
        record = self.spark.range(1).select(F.lit(version).cast("bigint").alias("version"), F.lit(folder).alias("folder"))
        record.write.mode("append").parquet(self.path(f"{kind}_log"))

    # reading -----------------------------------------------------------------------------

    def published(self, kind: str) -> DataFrame | None:
        """The newest complete version of a table, or None."""
        newest = self._read(f"{kind}_log", PUBLISHED_SCHEMA).agg(F.max(F.struct("version", "folder")).alias("n")).first()["n"]
        return None if newest is None else self.spark.read.parquet(f"{self.path(kind)}/{newest['folder']}")

    def _read(self, kind: str, schema: T.StructType | str) -> DataFrame:
        try:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path(kind))
                .parquet(self.path(kind))
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def committed(self, after: int | None = None) -> DataFrame:
        """Committed batches (only those after `after`, if given), each with its last committed attempt."""
        records = self._read("commits", COMMIT_SCHEMA)
        if after is not None:
            records = records.where((F.col("block") >= after // COMMIT_BLOCK) & (F.col("batch") > after))
        newest = F.max(F.struct("committed_at", "attempt"))["attempt"]
        return records.groupBy("batch").agg(newest.alias("attempt"))

    def last_committed(self, before: int) -> tuple[int, str] | None:
        """The newest committed batch before a given one, and its attempt.

        Records are searched from the newest folder down, so this does not slow down as the job ages.
        """
        for block in range((before - 1) // COMMIT_BLOCK, -1, -1):
            records = self._read(f"commits/block={block}", "committed_at timestamp, batch bigint, attempt string")
            newest = records.where(F.col("batch") < before).agg(F.max(F.struct("batch", "committed_at", "attempt")).alias("n")).first()["n"]
            if newest is not None:
                return newest["batch"], newest["attempt"]
        return None

    def version(self, kind: str, last: tuple[int, str] | None, schema: str) -> DataFrame:
        """The table of `kind` as a committed batch wrote it (see last_committed); empty without one."""
        return self.spark.createDataFrame([], schema) if last is None else self._read(f"{kind}/batch={last[0]}/attempt={last[1]}", schema)

    def committed_only(self, kind: str, schema: T.StructType | str, after: int | None = None) -> DataFrame:
        """Rows of `kind` from committed batches (and only those after `after`, if given).

        The commit list grows by one row per batch; adaptive execution broadcasts it while its
        measured size is small and shuffles otherwise.
        """
        rows = self._read(kind, _with_attempt(schema))
        if after is not None:
            rows = rows.where(F.col("batch") > after)
        return rows.join(self.committed(after), ["batch", "attempt"], "left_semi").drop("attempt")

    def deltas(self, after: int | None = None) -> DataFrame:
        return self.committed_only("deltas", DELTA_SCHEMA, after)

    def statuses(self) -> DataFrame:
        return self.committed_only("statuses", STATUS_SCHEMA)

    def messages(self) -> DataFrame:
        return self.committed_only("messages", MESSAGE_SCHEMA)

    def latest_snapshot(self) -> DataFrame:
        """Rows of the newest totals snapshot (empty when none was taken yet)."""
        newest = self.published("snapshots")
        return self.spark.createDataFrame([], SNAPSHOT_SCHEMA) if newest is None else newest

    def apply(self, kind: str, batch_id: int, first: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write a batch's version of a table, made from the version before it, and commit it.

        `first` is the table before any batch. A repeated batch starts from the same version as the
        first time, so it adds nothing, and replaces its earlier version only when it is complete.
        """
        last = self.last_committed(batch_id)
        before = first if last is None else self.spark.read.parquet(self.path(kind, *last))
        self.begin(batch_id)
        self.write(kind, batch_id, change(before))
        self.commit(batch_id)
        return self.spark.read.parquet(self.path(kind, *self.last_committed(batch_id + 1)))

    def consumed(self, before: int) -> DataFrame:
        """The runs of offsets that committed batches before a given one consumed, merged.

        Every batch writes them anew, so only the last one's few rows are read.
        """
        return self.version("consumed", self.last_committed(before), CONSUMED_SCHEMA)

    def not_yet(self, batch_id: int) -> DataFrame | None:
        """What earlier batches consumed, or None if this one is committed already."""
        last = self.last_committed(batch_id + 1)
        return None if last and last[0] == batch_id else self.version("consumed", last, CONSUMED_SCHEMA)

    def saved_offsets(self, before: int) -> DataFrame:
        """Where the consumer group goes on after the last committed batch before a given one."""
        return self.version("offsets", self.last_committed(before), OFFSETS_SCHEMA)


def replace_day(store: BatchStore, batch_id: int, day: str, totals: DataFrame) -> None:
    """Replace one day of a `totals` table as a whole, without touching the files of other days.

    Readers see the old day until the batch's commit record is written.
    """
    store.begin(batch_id)
    store.write("totals", batch_id, totals)
    store.write("replaced", batch_id, store.spark.range(1).select(F.lit(day).alias("day")))
    store.commit(batch_id)


def totals_by_day(store: BatchStore) -> DataFrame:
    """The `totals` table, each day from the last batch that replaced it."""
    replaced = store.committed_only("replaced", REPLACED_SCHEMA).groupBy("day").agg(F.max("batch").alias("_last"))
    totals = store.committed_only("totals", DAY_TOTALS_SCHEMA).join(replaced, "day", "left")
    current = totals.where(F.col("_last").isNull() | (F.col("batch") >= F.col("_last")))
    return current.select(*KEY_PARTS, "day", "total_count")
