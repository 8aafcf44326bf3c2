"""Log positions: consumed offset ranges, committed offsets, restart points, lag, gaps, arrival
rates, and copies of messages.

Per-partition figures are aggregates (min, max, count) with a partial phase, so a Kafka
partition of any size never has to fit one task; only the gap search orders offsets, and it
does so in bounded chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstally.operators.scan import with_prior_max
from dnstally.session import snapshot
from dnstally.sources.log import MESSAGE_ID, distinct_messages

# Offsets are scanned in chunks of 2**OFFSET_CHUNK_BITS consecutive positions.
OFFSET_CHUNK_BITS = 20

# Rows of offset runs and resume points (some 50 bytes each) up to which a log is joined by broadcast.
BROADCAST_RUNS = 500_000

# Offset runs up to which a message is compared with every run of its partition.
FEW_RUNS = 1000


def offset_ranges(log: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset, exclusive end (the offset to save next) and the
    number of distinct offsets."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("message_count"),
    )


def offset_words(log: DataFrame) -> DataFrame:
    """The offsets of a log as the bits of numbers: bit i of a word's bits stands for offset 64 * word + i.

    Offsets without gaps thus become one row for 64 of them, so putting them in order takes little memory.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("offset").bitwiseAND(63).cast("int"))
    return log.groupBy("topic", "partition", F.shiftright("offset", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def runs_in_words(words: DataFrame) -> DataFrame:
    """The runs of offsets within each row of offset_words."""
    bits, first = F.col("bits"), F.shiftleft("word", 6)
    places = lambda marks: F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("getbit", marks, i) == 1)
    begins = bits.bitwiseAND(F.bitwise_not(F.shiftleft("bits", 1)))
    ends = bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned("bits", 1)))
    within = F.zip_with(places(begins), places(ends), lambda a, b: F.struct((first + a).alias("from_offset"), (first + b + 1).alias("until_offset")))
    whole = F.array(F.struct(first.alias("from_offset"), (first + 64).alias("until_offset")))
    return words.select("topic", "partition", F.inline(F.when(bits == -1, whole).otherwise(within)))


def offset_runs(log: DataFrame, chunk_bits: int = OFFSET_CHUNK_BITS) -> DataFrame:
    """The offsets of a log as runs without a gap, in the columns of offset_ranges plus chunk.

    Runs are cut at multiples of 2**chunk_bits, at least 64 (chunk numbers them), so no task orders more
    offsets than that. A log in Kafka's order has one run per partition and chunk.
    """
    runs = runs_in_words(offset_words(log)).withColumn("chunk", F.shiftright("from_offset", chunk_bits))
    in_order = Window.partitionBy("topic", "partition", "chunk").orderBy("from_offset")
    length = F.col("until_offset") - F.col("from_offset")
    # Offsets missing before a row: the same for all rows of a run.
    missing = F.col("until_offset") - F.sum(length).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return runs.withColumn("_run", missing).groupBy("topic", "partition", "chunk", "_run").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum(length).alias("message_count"),
    ).drop("_run")


def merged_runs(runs: DataFrame) -> DataFrame:
    """Runs of offsets joined where one ends at or after the next one's start.

    A partition that arrives in order has a single run, whatever its length; each gap adds one.
    """
    in_order = Window.partitionBy("topic", "partition").orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = runs.select("topic", "partition", "from_offset", "until_offset").withColumn("_reached", reached)
    begins = F.col("_reached").isNull() | (F.col("from_offset") > F.col("_reached"))
    return (
        placed.withColumn("_run", F.sum(begins.cast("long")).over(in_order))
        .groupBy("topic", "partition", "_run")
        .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))
        .drop("_run")
    )


def without_runs(log: DataFrame, runs: DataFrame, chunk_bits: int = OFFSET_CHUNK_BITS) -> DataFrame:
    """The messages of a log whose offsets lie in none of the runs (topic, partition, from_offset, until_offset).

    There are few runs as long as offsets arrive nearly in order, and a message is then compared with
    all of its partition. More than FEW_RUNS are first cut to the offsets that the log has, and then
    into chunks; beyond BROADCAST_RUNS of those both sides are shuffled on the chunk.
    """
    n_runs = runs.count()
    if n_runs == 0:
        return log
    if n_runs <= FEW_RUNS:
        few = F.broadcast(runs.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), "from_offset", "until_offset"))
        inside = (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
        return log.join(few, inside & (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset")), "left_anti")
    span = log.groupBy("topic", "partition").agg(F.min("offset").alias("_low"), (F.max("offset") + 1).alias("_high"))
    first, end = F.greatest("from_offset", "_low"), F.least("until_offset", "_high")
    near = runs.join(span, ["topic", "partition"]).select("topic", "partition", first.alias("_from"), end.alias("_until"))
    chunks = F.sequence(F.shiftright("_from", chunk_bits), F.shiftright(F.col("_until") - 1, chunk_bits))
    seen = snapshot(near.where("_from < _until").select("*", F.explode(chunks).alias("_chunk")))
    if seen.count() <= BROADCAST_RUNS:
        seen = F.broadcast(seen)
    inside = (
        (log["topic"] == seen["topic"])
        & (log["partition"] == seen["partition"])
        & (F.shiftright(log["offset"], chunk_bits) == seen["_chunk"])
        & (log["offset"] >= seen["_from"])
        & (log["offset"] < seen["_until"])
    )
    return log.join(seen, inside, "left_anti")


def as_commits(progress: DataFrame, group_id: str) -> DataFrame:
    """A consumed-offset table as the group's commits: the next offset to read per partition.

    Saved after the batch's output is written, it is where a restart resumes.
    """
    return progress.groupBy("topic", "partition").agg(
        F.lit(group_id).alias("group_id"),
        F.max("until_offset").alias("offset"),
        F.current_timestamp().alias("commit_ts"),
    ).select("group_id", "topic", "partition", "offset", "commit_ts")


def unbroken_commits(consumed: DataFrame, starts: DataFrame, group_id: str) -> DataFrame:
    """Merged runs as the group's commits, where offsets may arrive in any order.

    The offset saved for a partition is the first one not consumed from its start on: resume_offset
    in `starts`, or 0. What arrives later below other consumed offsets is thus not passed over.
    """
    begun = consumed.join(starts.select("topic", "partition", "resume_offset"), ["topic", "partition"], "left")
    begun = begun.withColumn("_start", F.coalesce("resume_offset", F.lit(0)))
    unbroken = F.when((F.col("from_offset") <= F.col("_start")) & (F.col("until_offset") >= F.col("_start")), F.col("until_offset"))
    return begun.groupBy("topic", "partition").agg(
        F.lit(group_id).alias("group_id"),
        F.coalesce(F.max(unbroken), F.min("_start")).alias("offset"),
        F.current_timestamp().alias("commit_ts"),
    ).select("group_id", "topic", "partition", "offset", "commit_ts")


def latest_commits(commits: DataFrame) -> DataFrame:
    """The current commit of each group for each partition: latest commit_ts, ties to the larger
    offset with nulls last; commit_count counts distinct commit rows."""
    key = ["group_id", "topic", "partition"]
    distinct = commits.distinct()
    # Two hash aggregates: the newest commit time per partition, then the largest offset among
    # the commits at that time (max ignores nulls, so a null offset only wins when all are null).
    newest = distinct.groupBy(*key).agg(
        F.max("commit_ts").alias("commit_ts"), F.count(F.lit(1)).alias("commit_count")
    )
    at_newest = distinct.join(newest.select(*key, "commit_ts"), [*key, "commit_ts"])
    offsets = at_newest.groupBy(*key).agg(F.max("offset").alias("offset"))
    return newest.join(offsets, key).select(*key, "offset", "commit_ts", "commit_count")


def partition_bounds(log: DataFrame) -> DataFrame:
    """Per (topic, partition): earliest retained offset and the end (largest + 1)."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end_offset")
    )


def resume_points(bounds: DataFrame, current: DataFrame) -> DataFrame:
    """Where a group resumes in each partition: its committed offset if that is still retained,
    else the earliest offset. `current` is latest_commits of one group."""
    saved = current.select("topic", "partition", F.col("offset").alias("committed"))
    joined = bounds.join(saved, ["topic", "partition"], "left")
    resume = F.when(
        F.col("committed").isNotNull() & (F.col("committed") >= F.col("earliest")), F.col("committed")
    ).otherwise(F.col("earliest"))
    return joined.withColumn("resume_offset", resume)


def resume_from_offsets(log: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """The messages a group has not processed yet, each once, from its resume point on.

    The resume table has one row per log partition. It is counted, and broadcast to the scan up to
    BROADCAST_RUNS rows, so that log rows are not shuffled on their partition.
    """
    current = latest_commits(commits.where(F.col("group_id") == group_id))
    points = snapshot(resume_points(partition_bounds(log), current).select("topic", "partition", "resume_offset"))
    if points.count() <= BROADCAST_RUNS:
        points = F.broadcast(points)
    pending = log.join(points, ["topic", "partition"]).where(
        F.col("offset") >= F.col("resume_offset")
    )
    return distinct_messages(pending.select(*MESSAGE_ID, "key", "value", "timestamp"))


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """For every consumer group and every log partition: committed offset, resume point, end,
    lag (offsets not yet read) and whether the commit has expired.

    The result is by definition the product of the groups with the partitions; both inputs are
    aggregates (a few groups, one row per Kafka partition).
    """
    bounds = partition_bounds(log)
    groups = commits.select("group_id").distinct()
    current = latest_commits(commits).select("group_id", "topic", "partition", F.col("offset").alias("committed"))
    grid = bounds.crossJoin(groups)
    joined = grid.join(current, ["group_id", "topic", "partition"], "left")
    resume = F.when(
        F.col("committed").isNotNull() & (F.col("committed") >= F.col("earliest")), F.col("committed")
    ).otherwise(F.col("earliest"))
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "committed",
        resume.alias("resume_offset"),
        "end_offset",
        (F.col("end_offset") - resume).alias("lag"),
        F.coalesce(F.col("committed") < F.col("earliest"), F.lit(False)).alias("expired"),
    )


def offset_gaps(log: DataFrame, chunk_bits: int = OFFSET_CHUNK_BITS) -> DataFrame:
    """Maximal runs of offsets missing inside each partition's retained range."""
    offsets = log.select("topic", "partition", "offset").distinct()
    scanned = with_prior_max(
        offsets,
        ["topic", "partition"],
        ["offset"],
        F.col("offset"),
        F.shiftright("offset", chunk_bits),
        "_prev",
    )
    return scanned.where(F.col("offset") > F.col("_prev") + 1).select(
        "topic",
        "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("gap_size"),
    )


def ingest_rate(log: DataFrame) -> DataFrame:
    """Messages and value bytes (UTF-8) per partition per broker minute, each message once."""
    messages = distinct_messages(
        log.select(*MESSAGE_ID, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"))
    )
    return messages.groupBy("topic", "partition", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("message_count"), F.sum("_bytes").cast("bigint").alias("value_bytes")
    )


def producer_duplicates(log: DataFrame) -> DataFrame:
    """Values stored at two or more positions of the same topic, with copies and first/last time.

    Messages are made distinct first (a uniform shuffle on the id); the count per value then has
    a partial phase, so a value repeated very often is combined before it is shuffled.
    """
    messages = distinct_messages(
        log.where(F.col("value").isNotNull() & (F.col("value") != "")).select(*MESSAGE_ID, "value", "timestamp")
    )
    return (
        messages.groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("copies") >= 2)
    )
