"""Batch jobs of the counting pipeline: line statuses, parsed queries and five-minute counts.

Each job takes the session and the folder holding the input tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.config import JobSettings
from dnstally.functions.keys import salted_row_key
from dnstally.operators import counts as C
from dnstally.operators import lines as L
from dnstally.plans.tables import Tables
from dnstally.session import new_work_dir
from dnstally.sources.log import MESSAGE_ID, distinct_messages


def _tables(spark: SparkSession, folder: str, province: str = "1") -> Tables:
    return Tables(spark, folder, JobSettings(province=province))


def five_minute_counts(spark: SparkSession, folder: str, province: str = "1") -> DataFrame:
    """Valid queries per five-minute slot, hour, domain, first answer, user type and province."""
    t = _tables(spark, folder, province)
    return C.five_minute_counts(L.ok_lines(t.log(), t.province, t.settings))


def late_counts(spark: SparkSession, folder: str, province: str = "1") -> DataFrame:
    """Five-minute counts with how many of each total arrived after its slot ended."""
    t = _tables(spark, folder, province)
    lines = L.ok_lines(
        t.log(), t.province, t.settings,
        columns=("slot", "hour", "domain", "target_ip", "user_type", "province", "time_text", "timestamp"),
    )
    return C.late_counts(lines)


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute counts rolled up to hours per domain, user type and province."""
    return C.hourly_rollup(five_minute_counts(spark, folder))


def composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The store's eight-part text key of each five-minute count."""
    counts = five_minute_counts(spark, folder)
    return C.with_composite_key(counts).select(*C.COUNT_KEY, "composite_key")


def salted_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each composite key with its MD5-salted row key."""
    keys = composite_keys(spark, folder)
    return keys.select("composite_key", salted_row_key(F.col("composite_key")).alias("row_key"))


def count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each counted group as a store record: composite key, count and day."""
    return C.count_records(five_minute_counts(spark, folder))


def count_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each five-minute count as two store cells (count and day) under its salted row key."""
    return C.count_cells(five_minute_counts(spark, folder))


def _statuses(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Status and the given columns of every line of the topic, once; narrow columns keep the shuffle small."""
    t = _tables(spark, folder)
    classified = L.classify_lines(t.log(), t.province, t.settings, columns=(*MESSAGE_ID, *columns))
    return distinct_messages(classified.select(*MESSAGE_ID, *columns, "status"))


def rejected_lines(spark: SparkSession, folder: str, province: str = "1", path: str | None = None) -> DataFrame:
    """Every line of the topic once, with its raw value and validation status.

    The lines are written to `path`, by default a new work folder, with a folder for each status.
    """
    t = _tables(spark, folder, province)
    path = path or new_work_dir(spark, "statuses")
    L.write_by_status(L.line_status(t.log(), t.province, t.settings), path)
    return L.read_by_status(spark, path)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per validation status."""
    return L.status_counts(_statuses(spark, folder))


def reject_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per validation status and hour (UTC) of arrival at the broker."""
    seconds = F.unix_seconds("timestamp")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("arrival_hour")
    return _statuses(spark, folder, "timestamp").groupBy(hour, "status").agg(F.count(F.lit(1)).alias("line_count"))


def reject_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Five example lines per rejection status, smallest (partition, offset) first."""
    return L.status_examples(_statuses(spark, folder, "value"))


def parse_queries(spark: SparkSession, folder: str, province: str = "1") -> DataFrame:
    """Parsed query records of the lines that reach the lookup (ok, bad_domain, unknown_ip)."""
    t = _tables(spark, folder, province)
    columns = (*MESSAGE_ID, "slot", "hour", "domain", "target_ip", "province")
    classified = L.classify_lines(t.log(), t.province, t.settings, columns=columns)
    parsed = classified.where(F.col("status").isin("ok", "bad_domain", "unknown_ip"))
    return distinct_messages(
        parsed.select(*MESSAGE_ID, "slot", "hour", "domain", "target_ip", "user_type", "province")
    )


def usable_queries(spark: SparkSession, folder: str, province: str = "1") -> DataFrame:
    """Parsed queries with a known client and a valid domain; no-answer queries stay."""
    t = _tables(spark, folder, province)
    return L.ok_lines(
        t.log(), t.province, t.settings,
        columns=("slot", "hour", "domain", "target_ip", "user_type", "province"),
    )
