"""Five-minute query counts and the records derived from them.

Counting is one hash aggregate with a partial (map-side) phase, so a name that takes a large
share of all lines is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstally.config import NO_DOMAIN_LEVEL, NO_MAIN_DOMAIN
from dnstally.functions.keys import composite_key, salted_row_key
from dnstally.functions.times import query_instant, slot_end

COUNT_KEY = ("slot", "hour", "domain", "target_ip", "user_type", "province")


def five_minute_counts(lines: DataFrame) -> DataFrame:
    """Count lines per slot, hour, domain, first answer, user type and province.

    `lines` holds one row per message (ok_lines). Adds day (first 8 characters of hour).
    """
    return (
        lines.groupBy(*COUNT_KEY)
        .agg(F.count(F.lit(1)).alias("query_count"))
        .select(*COUNT_KEY, F.substring("hour", 1, 8).alias("day"), "query_count")
    )


def late_counts(lines: DataFrame) -> DataFrame:
    """five_minute_counts plus late_count: lines whose broker time is after their slot's end.

    `lines` needs time_text and timestamp. The slot ends at the hour's start plus slot x 5
    minutes, reading the query time as UTC; a line whose time is not a real date and time counts
    in query_count and never as late.
    """
    real_time = query_instant(F.col("time_text")).isNotNull()
    late = F.coalesce(real_time & (F.col("timestamp") > slot_end(F.col("time_text"), F.col("slot"))), F.lit(False))
    return (
        lines.withColumn("_late", late.cast("bigint"))
        .groupBy(*COUNT_KEY)
        .agg(F.count(F.lit(1)).alias("query_count"), F.sum("_late").alias("late_count"))
        .select(*COUNT_KEY, F.substring("hour", 1, 8).alias("day"), "query_count", "late_count")
    )


def hourly_rollup(counts: DataFrame) -> DataFrame:
    """Roll five-minute counts up to hours per domain, user type and province."""
    return counts.groupBy("hour", "domain", "user_type", "province").agg(
        F.sum("query_count").alias("query_count"),
        F.count_distinct("slot").alias("active_slots"),
    )


def with_composite_key(
    counts: DataFrame, main_domain: str | None = None, domain_level: str | None = None
) -> DataFrame:
    """Add the eight-part store key. Without main_domain/domain_level columns the placeholders
    'NULL' and '3' stand in their parts."""
    main = F.col(main_domain) if main_domain else F.lit(NO_MAIN_DOMAIN)
    level = F.col(domain_level) if domain_level else F.lit(NO_DOMAIN_LEVEL)
    key = composite_key(
        F.col("slot"), F.col("hour"), F.col("domain"), main, level,
        F.col("target_ip"), F.col("user_type"), F.col("province"),
    )
    return counts.withColumn("composite_key", key)


def count_records(counts: DataFrame) -> DataFrame:
    """The store record of each count: composite key, count and day."""
    return with_composite_key(counts).select(
        "composite_key", "query_count", F.substring("hour", 1, 8).alias("day")
    )


def count_cells(
    counts: DataFrame,
    family: str = "f",
    count_qualifier: str = "dns_cnt",
    day_qualifier: str = "day",
    count_col: str = "query_count",
) -> DataFrame:
    """Lay out each count as two cells under its salted row key: the count and the day."""
    keyed = with_composite_key(counts).withColumn("row_key", salted_row_key(F.col("composite_key")))
    return to_cells(keyed, family, count_qualifier, day_qualifier, count_col)


def to_cells(
    keyed: DataFrame, family: str, count_qualifier: str, day_qualifier: str, count_col: str
) -> DataFrame:
    """Two cells per keyed row: (row_key, family, count qualifier, count) and the day cell."""
    cells = F.array(
        F.struct(F.lit(count_qualifier).alias("qualifier"), F.col(count_col).cast("string").alias("value")),
        F.struct(F.lit(day_qualifier).alias("qualifier"), F.col("day").cast("string").alias("value")),
    )
    return keyed.select("row_key", F.inline(cells)).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value"
    )
