"""Reports over valid queries: daily and hourly totals, top lists, spikes, lateness, answer
fan-out and first sightings.

Inputs are one row per message (ok_lines). Every report aggregates with a partial phase first,
and every top list ranks already aggregated rows with row_number(), for which Spark keeps a
partial top-k per partition ahead of the shuffle; a hot name or hour never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnstally.functions.network import answer_entries
from dnstally.functions.times import query_instant, seconds_between

SLOTS_PER_DAY = 288

# Delay bands of the lateness profile: (name, exclusive upper bound in seconds), in order.
DELAY_BANDS: tuple[tuple[str, float | None], ...] = (
    ("early", 0.0),
    ("under_1m", 60.0),
    ("1m_5m", 300.0),
    ("5m_1h", 3600.0),
    ("1h_6h", 21600.0),
    ("6h_24h", 86400.0),
    ("over_24h", None),
)


def top_ranked(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k within each group by `order` (row_number, so ties get distinct ranks)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def day_totals(lines: DataFrame) -> DataFrame:
    """Lines and distinct names per day and user type (user types compare as exact text)."""
    return lines.groupBy("day", "user_type").agg(
        F.count(F.lit(1)).alias("query_count"), F.count_distinct("domain").alias("domain_count")
    )


def top_domains_per_slot(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most queried names of each five-minute slot; ties by name in binary order."""
    counts = lines.groupBy("hour", "slot", "domain").agg(F.count(F.lit(1)).alias("query_count"))
    return top_ranked(counts, ["hour", "slot"], [F.desc("query_count"), F.asc("domain")], k).select(
        "hour", "slot", "rank", "domain", "query_count"
    )


def top_answer_ips(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k first answers returned most each day (no-answer values excluded), with distinct names."""
    answered = lines.where(~F.col("target_ip").isin("-1", ""))
    counts = answered.groupBy("day", "target_ip").agg(
        F.count(F.lit(1)).alias("query_count"), F.count_distinct("domain").alias("domain_count")
    )
    return top_ranked(counts, ["day"], [F.desc("query_count"), F.asc("target_ip")], k).select(
        "day", "rank", "target_ip", "query_count", "domain_count"
    )


def user_type_mix(lines: DataFrame) -> DataFrame:
    """Lines per hour and user type, and their share of the hour."""
    counts = lines.groupBy("hour", "user_type").agg(F.count(F.lit(1)).alias("query_count"))
    hour_total = F.sum("query_count").over(Window.partitionBy("hour"))
    return counts.withColumn("share", F.col("query_count") / hour_total)


def top_clients(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest client addresses of each hour, with user type and distinct names."""
    counts = lines.groupBy("hour", "src_ip", "user_type").agg(
        F.count(F.lit(1)).alias("query_count"), F.count_distinct("domain").alias("domain_count")
    )
    return top_ranked(counts, ["hour"], [F.desc("query_count"), F.asc("src_ip")], k).select(
        "hour", "rank", "src_ip", "user_type", "query_count", "domain_count"
    )


def slot_spikes(lines: DataFrame, min_count: int = 20, factor: float = 10.0) -> DataFrame:
    """Slots where a name has at least min_count lines and factor x its average slot of the day.

    baseline = the name's lines that day / 288. The daily total is a window over one name's slots
    of one day, at most a few hundred rows.
    """
    per_slot = lines.groupBy("day", "hour", "slot", "domain").agg(F.count(F.lit(1)).alias("query_count"))
    baseline = F.sum("query_count").over(Window.partitionBy("day", "domain")) / F.lit(float(SLOTS_PER_DAY))
    return (
        per_slot.withColumn("baseline", baseline)
        .where((F.col("query_count") >= min_count) & (F.col("query_count") >= F.lit(factor) * F.col("baseline")))
        .select("day", "hour", "slot", "domain", "query_count", "baseline")
    )


def arrival_delays(lines: DataFrame) -> DataFrame:
    """Lines whose time field is a real date and time, with delay_s = broker time - query time."""
    qtime = query_instant(F.col("time_text"))
    return lines.withColumn("_q", qtime).where(F.col("_q").isNotNull()).withColumn(
        "delay_s", seconds_between(F.col("timestamp"), F.col("_q"))
    ).drop("_q")


def delay_band(delay: F.Column) -> F.Column:
    expr = None
    for name, bound in DELAY_BANDS:
        if bound is None:
            expr = expr.otherwise(F.lit(name))
        elif expr is None:
            expr = F.when(delay < bound, F.lit(name))
        else:
            expr = expr.when(delay < bound, F.lit(name))
    return expr


def lateness_profile(lines: DataFrame) -> DataFrame:
    """Lines and the largest delay per delay band."""
    delays = arrival_delays(lines)
    return delays.groupBy(delay_band(F.col("delay_s")).alias("band")).agg(
        F.count(F.lit(1)).alias("line_count"), F.max("delay_s").alias("max_delay_s")
    )


def answer_ip_fanout(lines: DataFrame) -> DataFrame:
    """Per day and name: lines, distinct answer entries, and distinct real first answers.

    Lines are first combined per (day, name, answer list), which collapses the bulk of repeated
    answers before the list is exploded.
    """
    per_list = lines.groupBy("day", "domain", "answers", "target_ip").agg(F.count(F.lit(1)).alias("n"))
    exploded = per_list.select(
        "day", "domain", "n",
        F.when(~F.col("target_ip").isin("-1", ""), F.col("target_ip")).alias("_first"),
        F.posexplode_outer(F.array_distinct(answer_entries(F.col("answers")))).alias("_pos", "_entry"),
    )
    return exploded.groupBy("day", "domain").agg(
        F.sum(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), F.col("n"))).alias("line_count"),
        F.count_distinct("_entry").alias("address_count"),
        F.count_distinct("_first").alias("first_ip_count"),
    )


def resolution_history(lines: DataFrame) -> DataFrame:
    """Per name and answer address: first and last query time (as text) and lines with the pair.

    Lines are combined per (name, answer list) before the list is exploded.
    """
    per_list = lines.groupBy("domain", "answers").agg(
        F.min("time_text").alias("_first"), F.max("time_text").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    pairs = per_list.withColumn("address", F.explode(F.array_distinct(answer_entries(F.col("answers")))))
    return pairs.groupBy("domain", "address").agg(
        F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"), F.sum("_n").alias("line_count")
    )


def no_answer_share(lines: DataFrame) -> DataFrame:
    """Per day and name: lines, lines without an answer, and their share."""
    return (
        lines.groupBy("day", "domain")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum((F.col("target_ip") == "-1").cast("bigint")).alias("no_answer_count"),
        )
        .withColumn("no_answer_share", F.col("no_answer_count") / F.col("line_count"))
    )


def domain_first_seen(lines: DataFrame) -> DataFrame:
    """Per name: first hour text, first broker arrival and lines."""
    return lines.groupBy("domain").agg(
        F.min("hour").alias("first_hour"),
        F.min("timestamp").alias("first_arrival"),
        F.count(F.lit(1)).alias("line_count"),
    )


def approx_distinct_domains(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines (exact) and an HyperLogLog++ estimate of distinct names per hour and user type."""
    return lines.groupBy("hour", "user_type").agg(
        F.count(F.lit(1)).alias("query_count"),
        F.approx_count_distinct("domain", rsd).alias("distinct_domains"),
    )


def approx_top_domains(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Names with at least `share` of a day's lines, with their counts and the day's lines.

    Counting per (day, name) with partial aggregation is cheap enough to give exact counts, which
    satisfy any error bound; the day totals come from the same counts.
    """
    per_name = lines.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("est_count"))
    # One row per day; joined back rather than windowed, so a day's names never share one task.
    day_lines = per_name.groupBy("day").agg(F.sum("est_count").alias("day_lines"))
    return (
        per_name.join(day_lines, "day")
        .where(F.col("est_count") >= F.lit(share) * F.col("day_lines"))
        .select("day", "domain", "est_count", "day_lines")
    )


def approx_lateness_quantiles(lines: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per topic: lines with a real query time and approximate p50, p90, p99, p99.9 delays."""
    delays = arrival_delays(lines)
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99, 0.999], accuracy)
    return delays.groupBy("topic").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q")).select(
        "topic",
        "line_count",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99", "p999"))],
    )
