"""Report jobs over the valid queries of the log: totals, top lists, shares, spikes, lateness,
domain roll-ups and name clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.functions.times import query_instant
from dnstally.operators import caches
from dnstally.operators import clusters as K
from dnstally.operators import counts as C
from dnstally.operators import domains as D
from dnstally.operators import lines as L
from dnstally.operators import reports as R
from dnstally.operators.lookalikes import lookalikes
from dnstally.operators.strangeness import name_strangeness
from dnstally.plans.tables import Tables
from dnstally.session import snapshot
from dnstally.sources.log import MESSAGE_ID, distinct_messages


def _ok(spark: SparkSession, folder: str, columns: Sequence[str]) -> tuple[Tables, DataFrame]:
    t = Tables(spark, folder)
    return t, L.ok_lines(t.log(), t.province, t.settings, columns=tuple(columns))


def day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid queries and distinct names per day and user type."""
    return R.day_totals(_ok(spark, folder, ("day", "domain", "user_type"))[1])


def top_domains_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most queried names of each five-minute slot."""
    return R.top_domains_per_slot(_ok(spark, folder, ("hour", "slot", "domain"))[1])


def top_answer_ips(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most returned first answers of each day, with how many names point to them."""
    return R.top_answer_ips(_ok(spark, folder, ("day", "domain", "target_ip"))[1])


def user_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Valid queries per hour and user type, with the share of the hour."""
    return R.user_type_mix(_ok(spark, folder, ("hour", "user_type"))[1])


def top_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest client addresses of each hour."""
    return R.top_clients(_ok(spark, folder, ("hour", "src_ip", "user_type", "domain"))[1])


def slot_spikes(spark: SparkSession, folder: str, min_count: int = 20, factor: float = 10.0) -> DataFrame:
    """Five-minute slots where a name is queried far above its average slot of the day."""
    return R.slot_spikes(_ok(spark, folder, ("day", "hour", "slot", "domain"))[1], min_count, factor)


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late valid lines reach the broker after their query time, per delay band."""
    return R.lateness_profile(_ok(spark, folder, ("time_text", "timestamp"))[1])


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay quantiles per topic."""
    return R.approx_lateness_quantiles(_ok(spark, folder, ("time_text", "timestamp"))[1])


def approx_distinct_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct names per hour and user type."""
    return R.approx_distinct_domains(_ok(spark, folder, ("hour", "user_type", "domain"))[1])


def approx_top_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Names with at least 0.1% of a day's valid queries."""
    return R.approx_top_domains(_ok(spark, folder, ("day", "domain"))[1])


def answer_ip_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and name, distinct answer addresses and distinct first answers."""
    return R.answer_ip_fanout(_ok(spark, folder, ("day", "domain", "answers", "target_ip"))[1])


def resolution_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every address each name has resolved to, from when until when and how often."""
    return R.resolution_history(_ok(spark, folder, ("domain", "answers", "time_text"))[1])


def no_answer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and name, the share of valid queries without an answer."""
    return R.no_answer_share(_ok(spark, folder, ("day", "domain", "target_ip"))[1])


def domain_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First hour and first arrival of every valid name."""
    return R.domain_first_seen(_ok(spark, folder, ("domain", "hour", "timestamp"))[1])


def enriched_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute counts keyed with main domain and level."""
    t, lines = _ok(spark, folder, ("slot", "hour", "domain", "target_ip", "user_type", "province"))
    return D.enriched_counts(C.five_minute_counts(lines), t.settings.domains)


def main_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily valid queries and distinct names per main domain."""
    t, lines = _ok(spark, folder, ("day", "domain"))
    return D.main_domain_counts(lines, t.settings.domains)


def cdn_share(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly share of valid queries to CDN-served names."""
    t, lines = _ok(spark, folder, ("hour", "domain"))
    return D.cdn_share(lines, t.settings.domains)


def domain_level_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Valid queries and distinct names per domain level."""
    t, lines = _ok(spark, folder, ("domain",))
    return D.domain_level_histogram(lines, t.settings.domains)


def domain_ip_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Names grouped into clusters that share answer addresses directly or through a chain."""
    _, lines = _ok(spark, folder, ("domain", "answers"))
    # Names and edges both come from the distinct (name, answer list) pairs; materialise them once.
    pairs = snapshot(lines.select("domain", "answers").distinct())
    return K.connected_clusters(pairs.select("domain"), K.name_address_edges(pairs))


def _registrable_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Registrable domains (name) and their valid queries (n)."""
    t = Tables(spark, folder)
    parsed = L.parse_lines(t.log(), t.settings, keep_lookups_only=True, carry=(*MESSAGE_ID, "domain"))
    per_name = distinct_messages(parsed.select(*MESSAGE_ID, "domain")).groupBy("domain").agg(F.count("*").alias("n"))
    return snapshot(D.registrable_domains(per_name, t.settings.domains))


def lookalike_domains(spark: SparkSession, folder: str, ratio: int = 10) -> DataFrame:
    """Registrable domains one typing error away from a far more queried one."""
    return lookalikes(_registrable_domains(spark, folder), ratio)


def generated_names(spark: SparkSession, folder: str, least: int = 10) -> DataFrame:
    """Registrable domains by how unlike ordinary names they are spelt, to find names made by malware."""
    return name_strangeness(_registrable_domains(spark, folder), least)


def cache_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, how many lookups one answer cache shared by all resolvers would save over one for each.

    Lines count if they could be looked up and carry a real time, a numeric type and lifetime, and a resolver.
    """
    t = Tables(spark, folder)
    columns = (*MESSAGE_ID, "timestamp", "fields", "domain", "hour", "time_text")
    parsed = L.parse_lines(t.log(), t.settings, keep_lookups_only=True, carry=columns)
    number = lambda i: F.when(F.get("fields", i).rlike(r"\A[0-9]{1,9}\z"), F.get("fields", i))
    lines = parsed.select(
        *MESSAGE_ID, "timestamp", "domain", "hour",
        F.unix_seconds(query_instant(F.col("time_text"))).alias("at"),
        number(4).alias("qtype"),
        number(6).cast("int").alias("lifetime"),
        F.nullif(F.get("fields", 7), F.lit("")).alias("resolver"),
    )
    return caches.cache_savings(snapshot(distinct_messages(lines.dropna(subset=["at", "qtype", "lifetime", "resolver"]))))
