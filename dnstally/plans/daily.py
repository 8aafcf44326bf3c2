"""A scheduled run of the reports over one folder, sharing one parse of the log.

The province's ranges are snapshotted once and the valid lines are parsed, looked up and made
distinct once, then written to the checkpoint folder; every report reads that table instead of
the raw log. Each report replaces its own output folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dnstally.operators import clusters as K
from dnstally.operators import counts as C
from dnstally.operators import domains as D
from dnstally.operators import lines as L
from dnstally.operators import ranges as G
from dnstally.operators import reports as R
from dnstally.plans.tables import Tables
from dnstally.session import snapshot

# Columns of the valid lines that any report below needs.
LINE_COLUMNS = (
    "slot", "hour", "day", "domain", "target_ip", "user_type", "province",
    "src_ip", "answers", "time_text", "timestamp", "range_start",
)


def report_builders(t: Tables) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Report name -> function of the shared valid lines."""
    rules = t.settings.domains
    return {
        "five_minute_counts": C.five_minute_counts,
        "late_counts": C.late_counts,
        "hourly_rollup": lambda lines: C.hourly_rollup(C.five_minute_counts(lines)),
        "enriched_counts": lambda lines: D.enriched_counts(C.five_minute_counts(lines), rules),
        "day_totals": R.day_totals,
        "top_domains_per_slot": R.top_domains_per_slot,
        "top_answer_ips": R.top_answer_ips,
        "user_type_mix": R.user_type_mix,
        "top_clients": R.top_clients,
        "slot_spikes": R.slot_spikes,
        "lateness_profile": R.lateness_profile,
        "approx_lateness_quantiles": R.approx_lateness_quantiles,
        "approx_distinct_domains": R.approx_distinct_domains,
        "approx_top_domains": R.approx_top_domains,
        "answer_ip_fanout": R.answer_ip_fanout,
        "no_answer_share": R.no_answer_share,
        "domain_first_seen": R.domain_first_seen,
        "main_domain_counts": lambda lines: D.main_domain_counts(lines, rules),
        "cdn_share": lambda lines: D.cdn_share(lines, rules),
        "domain_level_histogram": lambda lines: D.domain_level_histogram(lines, rules),
        "range_usage": lambda lines: G.range_usage(t.province, lines),
        "domain_ip_clusters": lambda lines: K.connected_clusters(
            lines.select("domain"), K.name_address_edges(lines)
        ),
    }


def write_reports(
    spark: SparkSession, folder: str, out_root: str, names: Sequence[str] | None = None
) -> dict[str, str]:
    """Write the chosen reports (all by default) under out_root/<name>; returns name -> path."""
    t = Tables(spark, folder)
    builders = report_builders(t)
    chosen = list(names) if names else list(builders)
    unknown = sorted(set(chosen) - set(builders))
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    lines = snapshot(L.ok_lines(t.log(), t.province, t.settings, columns=LINE_COLUMNS))
    written = {}
    for name in chosen:
        path = f"{out_root.rstrip('/')}/{name}"
        builders[name](lines).write.mode("overwrite").parquet(path)
        written[name] = path
    return written
