"""Every named job, and the reference SQL of those whose result SQL can state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dnstally.plans import counting, fields, offsets, ranges, reports, sql, store, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "stream_counts": streams.stream_counts,
    "resumed_stream_counts": streams.resumed_stream_counts,
    "stream_rejects": streams.stream_rejects,
    "stream_top_domains": streams.stream_top_domains,
    "log_source": streams.log_source,
    "query_archive": streams.query_archive,
    "five_minute_counts": counting.five_minute_counts,
    "late_counts": counting.late_counts,
    "hourly_rollup": counting.hourly_rollup,
    "composite_keys": counting.composite_keys,
    "salted_row_keys": counting.salted_row_keys,
    "count_records": counting.count_records,
    "count_cells": counting.count_cells,
    "rejected_lines": counting.rejected_lines,
    "reject_summary": counting.reject_summary,
    "reject_trend": counting.reject_trend,
    "reject_examples": counting.reject_examples,
    "parse_queries": counting.parse_queries,
    "usable_queries": counting.usable_queries,
    "split_fields": fields.split_fields,
    "check_field_count": fields.check_field_count,
    "check_field_patterns": fields.check_field_patterns,
    "valid_lines": fields.valid_lines,
    "tag_province": fields.tag_province,
    "ipv4_numbers": fields.ipv4_numbers,
    "first_answer_ip": fields.first_answer_ip,
    "five_minute_slots": fields.five_minute_slots,
    "hour_and_day": fields.hour_and_day,
    "normalize_domains": fields.normalize_domains,
    "validate_domains": fields.validate_domains,
    "main_domains": fields.main_domains,
    "domain_levels": fields.domain_levels,
    "cdn_domains": fields.cdn_domains,
    "day_totals": reports.day_totals,
    "top_domains_per_slot": reports.top_domains_per_slot,
    "top_answer_ips": reports.top_answer_ips,
    "user_type_mix": reports.user_type_mix,
    "top_clients": reports.top_clients,
    "slot_spikes": reports.slot_spikes,
    "lateness_profile": reports.lateness_profile,
    "approx_lateness_quantiles": reports.approx_lateness_quantiles,
    "approx_distinct_domains": reports.approx_distinct_domains,
    "approx_top_domains": reports.approx_top_domains,
    "answer_ip_fanout": reports.answer_ip_fanout,
    "resolution_history": reports.resolution_history,
    "no_answer_share": reports.no_answer_share,
    "domain_first_seen": reports.domain_first_seen,
    "enriched_counts": reports.enriched_counts,
    "main_domain_counts": reports.main_domain_counts,
    "cdn_share": reports.cdn_share,
    "domain_level_histogram": reports.domain_level_histogram,
    "domain_ip_clusters": reports.domain_ip_clusters,
    "lookalike_domains": reports.lookalike_domains,
    "generated_names": reports.generated_names,
    "cache_savings": reports.cache_savings,
    "jdbc_ranges": ranges.jdbc_ranges,
    "province_ranges": ranges.province_ranges,
    "range_audit": ranges.range_audit,
    "ip_range_join": ranges.ip_range_join,
    "range_usage": ranges.range_usage,
    "unknown_ip_blocks": ranges.unknown_ip_blocks,
    "range_coalesce": ranges.range_coalesce,
    "range_gaps": ranges.range_gaps,
    "range_repair": ranges.range_repair,
    "read_totals": store.read_totals,
    "merge_counts": store.merge_counts,
    "enriched_merge_counts": store.enriched_merge_counts,
    "day_recount": store.day_recount,
    "rekey_totals": store.rekey_totals,
    "store_compaction": store.store_compaction,
    "count_sink": store.count_sink,
    "day_export": store.day_export,
    "store_integrity": store.store_integrity,
    "totals_reconciliation": store.totals_reconciliation,
    "offset_ranges": offsets.offset_ranges,
    "latest_commits": offsets.latest_commits,
    "resume_from_offsets": offsets.resume_from_offsets,
    "consumer_lag": offsets.consumer_lag,
    "offset_gaps": offsets.offset_gaps,
    "ingest_rate": offsets.ingest_rate,
    "dedup_replayed_lines": offsets.dedup_replayed_lines,
    "producer_duplicates": offsets.producer_duplicates,
}

REFERENCE_SQL: dict[str, str] = {
    "stream_counts": sql.STREAM_COUNTS_SQL,
    "resumed_stream_counts": sql.RESUMED_STREAM_COUNTS_SQL,
    "stream_rejects": sql.REJECT_SUMMARY_SQL,
    "stream_top_domains": sql.TOP_DOMAINS_PER_SLOT_SQL,
    "log_source": sql.LOG_SOURCE_SQL,
    "query_archive": sql.QUERY_ARCHIVE_SQL,
    "five_minute_counts": sql.FIVE_MINUTE_COUNTS_SQL,
    "late_counts": sql.LATE_COUNTS_SQL,
    "hourly_rollup": sql.HOURLY_ROLLUP_SQL,
    "composite_keys": sql.COMPOSITE_KEYS_SQL,
    "salted_row_keys": sql.SALTED_ROW_KEYS_SQL,
    "count_records": sql.COUNT_RECORDS_SQL,
    "count_cells": sql.COUNT_CELLS_SQL,
    "rejected_lines": sql.REJECTED_LINES_SQL,
    "reject_summary": sql.REJECT_SUMMARY_SQL,
    "reject_trend": sql.REJECT_TREND_SQL,
    "reject_examples": sql.REJECT_EXAMPLES_SQL,
    "parse_queries": sql.PARSE_QUERIES_SQL,
    "usable_queries": sql.USABLE_QUERIES_SQL,
    "split_fields": sql.SPLIT_FIELDS_SQL,
    "check_field_count": sql.CHECK_FIELD_COUNT_SQL,
    "check_field_patterns": sql.CHECK_FIELD_PATTERNS_SQL,
    "valid_lines": sql.VALID_LINES_SQL,
    "tag_province": sql.TAG_PROVINCE_SQL,
    "ipv4_numbers": sql.IPV4_NUMBERS_SQL,
    "first_answer_ip": sql.FIRST_ANSWER_IP_SQL,
    "five_minute_slots": sql.FIVE_MINUTE_SLOTS_SQL,
    "hour_and_day": sql.HOUR_AND_DAY_SQL,
    "normalize_domains": sql.NORMALIZE_DOMAINS_SQL,
    "validate_domains": sql.VALIDATE_DOMAINS_SQL,
    "main_domains": sql.MAIN_DOMAINS_SQL,
    "domain_levels": sql.DOMAIN_LEVELS_SQL,
    "cdn_domains": sql.CDN_DOMAINS_SQL,
    "day_totals": sql.DAY_TOTALS_SQL,
    "top_domains_per_slot": sql.TOP_DOMAINS_PER_SLOT_SQL,
    "top_answer_ips": sql.TOP_ANSWER_IPS_SQL,
    "user_type_mix": sql.USER_TYPE_MIX_SQL,
    "top_clients": sql.TOP_CLIENTS_SQL,
    "slot_spikes": sql.SLOT_SPIKES_SQL,
    "lateness_profile": sql.LATENESS_PROFILE_SQL,
    "approx_top_domains": sql.APPROX_TOP_DOMAINS_SQL,
    "answer_ip_fanout": sql.ANSWER_IP_FANOUT_SQL,
    "resolution_history": sql.RESOLUTION_HISTORY_SQL,
    "no_answer_share": sql.NO_ANSWER_SHARE_SQL,
    "domain_first_seen": sql.DOMAIN_FIRST_SEEN_SQL,
    "enriched_counts": sql.ENRICHED_COUNTS_SQL,
    "main_domain_counts": sql.MAIN_DOMAIN_COUNTS_SQL,
    "cdn_share": sql.CDN_SHARE_SQL,
    "domain_level_histogram": sql.DOMAIN_LEVEL_HISTOGRAM_SQL,
    "jdbc_ranges": sql.JDBC_RANGES_SQL,
    "province_ranges": sql.PROVINCE_RANGES_SQL,
    "range_audit": sql.RANGE_AUDIT_SQL,
    "ip_range_join": sql.IP_RANGE_JOIN_SQL,
    "range_usage": sql.RANGE_USAGE_SQL,
    "unknown_ip_blocks": sql.UNKNOWN_IP_BLOCKS_SQL,
    "range_coalesce": sql.RANGE_COALESCE_SQL,
    "range_gaps": sql.RANGE_GAPS_SQL,
    "range_repair": sql.RANGE_REPAIR_SQL,
    "read_totals": sql.READ_TOTALS_SQL,
    "merge_counts": sql.MERGE_COUNTS_SQL,
    "enriched_merge_counts": sql.ENRICHED_MERGE_COUNTS_SQL,
    "day_recount": sql.DAY_RECOUNT_SQL,
    "rekey_totals": sql.REKEY_TOTALS_SQL,
    "store_compaction": sql.STORE_COMPACTION_SQL,
    "count_sink": sql.COUNT_SINK_SQL,
    "day_export": sql.DAY_EXPORT_SQL,
    "store_integrity": sql.STORE_INTEGRITY_SQL,
    "totals_reconciliation": sql.TOTALS_RECONCILIATION_SQL,
    "lookalike_domains": sql.LOOKALIKE_DOMAINS_SQL,
    "generated_names": sql.GENERATED_NAMES_SQL,
    "offset_ranges": sql.OFFSET_RANGES_SQL,
    "latest_commits": sql.LATEST_COMMITS_SQL,
    "resume_from_offsets": sql.RESUME_FROM_OFFSETS_SQL,
    "consumer_lag": sql.CONSUMER_LAG_SQL,
    "offset_gaps": sql.OFFSET_GAPS_SQL,
    "ingest_rate": sql.INGEST_RATE_SQL,
    "dedup_replayed_lines": sql.DEDUP_REPLAYED_LINES_SQL,
    "producer_duplicates": sql.PRODUCER_DUPLICATES_SQL,
}
