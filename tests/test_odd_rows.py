"""Jobs on the small copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from dnstally.operators.ranges import RangeTableError
from dnstally.plans.catalog import JOBS, REFERENCE_SQL

STREAMING = {"stream_counts", "resumed_stream_counts", "stream_rejects", "stream_top_domains", "log_source"}
NEEDS_LOOKUP = {
    name for name in REFERENCE_SQL
    if name not in STREAMING and name not in {
        "cdn_domains", "check_field_count", "check_field_patterns", "consumer_lag", "dedup_replayed_lines",
        "domain_levels", "first_answer_ip", "five_minute_slots", "hour_and_day", "ingest_rate", "ipv4_numbers",
        "jdbc_ranges", "latest_commits", "main_domains", "normalize_domains", "offset_gaps", "offset_ranges",
        "producer_duplicates", "query_archive", "range_audit", "range_coalesce", "range_gaps", "range_repair", "read_totals",
        "rekey_totals", "resume_from_offsets", "split_fields", "store_compaction", "store_integrity", "tag_province", "valid_lines",
        "validate_domains",
    }
}


@pytest.fixture(scope="module")
def usable_odd(spark, data_root, tmp_path_factory):
    """The odd tables, with the job province's unusable ranges (null fields) left out."""
    odd = data_root / "odd"
    out = tmp_path_factory.mktemp("odd-usable")
    for name in ("dns_log", "total_cells", "offset_commits", "count_deltas", "batch_log"):
        spark.read.parquet(str(odd / f"{name}.parquet")).write.parquet(str(out / f"{name}.parquet"))
    ranges = spark.read.parquet(str(odd / "ip_ranges.parquet"))
    unusable = (F.col("location") == 750000) & (
        F.col("user_type").isNull() | F.col("int_startip").isNull() | F.col("int_endip").isNull()
    )
    ranges.where(~F.coalesce(unusable, F.lit(False))).write.parquet(str(out / "ip_ranges.parquet"))
    return str(out)


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - NEEDS_LOOKUP - STREAMING))
def test_jobs_without_lookup_on_odd_rows(spark, data_root, name):
    folder = str(data_root / "odd")
    ok, detail = same_rows(JOBS[name](spark, folder), folder, REFERENCE_SQL[name])
    assert ok, f"{name}: {detail}"


@pytest.mark.parametrize("name", sorted(NEEDS_LOOKUP))
def test_lookup_jobs_on_odd_rows(spark, usable_odd, name):
    ok, detail = same_rows(JOBS[name](spark, usable_odd), usable_odd, REFERENCE_SQL[name])
    assert ok, f"{name}: {detail}"


def test_a_province_table_with_nulls_is_refused(spark, data_root):
    with pytest.raises(RangeTableError, match="null_field"):
        JOBS["five_minute_counts"](spark, str(data_root / "odd"))
