"""Physical plans: the range lookup is a hash join, nothing runs in Python, scans are pruned."""

from __future__ import annotations

import contextlib
import io

import pytest
from dnstally.config import JobSettings, LookupSettings
from dnstally.operators import counts as C
from dnstally.operators import lines as L
from dnstally.plans.catalog import JOBS
from dnstally.plans.tables import Tables

STREAMING = {"stream_counts", "resumed_stream_counts", "stream_rejects", "stream_top_domains", "log_source"}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_counting_plan_reads_only_what_it_needs(spark, data_root):
    plan = plan_of(JOBS["five_minute_counts"](spark, str(data_root / "sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,dns_raw)]" in plan
    scan_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<value")]
    assert scan_schema and "key" not in scan_schema[0] and "timestamp" not in scan_schema[0]


def test_shuffled_lookup_equals_broadcast_lookup(spark, data_root):
    folder = str(data_root / "sf0.01")
    results = []
    for bound in (2_000_000, 0):
        settings = JobSettings(lookup=LookupSettings(broadcast_max_rows=bound))
        t = Tables(spark, folder, settings)
        counts = C.five_minute_counts(L.ok_lines(t.log(), t.province, t.settings))
        if bound == 0:
            assert "BroadcastNestedLoopJoin" not in plan_of(counts)
        results.append(sorted(tuple(r) for r in counts.collect()))
    assert results[0] == results[1]


def test_block_join_equals_between_join_on_small_blocks(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = []
    for bits in (16, 8, 4):
        t = Tables(spark, folder, JobSettings(lookup=LookupSettings(bucket_bits=bits)))
        statuses = L.line_status(t.log(), t.province, t.settings)
        got.append(sorted(tuple(r) for r in statuses.groupBy("status").count().collect()))
    assert got[0] == got[1] == got[2]
