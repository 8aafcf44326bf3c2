"""Cache savings against a replay of the log line by line."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from compare import duck
from dnstally.operators.caches import cache_savings
from dnstally.plans.catalog import JOBS
from dnstally.plans.sql import LINE_STATUS_CTE

COLUMNS = ("at", "timestamp", "partition", "offset", "domain", "qtype", "resolver", "hour", "lifetime")
SCHEMA = (
    "at bigint, timestamp timestamp, partition int, offset bigint, domain string, qtype string, resolver string, "
    "hour string, lifetime int"
)

LINES_SQL = f"""WITH {LINE_STATUS_CTE},
t AS (SELECT *, epoch(try_strptime(time_text, '%Y%m%d%H%M%S'))::BIGINT AS seconds FROM st
      WHERE pre_status IS NULL AND domain IS NOT NULL)
SELECT seconds, "timestamp", "partition", "offset", domain, fields[5], fields[8], hour, fields[7]::INTEGER
FROM t WHERE seconds IS NOT NULL AND fields[8] <> ''
  AND regexp_full_match(fields[5], '[0-9]{{1,9}}') AND regexp_full_match(fields[7], '[0-9]{{1,9}}')"""


def _replayed(lines):
    expiry, hours = {}, defaultdict(lambda: [0, 0, 0])
    for at, _, _, _, domain, qtype, resolver, hour, lifetime in sorted(lines, key=lambda r: r[:4]):
        hours[hour][0] += 1
        for place, cache in ((1, resolver), (2, None)):
            if at >= expiry.get((cache, domain, qtype), at):
                hours[hour][place] += 1
                expiry[cache, domain, qtype] = at + lifetime
    return {(hour, *counts) for hour, counts in hours.items()}


def test_replay_by_seconds_matches_a_replay_by_lines(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    lines = []
    for i in range(3000):
        at = rng.randrange(400)
        lines.append((
            at, start + dt.timedelta(seconds=rng.randrange(3)), rng.randrange(2), i, rng.choice("aab"), rng.choice(["1", "01"]),
            rng.choice(["x", "y", "z"]), f"hour{at // 60}", rng.choice([0, 0, 1, 2, 30, 90]),
        ))
    got = {tuple(r) for r in cache_savings(spark.createDataFrame(lines, SCHEMA)).collect()}
    assert got == _replayed(lines)
    assert cache_savings(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_log_is_replayed_whole(spark, data_root, size):
    folder = str(data_root / size)
    got = {tuple(r) for r in JOBS["cache_savings"](spark, folder).collect()}
    assert got and got == _replayed(duck(folder, LINES_SQL)[1])
