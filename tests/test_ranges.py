"""Range checks against brute force on random tables built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dnstally.operators.ranges import audit_ranges, check_ranges, coalesce_ranges, lookup_user_types, points_in_ranges

SCHEMA = "range_id bigint, location int, int_startip bigint, int_endip bigint, user_type string"


def _random_ranges(seed, n=300, span=2000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = rng.randrange(span)
        end = start + rng.choice([0, 1, 5, 17, 60, 300])
        if rng.random() < 0.05:
            start, end = end, start  # inverted
        loc = rng.choice([1, 2, None])
        kind = rng.choice(["home", "corp", None if rng.random() < 0.05 else "idc"])
        rows.append((i, loc, start, end, kind))
        if rng.random() < 0.1:
            rows.append((n + i, loc, start, end, kind))  # a repeat under a new id
    return rows


def _brute_audit(rows):
    key = lambda r: (r[2] if r[2] is not None else -1, r[3] if r[3] is not None else -1, r[4] or "", r[0])
    found = {}
    for loc in {r[1] for r in rows}:
        group = sorted([r for r in rows if r[1] == loc], key=key)
        seen, prior = set(), None
        for r in group:
            rid, _, s, e, t = r
            if s is None or e is None or t is None:
                found[rid] = "null_field"
                continue
            if s > e:
                found[rid] = "inverted"
                continue
            if (s, e, t) in seen:
                found[rid] = "duplicate"
            elif prior is not None and s <= prior:
                found[rid] = "overlap"
            seen.add((s, e, t))
            prior = e if prior is None else max(prior, e)
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_audit_matches_brute_force(spark, seed):
    rows = _random_ranges(seed)
    got = {r["range_id"]: r["finding"] for r in audit_ranges(spark.createDataFrame(rows, SCHEMA), chunk_bits=4).collect()}
    assert got == _brute_audit(rows)


def test_a_mistyped_huge_bound_stops_no_job(spark):
    rows = [(1, 1, 0, 100, "a"), (2, 1, 200, 9_000_000_000_000_000, "b"), (3, 1, 300, 400, "c")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r["range_id"]: r["finding"] for r in audit_ranges(df).collect()} == {3: "overlap"}
    points = spark.createDataFrame([(150,), (4_000_000_000,)], "p bigint")
    assert [r["p"] for r in points_in_ranges(points, "p", df).collect()] == [4_000_000_000]


def test_overlapping_ranges_of_one_start_stay_apart(spark):
    rows = [(1, 1, 30, 39, "a"), (2, 1, 30, 45, "a"), (3, 1, 46, 50, "a")]
    got = {tuple(r)[1:] for r in coalesce_ranges(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(30, 39, "a", 1), (30, 50, "a", 2)}


def test_points_in_overlapping_ranges(spark):
    ranges = spark.createDataFrame([(1, 1, 0, 100, "a"), (2, 1, 50, 70, "b"), (3, 1, 300, 200, "x")], SCHEMA)
    points = spark.createDataFrame([(p,) for p in (0, 60, 100, 101, 250, 70_000)], "p bigint")
    got = sorted(r["p"] for r in points_in_ranges(points, "p", ranges).collect())
    assert got == [0, 60, 100]


def test_dense_tables_get_small_blocks(spark):
    columns = "int_startip bigint, int_endip bigint, user_type string"
    dense = spark.range(4096).select((F.col("id") * 8).alias("int_startip"), (F.col("id") * 8 + 6).alias("int_endip"), F.col("id").cast("string").alias("user_type"))
    wide = spark.createDataFrame([(0, (1 << 24) - 1, "wide")], columns)
    assert check_ranges(dense, "750000").block_bits == 8
    assert check_ranges(wide, "750000").block_bits == 16
    found = lookup_user_types(spark.range(32768), F.col("id"), check_ranges(dense, "750000"))
    expected = F.when(F.col("id") % 8 == 7, "-1").otherwise(F.floor(F.col("id") / 8).cast("string"))
    assert found.count() == 32768 and found.where(F.col("user_type") != expected).isEmpty()
