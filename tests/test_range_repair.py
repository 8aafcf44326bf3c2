"""Range repair against a look at every address, on random tables built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dnstally.operators.range_repair import repair_ranges, unusable_ranges
from dnstally.operators.ranges import check_ranges

SCHEMA = "range_id bigint, location int, int_startip bigint, int_endip bigint, user_type string, updated_at timestamp"


def _rows(seed, n=150, span=1500, origin=0):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = origin + rng.randrange(span)
        end = start + rng.choice([-3, 0, 1, 7, 63, 300])
        edited = rng.choice([None, *(dt.datetime(2026, 1, d) for d in (1, 2, 3))])
        rows.append((i, rng.choice([1, 2, None]), start, rng.choice([end] * 20 + [None]), rng.choice(["home", "corp", None]), edited))
    return rows + rows[:5]


def _by_address(rows):
    owners = {}
    for row in rows:
        range_id, location, start, end, kind, edited = row
        if None in (location, start, end, kind):
            continue
        rank = (edited or dt.datetime.min, range_id)
        for at in range(start, end + 1):
            if (location, at) not in owners or owners[location, at][0] < rank:
                owners[location, at] = (rank, kind)
    runs = []
    for (location, at), (rank, kind) in sorted(owners.items()):
        if runs and runs[-1][0] == location and runs[-1][2] == at - 1 and runs[-1][4] == rank[1]:
            runs[-1][2] = at
        else:
            runs.append([location, at, at, kind, rank[1]])
    return {tuple(r) for r in runs}


# The second table lies across a border of the wide blocks.
@pytest.mark.parametrize("seed, origin", [(1, 0), (2, (1 << 20) - 700)])
def test_each_address_belongs_to_the_newest_edit(spark, seed, origin):
    rows = _rows(seed, origin=origin)
    repaired = repair_ranges(spark.createDataFrame(rows, SCHEMA))
    found = [tuple(r) for r in repaired.collect()]
    assert len(found) == len(set(found)) and set(found) == _by_address(rows)


def test_wide_ranges_are_cut_and_repairing_again_changes_nothing(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(1, 1, 0, (1 << 24) - 1, "a", None), (2, 1, 70_000, 70_010, "b", day), (3, 1, 1 << 24, 9_000_000_000_000_000, "c", None)]
    repaired = repair_ranges(spark.createDataFrame(rows, SCHEMA))
    expected = {
        (1, 0, 69_999, "a", 1), (1, 70_000, 70_010, "b", 2), (1, 70_011, (1 << 24) - 1, "a", 1),
        (1, 1 << 24, 9_000_000_000_000_000, "c", 3),
    }
    assert {tuple(r) for r in repaired.collect()} == expected
    assert {tuple(r) for r in repair_ranges(repaired).collect()} == expected
    assert check_ranges(repaired.select("int_startip", "int_endip", "user_type"), "1").rows == 4


def test_unusable_rows_are_set_aside_with_their_fault(spark):
    rows = [(1, None, 1, 2, "a", None), (2, 1, None, 2, "a", None), (3, 1, 1, 2, None, None), (4, 1, 3, 2, "a", None), (5, 1, 3, 3, "a", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert {r["range_id"]: r["fault"] for r in unusable_ranges(table).collect()} == {
        1: "no_location", 2: "null_field", 3: "null_field", 4: "inverted",
    }
    assert repair_ranges(table.where("range_id < 5")).count() == 0
