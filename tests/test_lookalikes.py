"""Names one typing error apart, against a search for every possible error; and totals against counts.

Names and counts are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dnstally.operators.domains import registrable_domains
from dnstally.operators.lookalikes import lookalikes
from dnstally.plans.store import reconcile


def _errors(name: str, letters: str):
    for i in range(len(name) + 1):
        yield from ((name[:i] + c + name[i:], "added") for c in letters)
    for i in range(len(name)):
        yield name[:i] + name[i + 1 :], "removed"
        yield from ((name[:i] + c + name[i + 1 :], "replaced") for c in letters if c != name[i])
        if i and name[i] != name[i - 1]:
            yield name[: i - 1] + name[i] + name[i - 1] + name[i + 1 :], "swapped"


def test_lookalikes_match_a_search_for_every_error(spark):
    random.seed(2)
    names = {"".join(random.choices("ab.", k=random.randint(1, 6))): random.choice([1, 2, 10, 20, 500]) for _ in range(250)}
    got = lookalikes(spark.createDataFrame([*names.items(), (None, 3)], "name string, n bigint")).collect()
    expected = {
        (found, target, change, names[found], n)
        for target, n in names.items()
        for found, change in _errors(target, "ab.")
        if found in names and n >= 10 * names[found]
    }
    assert len(got) == len(expected) > 100 and set(map(tuple, got)) == expected


def test_hours_that_differ_are_named(spark, tmp_path):
    key = "slot string, hour string, domain string, target_ip string, user_type string, province string"
    row = lambda hour, domain, n: ("01", hour, domain, "-1", "home", "1", n)
    # Hour a is equal in sum but not in keys; hour b is equal; hour c is stored only.
    stored = [row("a", "x", 3), row("a", "y", 1), row("a", "z", 2), row("b", "x", 1), row("b", "x", 4), row("c", "x", 9)]
    counts = [row("a", "x", 2), row("a", "y", 2), row("a", "w", 2), row("b", "x", 5)]
    path = str(tmp_path / "differences")
    got = reconcile(spark.createDataFrame(stored, f"{key}, total_count bigint"), spark.createDataFrame(counts, f"{key}, query_count bigint"), path)
    assert sorted(map(tuple, got.collect())) == [("a", 6, 6, 1, 1, 1, 1, True), ("b", 5, 5, 0, 0, 0, 0, False), ("c", 0, 9, 0, 1, 0, 0, False)]
    assert spark.read.parquet(path).count() == 5


def test_names_are_analysed_after_they_are_counted(spark, capsys):
    lines = spark.createDataFrame([("www.example.com",), ("example.com",), ("www.example.com",), ("nosuffix.zzz",)], "domain string")
    found = registrable_domains(lines.groupBy("domain").agg(F.count("*").alias("n")))
    found.explain()
    assert "Filter" not in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [("example.com", 3)]
