"""Scores of names against a plain count of their letter pairs. The names are made up for the test."""

from __future__ import annotations

from collections import Counter
from math import isclose, log2

from dnstally.operators.strangeness import name_strangeness


def test_scores_match_a_count_of_letter_pairs(spark):
    names = {"banana.com": 50, "bandana.co.uk": 10, "xq7-z.net": 9, "a.org": 1, "cabana.com": 12}
    symbols = {name: f"^{name.split('.')[0]}$" for name in names}
    pairs = Counter(p for name, w in symbols.items() if names[name] >= 10 for p in zip(w, w[1:]))
    first = Counter()
    for (a, _), n in pairs.items():
        first[a] += n
    rows = spark.createDataFrame(list(names.items()), "name string, n bigint")
    got = {r["main_domain"]: (r["query_count"], r["score"]) for r in name_strangeness(rows).collect()}
    assert {name: n for name, (n, _) in got.items()} == names
    for name, w in symbols.items():
        bits = [-log2((pairs[p] + 1) / (first[p[0]] + 38)) for p in zip(w, w[1:])]
        assert isclose(got[name][1], sum(bits) / len(bits))
    assert max(got, key=lambda name: got[name][1]) == "xq7-z.net"
    assert all(isclose(r["score"], log2(38)) for r in name_strangeness(rows, least=1000).collect())
    assert name_strangeness(rows.limit(0)).count() == 0
