"""Blocklist alerts on log lines made up for the test, and against a search of the whole list."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random

from dnstally.config import JobSettings
from dnstally.operators.blocklist import blocked_lines
from dnstally.sources.log import LOG_SCHEMA
from dnstally.streaming.alerts import ALERT_SCHEMA, alert_batch
from dnstally.streaming.store import BatchStore


def test_lines_match_a_search_of_the_whole_list(spark):
    rng = random.Random(4)
    name = lambda: ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
    networks = ["10.0.0.0/8", "10.1.0.0/16", "10.1.2.0/24", "10.1.2.3/32", "9.0.0.0/8"]
    names = sorted({name() for _ in range(12)})
    address = lambda: rng.choice(["10.1.2.3", "010.001.2.04", "10.9.9.9", "9.1.1.1", "8.8.8.8", "10.1.2.256", "10.1.2", ""])
    lines = [(i, name(), ";".join(address() for _ in range(rng.randint(0, 3)))) for i in range(400)]

    def expected(domain, answers):
        above = [n for n in names if domain == n or domain.endswith("." + n)]
        found = []
        for entry in answers.split(";"):
            parts = entry.split(".")
            if len(parts) == 4 and all(int(p) < 256 for p in parts):
                ip = ipaddress.ip_address(".".join(str(int(p)) for p in parts))
                found += [n for n in map(ipaddress.ip_network, networks) if ip in n]
        smallest = min(found, key=lambda n: (-n.prefixlen, str(n)), default=None)
        return max(above, key=len, default=None), smallest and str(smallest)

    blocklist = spark.createDataFrame([(e.upper(),) for e in names] + [(e,) for e in [*networks, None, networks[0]]], "entry string")
    got = blocked_lines(spark.createDataFrame(lines, "id int, domain string, answers string"), blocklist).collect()
    wanted = {i: e for i, domain, answers in lines if (e := expected(domain, answers)) != (None, None)}
    assert len(got) == len(wanted) and {r["id"]: (r["blocked_name"], r["blocked_network"]) for r in got} == wanted


def test_repeated_batches_and_messages_raise_one_alert(spark, scratch):
    line = "10.0.0.1|WWW.Bad.com|20260301000000|1.2.3.4"
    log = lambda *offsets: spark.createDataFrame([("k", line, "t", 0, o, dt.datetime(2026, 3, 1)) for o in offsets], LOG_SCHEMA)
    blocklist = spark.createDataFrame([("bad.com",)], "entry string")
    store = BatchStore(spark, scratch)
    for batch_id, batch in ((0, log(1, 2, 2)), (0, log(1, 2, 2)), (1, log(2, 3))):
        alert_batch(batch, batch_id, store, blocklist, JobSettings())
    got = store.committed_only("alerts", ALERT_SCHEMA).drop("batch").collect()
    assert sorted(r["offset"] for r in got) == [1, 2, 3]
    assert {tuple(r)[3:] for r in got} == {("10.0.0.1", "www.bad.com", "bad.com", None)}


def test_lines_are_not_sorted_to_find_what_is_blocked(spark, capsys):
    lines = spark.range(5).selectExpr("id", "concat('a', id, '.bad.com') AS domain", "'10.0.0.1' AS answers")
    blocklist = spark.createDataFrame([("bad.com",), ("10.0.0.0/8",)], "entry string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = blocked_lines(lines, blocklist)
        found.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert {tuple(r)[3:] for r in found.select("id", "domain", "answers", "blocked_name", "blocked_network").collect()} == {("bad.com", "10.0.0.0/8")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
