"""Jobs without an exact SQL statement: checked against exact answers, brute force or built rows."""

from __future__ import annotations

from compare import duck
from dnstally.operators.clusters import connected_clusters
from dnstally.operators.offsets import offset_gaps
from dnstally.operators.ranges import coalesce_ranges, range_gaps
from dnstally.operators.reports import slot_spikes
from dnstally.plans.catalog import JOBS
from dnstally.plans.sql import LINE_STATUS_CTE


def test_approx_distinct_domains_within_ten_percent(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {(r["hour"], r["user_type"]): (r["query_count"], r["distinct_domains"])
           for r in JOBS["approx_distinct_domains"](spark, folder).collect()}
    _, exact = duck(folder, f"""WITH {LINE_STATUS_CTE}
        SELECT hour, user_type, count(*), count(DISTINCT domain) FROM ok GROUP BY hour, user_type""")
    assert len(got) == len(exact)
    for hour, user_type, n, distinct in exact:
        q, est = got[(hour, user_type)]
        assert q == n
        assert abs(est - distinct) <= 0.1 * distinct


def test_approx_lateness_quantiles_rank_error(spark, data_root):
    folder = str(data_root / "sf0.01")
    row = JOBS["approx_lateness_quantiles"](spark, folder).collect()
    _, delays = duck(folder, f"""WITH {LINE_STATUS_CTE},
        d AS (SELECT (epoch_us("timestamp" AT TIME ZONE 'UTC') - epoch_us(try_strptime(time_text, '%Y%m%d%H%M%S')))
                     / 1e6 AS s FROM ok WHERE try_strptime(time_text, '%Y%m%d%H%M%S') IS NOT NULL)
        SELECT s FROM d ORDER BY s""")
    values = [d[0] for d in delays]
    n = len(values)
    assert len(row) == 1 and row[0]["topic"] == "dns_raw" and row[0]["line_count"] == n
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")):
        v = row[0][col]
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        target = q * n
        assert below - 0.001 * n <= target <= at_most + 0.001 * n, (col, v)


def test_approx_top_domains_bounds(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {(r["day"], r["domain"]): (r["est_count"], r["day_lines"]) for r in JOBS["approx_top_domains"](spark, folder).collect()}
    _, exact = duck(folder, f"""WITH {LINE_STATUS_CTE},
        c AS (SELECT day, domain, count(*) AS n FROM ok GROUP BY day, domain)
        SELECT day, domain, n, sum(n) OVER (PARTITION BY day) FROM c""")
    for day, domain, n, total in exact:
        if n >= 0.001 * total:
            assert (day, domain) in got
        if (day, domain) in got:
            est, lines = got[(day, domain)]
            assert lines == total and abs(est - n) <= 0.0001 * total and n >= 0.0005 * total


def _brute_force_clusters(pairs, names):
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_address = {}
    for name, address in pairs:
        by_address.setdefault(address, []).append(name)
    for group in by_address.values():
        for other in group[1:]:
            a, b = find(group[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in names:
        members.setdefault(find(n), []).append(n)
    return {n: (min(m), len(m)) for m in members.values() for n in m}


def test_clusters_match_a_brute_force_union_find(spark):
    # Made-up names and addresses: a chain a-b-c through two addresses, a pair, and a loner.
    pairs = [("c.com", "3"), ("b.com", "2"), ("b.com", "3"), ("a.com", "1"), ("a.com", "2"),
             ("x.org", "9"), ("y.org", "9"), ("y.org", "9")]
    names = ["a.com", "b.com", "c.com", "x.org", "y.org", "lonely.net"]
    edges = spark.createDataFrame(pairs, "domain string, address string").distinct()
    got = {r["domain"]: (r["cluster_id"], r["cluster_size"])
           for r in connected_clusters(spark.createDataFrame([(n,) for n in names], "domain string"), edges).collect()}
    assert got == _brute_force_clusters(pairs, names)


def test_domain_ip_clusters_on_the_log(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {r["domain"]: (r["cluster_id"], r["cluster_size"]) for r in JOBS["domain_ip_clusters"](spark, folder).collect()}
    _, rows = duck(folder, f"""WITH {LINE_STATUS_CTE}
        SELECT DISTINCT domain, unnest(list_filter(string_split(answers, ';'), lambda x: x <> '')) FROM ok""")
    _, names = duck(folder, f"WITH {LINE_STATUS_CTE} SELECT DISTINCT domain FROM ok")
    assert got == _brute_force_clusters([(d, a) for d, a in rows], [n for (n,) in names])


def test_offset_gaps_on_built_offsets(spark):
    rows = [("t", 0, o) for o in (5, 6, 9, 10, 10, 20, 1_048_575, 1_048_577, 3_000_000)] + [("t", 1, 7)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    got = sorted((r["partition"], r["gap_start"], r["gap_end"], r["gap_size"]) for r in offset_gaps(log, chunk_bits=4).collect())
    assert got == [(0, 7, 8, 2), (0, 11, 19, 9), (0, 21, 1_048_574, 1_048_554), (0, 1_048_576, 1_048_576, 1),
                   (0, 1_048_578, 2_999_999, 1_951_422)]


RANGE_SCHEMA = "range_id bigint, location int, int_startip bigint, int_endip bigint, user_type string"


def test_range_coalesce_and_gaps_on_built_ranges(spark):
    rows = [
        (1, 1, 0, 9, "home"), (2, 1, 10, 19, "home"), (3, 1, 20, 29, "corp"), (4, 1, 30, 39, "corp"),
        (5, 1, 30, 39, "corp"),  # a repeat
        (6, 1, 35, 50, "corp"),  # overlaps, never joins a run
        (7, 1, 60, 70, "home"), (8, 1, 71, 65_600, "home"),  # crosses a block boundary
        (9, 2, 5, 1, "home"),  # inverted: ignored
        (10, None, 0, 5, "home"), (11, 2, 100, 200, None),
    ]
    ranges = spark.createDataFrame(rows, RANGE_SCHEMA)
    runs = sorted(tuple(r) for r in coalesce_ranges(ranges, chunk_bits=4).collect())
    assert runs == [(1, 0, 19, "home", 2), (1, 20, 39, "corp", 2), (1, 35, 50, "corp", 1), (1, 60, 65_600, "home", 2)]
    gaps = sorted(tuple(r) for r in range_gaps(ranges, chunk_bits=4).collect())
    assert gaps == [(1, 51, 59, 9)]


def test_slot_spikes_on_built_lines(spark):
    # 25 lines in one slot and one line in each of 30 other slots of the same day.
    lines = [("20260302", "2026030210", "03", "burst.com")] * 25
    lines += [("20260302", f"20260302{h:02d}", "01", "burst.com") for h in range(24)]
    lines += [("20260302", "2026030211", f"{s:02d}", "burst.com") for s in range(2, 8)]
    df = spark.createDataFrame(lines, "day string, hour string, slot string, domain string")
    got = [tuple(r) for r in slot_spikes(df).collect()]
    assert got == [("20260302", "2026030210", "03", "burst.com", 25, (25 + 24 + 6) / 288)]


def test_lateness_does_not_depend_on_the_session_time_zone(spark, data_root):
    from compare import same_rows
    from dnstally.plans.catalog import REFERENCE_SQL

    folder = str(data_root / "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for name in ("late_counts", "lateness_profile"):
            ok, detail = same_rows(JOBS[name](spark, folder), folder, REFERENCE_SQL[name])
            assert ok, f"{name}: {detail}"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
