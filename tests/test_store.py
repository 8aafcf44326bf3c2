"""The totals store: cell round trip, merges as new snapshots, day export, writers by status."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dnstally.config import NO_DOMAIN_LEVEL, NO_MAIN_DOMAIN
from dnstally.functions.keys import KEY_PARTS
from dnstally.operators import store as S
from dnstally.operators.counts import count_cells
from dnstally.operators.lines import write_by_status
from dnstally.plans.store import fold_batches, sink_batch
from dnstally.streaming.store import BatchStore, replace_day, totals_by_day
from dnstally.operators.offsets import as_commits, latest_commits

COUNTS_SCHEMA = "slot string, hour string, domain string, target_ip string, user_type string, province string, day string, query_count bigint"
COUNTS = [
    ("01", "2026030210", "a.com", "1.1.1.1", "home", "750000", "20260302", 3),
    ("02", "2026030210", "a.com", "", "corp ", "750000", "20260302", 1),  # empty first answer, spaced user type
    ("12", "2026030323", "b.com", "-1", "Home", "750000", "20260303", 7),
]


def test_cells_round_trip_through_read_totals(spark):
    counts = spark.createDataFrame(COUNTS, COUNTS_SCHEMA)
    cells = count_cells(counts)
    assert cells.count() == 2 * len(COUNTS)
    totals = {tuple(r[c] for c in ("slot", "hour", "domain", "target_ip", "user_type")): (r["total_count"], r["day"],
              r["main_domain"], r["domain_level"]) for r in S.read_totals(cells).collect()}
    for slot, hour, domain, ip, user, _, day, n in COUNTS:
        assert totals[(slot, hour, domain, ip, user)] == (n, day, NO_MAIN_DOMAIN, NO_DOMAIN_LEVEL)


def test_merge_adds_and_keeps_other_keys(spark):
    counts = spark.createDataFrame(COUNTS, COUNTS_SCHEMA)
    stored = S.read_totals(count_cells(counts.where("slot <> '12'")))
    new = S.new_totals_side(counts.where("slot <> '02'"))
    merged = {r["slot"]: (r["stored_count"], r["new_count"], r["total_count"], r["day"])
              for r in S.merge_counts(stored, new).collect()}
    assert merged == {"01": (3, 3, 6, "20260302"), "02": (1, 0, 1, "20260302"), "12": (0, 7, 7, "20260303")}


def test_sink_keeps_untouched_cells_including_a_missing_day(spark):
    counts = spark.createDataFrame(COUNTS, COUNTS_SCHEMA)
    cells = count_cells(counts).where(~((F.col("qualifier") == "day") & F.col("row_key").contains("|02|")))
    merged = S.merge_counts(S.read_totals(cells), S.new_totals_side(counts.where("slot = '01'")))
    out = S.sink_cells(merged, cells)
    got = {(r["row_key"].split("|")[1], r["qualifier"]): r["value"] for r in out.collect()}
    assert got[("01", "dns_cnt")] == "6" and got[("02", "dns_cnt")] == "1" and ("02", "day") not in got
    assert out.count() == cells.count()


def test_a_merge_is_written_as_a_new_snapshot_only(spark, tmp_path):
    df = spark.createDataFrame(COUNTS, COUNTS_SCHEMA)
    root = str(tmp_path / "totals")
    S.write_snapshot(df, root, 1)
    with pytest.raises(AnalysisException):
        S.write_snapshot(df, root, 1)
    S.write_snapshot(df, root, 2)
    assert spark.read.parquet(f"{root}/version=2").count() == len(COUNTS)


def test_a_repeated_batch_adds_nothing(spark, tmp_path):
    new = S.new_totals_side(spark.createDataFrame(COUNTS, COUNTS_SCHEMA))
    no_cells = spark.createDataFrame([], "row_key string, family string, qualifier string, value string")
    store = BatchStore(spark, str(tmp_path / "cells"))
    rows = lambda df: sorted(map(tuple, df.collect()))
    first = rows(sink_batch(store, 0, no_cells, new))
    assert rows(sink_batch(store, 0, no_cells, new)) == first
    second = rows(sink_batch(store, 1, no_cells, new))
    assert rows(sink_batch(store, 1, no_cells, new)) == second != first
    assert rows(spark.read.parquet(store.path("cells", *store.last_committed(1)))) == first


def test_a_repeat_that_fails_leaves_the_committed_rows(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "cells"))
    add = lambda n: lambda df: df.select((F.col("id") + n).alias("id"))
    values = lambda df: [r["id"] for r in df.collect()]
    assert values(store.apply("totals", 0, spark.range(1), add(1))) == [1]
    for broken in (lambda df: df.select(F.raise_error(F.lit("stopped")).alias("id")), lambda df: 1 / 0):
        with pytest.raises(Exception):
            store.apply("totals", 0, spark.range(1), broken)
    store.begin(0)
    store.write("totals", 0, spark.range(5))  # written again, but never committed
    assert values(store.apply("totals", 1, spark.range(1), add(10))) == [11]
    assert values(store.committed_only("totals", "id bigint, batch bigint").where("batch = 0")) == [1]
    # A repeat that succeeds takes the place of the first run.
    assert values(store.apply("totals", 0, spark.range(1), add(2))) == [2]
    assert sorted(values(store.committed_only("totals", "id bigint, batch bigint"))) == [2, 11]


def test_day_export_replaces_only_its_day(spark, tmp_path):
    path = str(tmp_path / "export")
    totals = (
        spark.createDataFrame(COUNTS, COUNTS_SCHEMA)
        .withColumnRenamed("query_count", "total_count")
        .withColumn("main_domain", F.lit(NO_MAIN_DOMAIN))
        .withColumn("domain_level", F.lit(NO_DOMAIN_LEVEL))
        .select(*S.KEY_PARTS, "day", "total_count")
    )
    S.write_day(totals, path)
    S.write_day(totals.where("day = '20260302'").withColumn("total_count", F.lit(0).cast("bigint")), path)
    got = {(r["day"], r["total_count"]) for r in S.read_days(spark, path).collect()}
    assert got == {("20260302", 0), ("20260303", 7)}


def test_statuses_are_written_apart(spark, tmp_path):
    # Made-up lines with their statuses.
    rows = [("dns_raw", 0, i, f"line {i}", s) for i, s in enumerate(["ok", "ok", "field_0", "unknown_ip"])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string, status string")
    path = str(tmp_path / "statuses")
    write_by_status(df, path)
    assert spark.read.parquet(f"{path}/status=ok").count() == 2
    assert spark.read.parquet(f"{path}/status=field_0").count() == 1


def test_progress_saved_as_commits_is_where_a_restart_resumes(spark):
    progress = spark.createDataFrame(
        [("dns_raw", 0, 10, 20, 10, 0), ("dns_raw", 0, 20, 35, 15, 1), ("dns_raw", 1, 5, 6, 1, 0)],
        "topic string, partition int, from_offset bigint, until_offset bigint, message_count bigint, batch bigint",
    )
    got = {(r["partition"], r["offset"]) for r in latest_commits(as_commits(progress, "g")).collect()}
    assert got == {(0, 35), (1, 6)}


def test_complete_batches_are_folded_once(spark, tmp_path):
    key = ("01", "2026030210", "a.com", "NULL", "3", "1.1.1.1", "home", "750000")
    columns = ", ".join(f"{c} string" for c in KEY_PARTS)
    stored = spark.createDataFrame([(*key, 100, None)], f"{columns}, total_count bigint, day string")
    # Stream 1 includes batch 0; batch 3 never finished. Stream 2 has no record of its only batch.
    batches = [(1, 0, 1), (1, 1, 10), (1, 1, 10), (1, 2, 20), (1, 3, 40), (1, 4, 80), (2, 0, 5)]
    deltas = spark.createDataFrame([(s, b, *key, n) for s, b, n in batches], f"stream_id bigint, batch_id bigint, {columns}, query_count bigint")
    records = [(1, b, "committed") for b in (0, 1, 2, 2, 4)] + [(1, 3, "started"), (1, 0, "compacted")]
    journal = spark.createDataFrame(records, "stream_id bigint, batch_id bigint, state string")
    store = BatchStore(spark, str(tmp_path / "store"))
    first = fold_batches(store, 0, stored, deltas, journal)
    assert [(r["total_count"], r["day"]) for r in first.collect()] == [(130, "20260302")]
    retired = store.published("journal").drop("logged_at")
    assert [tuple(r) for r in retired.collect()] == [(1, 2, "compacted")]
    again = fold_batches(store, 1, stored, deltas, journal.unionByName(retired))
    assert [r["total_count"] for r in again.collect()] == [130]


def test_a_replaced_day_loses_its_old_keys_and_others_stay(spark, tmp_path):
    totals = S.new_totals_side(spark.createDataFrame(COUNTS, COUNTS_SCHEMA)).withColumnRenamed("new_count", "total_count")
    totals = totals.withColumn("day", F.substring("hour", 1, 8))
    store = BatchStore(spark, str(tmp_path / "store"))
    store.write("totals", 0, totals)
    store.commit(0)
    store.write("totals", 1, totals.where("slot = '01'"))  # written, but never committed
    found = lambda: sorted((r["slot"], r["total_count"]) for r in totals_by_day(store).collect())
    assert found() == [("01", 3), ("02", 1), ("12", 7)]
    for _ in range(2):
        replace_day(store, 1, "20260302", totals.where("slot = '01'").withColumn("total_count", F.lit(9).cast("bigint")))
        assert found() == [("01", 9), ("12", 7)]
    replace_day(store, 2, "20260302", totals.limit(0))
    assert found() == [("12", 7)]


def test_rekeyed_totals_share_a_key_and_keep_their_sum(spark):
    rows = [("a.example.com", "NULL", "3", 2), ("a.example.com", "example.com", "2", 5), ("host", "NULL", "3", 1)]
    totals = spark.createDataFrame(rows, "domain string, main_domain string, domain_level string, total_count bigint").select(
        "*", *[F.lit(v).alias(c) for c, v in (("slot", "01"), ("hour", "2026030210"), ("target_ip", "-1"), ("user_type", "home"), ("province", "750000"))]
    )
    once = S.rekeyed_totals(totals)
    found = lambda df: sorted((r["domain"], r["main_domain"], r["domain_level"], r["total_count"]) for r in df.collect())
    assert found(once) == [("a.example.com", "example.com", "2", 7), ("host", "host", "-1", 1)]
    assert found(S.rekeyed_totals(once)) == found(once)
