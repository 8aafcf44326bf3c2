"""The live counting job: golden totals over two batches, restarts, replays and batch boundaries.

Log lines and ranges here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dnstally.config import JobSettings
from dnstally.functions.keys import KEY_PARTS, composite_key, salted_row_key
from dnstally.operators.offsets import latest_commits
from dnstally.operators.ranges import RangeTableError
from dnstally.sources.log import LOG_SCHEMA, read_log_stream
from dnstally.streaming.job import (
    StreamSettings,
    compact,
    consumed_runs,
    count_batch,
    from_resume_points,
    land_batch,
    ranges_snapshot,
    start_counts,
    stream_status_counts,
    stream_totals,
)
from dnstally.streaming.store import BatchStore

RANGES = [
    (1, 750000, 167772160, 167772415, "home"),
    (2, 750000, 167772416, 167772671, "corp"),
    (3, 110000, 167772672, 167772927, "mobile"),
]

BATCH_0 = [
    "10.0.0.0|WWW.Example.COM.|20240101120000|192.0.2.1;192.0.2.2|0",
    "10.0.0.255|www.example.com|20240101120459|192.0.2.1|0",
    "10.0.0.7|www.example.com|20240101120500|192.0.2.1|0",
    "10.0.1.0|example.org|20240101235959||0",
    "10.0.1.0|example.org|20240101235959|",
    "10.0.2.1|example.org|20240101120000|192.0.2.1|0",
    "10.0.0.1|_dmarc.example.com|20240101120000|192.0.2.1|0",
    "bad|example.org|20240101120000|192.0.2.1|0",
]
BATCH_1 = [
    "10.0.0.255|www.example.com|20240101120459|192.0.2.1|0",
    "10.0.0.1|example.org|20240101127700|192.0.2.1|0",
]

GOLDEN_0 = {
    "f2e9d386|01|2024010112|www.example.com|NULL|3|192.0.2.1|home|750000": 2,
    "8b3d9b11|02|2024010112|www.example.com|NULL|3|192.0.2.1|home|750000": 1,
    "5951d9ac|12|2024010123|example.org|NULL|3|-1|corp|750000": 1,
}
GOLDEN_1 = {**GOLDEN_0, "f2e9d386|01|2024010112|www.example.com|NULL|3|192.0.2.1|home|750000": 3}


def _messages(spark, lines, partition=0, first_offset=0):
    base = dt.datetime(2024, 1, 1, 12, 10)
    rows = [
        (None, v, "dns_raw", partition, first_offset + i, base + dt.timedelta(seconds=i)) for i, v in enumerate(lines)
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _totals_by_row_key(store):
    totals = stream_totals(store, None)
    key = salted_row_key(composite_key(*[F.col(c) for c in KEY_PARTS]))
    return {r["k"]: r["total_count"] for r in totals.select(key.alias("k"), "total_count").collect()}


def _run(spark, source, root, ranges):
    stream = read_log_stream(spark, "parquet", path=f"{source}/*", topic="dns_raw", max_files_per_trigger=1)
    start_counts(spark, stream, ranges, root).awaitTermination()


@pytest.fixture
def ranges(spark):
    return spark.createDataFrame(RANGES, "range_id bigint, location int, int_startip bigint, int_endip bigint, user_type string")


def test_golden_two_batches_with_a_restart(spark, ranges, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    _land(_messages(spark, BATCH_0, first_offset=0), source, "b0")
    _run(spark, source, root, ranges)
    store = BatchStore(spark, root)
    assert _totals_by_row_key(store) == GOLDEN_0

    _land(_messages(spark, BATCH_1, first_offset=len(BATCH_0)), source, "b1")
    _run(spark, source, root, ranges)
    assert _totals_by_row_key(store) == GOLDEN_1
    statuses = {r["status"]: r["line_count"] for r in stream_status_counts(store).collect()}
    assert statuses == {
        "ok": 5, "too_few_fields": 1, "unknown_ip": 1, "bad_domain": 1, "field_0": 1, "bad_minute": 1,
    }
    assert sum(statuses.values()) == len(BATCH_0) + len(BATCH_1)

    # Starting again with nothing new changes nothing.
    _run(spark, source, root, ranges)
    assert _totals_by_row_key(store) == GOLDEN_1
    assert store.committed().count() == 2


def test_replayed_and_half_written_batches_count_once(spark, ranges, tmp_path):
    root = str(tmp_path / "job")
    store = BatchStore(spark, root)
    settings = JobSettings()
    checked = ranges_snapshot(spark, ranges, root, settings)
    b0 = _messages(spark, BATCH_0)
    b1 = _messages(spark, BATCH_1, first_offset=len(BATCH_0))
    count_batch(b0, 0, store, checked, settings)
    count_batch(b1, 1, store, checked, settings)
    count_batch(b1, 1, store, checked, settings)  # the batch is run again after a failure
    assert _totals_by_row_key(store) == GOLDEN_1
    # A batch whose outputs were written but whose commit record was not is not counted.
    store.write("deltas", 2, store.deltas().where("batch = 1").drop("batch"), partition_by="day")
    assert _totals_by_row_key(store) == GOLDEN_1


def test_copies_landed_again_in_a_later_batch_count_once(spark, ranges, tmp_path):
    root = str(tmp_path / "job")
    store = BatchStore(spark, root)
    settings = JobSettings()
    checked = ranges_snapshot(spark, ranges, root, settings)
    b0 = _messages(spark, BATCH_0)
    # Batch 1 repeats batch 0's last four messages at their own offsets, then brings new ones.
    again = b0.where(F.col("offset") >= 4)
    b1 = again.unionByName(_messages(spark, BATCH_1, first_offset=len(BATCH_0)))
    count_batch(b0.unionByName(b0.limit(2)), 0, store, checked, settings)  # copies inside a batch too
    count_batch(b1, 1, store, checked, settings)
    assert _totals_by_row_key(store) == GOLDEN_1


def test_batches_out_of_offset_order_count_every_message(spark, ranges, tmp_path):
    root = str(tmp_path / "job")
    store = BatchStore(spark, root)
    checked = ranges_snapshot(spark, ranges, root, JobSettings())
    count_batch(_messages(spark, BATCH_1, first_offset=len(BATCH_0)), 0, store, checked, JobSettings())
    count_batch(_messages(spark, BATCH_0), 1, store, checked, JobSettings())
    assert _totals_by_row_key(store) == GOLDEN_1


def test_saved_offsets_wait_for_earlier_ones(spark, ranges, tmp_path):
    root = str(tmp_path / "job")
    store = BatchStore(spark, root)
    checked = ranges_snapshot(spark, ranges, root, JobSettings())
    saved = lambda: [r["offset"] for r in store.saved_offsets(before=1000).collect()]
    stream = StreamSettings(group_id="g")
    count_batch(_messages(spark, BATCH_1, first_offset=len(BATCH_0)), 0, store, checked, JobSettings(), stream)
    assert saved() == [0]
    count_batch(_messages(spark, BATCH_0), 1, store, checked, JobSettings(), stream)
    assert saved() == [len(BATCH_0) + len(BATCH_1)]
    later = _messages(spark, BATCH_1, first_offset=50)
    count_batch(later, 2, store, checked, JobSettings(), StreamSettings(group_id="g", in_order=True))
    assert saved() == [50 + len(BATCH_1)]


def test_a_batch_reads_one_run_per_partition_however_many_came_before(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "job"))
    for batch in range(1998, 2003):  # their commit records lie in two folders
        land_batch(_messages(spark, ["a", "b", "c"], first_offset=3 * (batch - 1998)), batch, store)
        land_batch(_messages(spark, ["never read"], first_offset=500), batch, store)  # a repeat of a committed batch
    assert [tuple(r) for r in store.consumed(before=5000).collect()] == [("dns_raw", 0, 0, 15)]
    assert [r["until_offset"] for r in store.consumed(before=2000).collect()] == [6]
    assert store.messages().count() == 15


def test_totals_do_not_depend_on_batch_boundaries(spark, ranges, tmp_path):
    lines = BATCH_0 + BATCH_1
    everything = _messages(spark, lines)
    results = []
    for cuts in ([len(lines)], [3, 7, len(lines)], [1, 2, 3, 4, 5, 6, 7, 8, 9, len(lines)]):
        source, root = str(tmp_path / f"s{len(cuts)}"), str(tmp_path / f"j{len(cuts)}")
        start = 0
        for i, end in enumerate(cuts):
            _land(everything.where((F.col("offset") >= start) & (F.col("offset") < end)), source, f"part{i:03d}")
            start = end
        _run(spark, source, root, ranges)
        results.append(_totals_by_row_key(BatchStore(spark, root)))
    assert results[0] == results[1] == results[2] == GOLDEN_1


def test_a_bad_range_table_is_refused_before_anything_runs(spark, tmp_path):
    overlapping = spark.createDataFrame(
        [(1, 750000, 0, 100, "a"), (2, 750000, 10, 20, "b"), (3, 750000, 30, 40, "c")],
        "range_id bigint, location int, int_startip bigint, int_endip bigint, user_type string",
    )
    with pytest.raises(RangeTableError, match="overlap"):
        ranges_snapshot(spark, overlapping, str(tmp_path / "job"), JobSettings())


def test_compaction_keeps_totals_and_later_batches_add_on_top(spark, ranges, tmp_path):
    root = str(tmp_path / "job")
    store = BatchStore(spark, root)
    settings = JobSettings()
    checked = ranges_snapshot(spark, ranges, root, settings)
    assert compact(store, None) is None
    count_batch(_messages(spark, BATCH_0), 0, store, checked, settings)
    assert compact(store, None) == 0
    assert _totals_by_row_key(store) == GOLDEN_0
    count_batch(_messages(spark, BATCH_1, first_offset=len(BATCH_0)), 1, store, checked, settings)
    assert _totals_by_row_key(store) == GOLDEN_1
    assert compact(store, None) == 1
    assert _totals_by_row_key(store) == GOLDEN_1
    assert store.latest_snapshot().agg(F.max("version")).first()[0] == 1


def test_half_written_tables_do_not_stop_a_restart(spark, ranges, tmp_path):
    root = str(tmp_path / "job")
    store = BatchStore(spark, root)
    # Range rows and totals of a run that stopped before it recorded them; made up for the test.
    ranges.limit(1).write.parquet(store.path("ranges") + "/stopped")
    spark.range(3).write.parquet(store.path("snapshots") + "/stopped")
    checked = ranges_snapshot(spark, ranges, root, JobSettings())
    assert checked.df.count() == 2
    count_batch(_messages(spark, BATCH_0), 0, store, checked, JobSettings())
    assert _totals_by_row_key(store) == GOLDEN_0
    assert compact(store, None) == 0
    assert _totals_by_row_key(store) == GOLDEN_0


def test_a_job_starts_at_the_saved_offsets_and_saves_its_own(spark, ranges, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    _land(_messages(spark, BATCH_0), source, "b0")
    _land(_messages(spark, BATCH_0[:2], partition=1), source, "b1")
    points = spark.createDataFrame([("dns_raw", 0, 2)], "topic string, partition int, resume_offset bigint")
    settings = StreamSettings(group_id="g")

    def run(points):
        lines = from_resume_points(read_log_stream(spark, "parquet", path=f"{source}/*"), points, root)
        start_counts(spark, lines, ranges, root, stream=settings).awaitTermination()

    run(points)
    store = BatchStore(spark, root)
    # Partition 0 counts from offset 2 on; partition 1 has no saved offset and counts whole.
    assert _totals_by_row_key(store) == GOLDEN_0
    saved = store.saved_offsets(before=1000)
    assert {(r["partition"], r["offset"]) for r in latest_commits(saved).collect()} == {(0, 8), (1, 2)}
    # After a restart later commits do not move the start: all new messages count.
    _land(_messages(spark, BATCH_1, first_offset=len(BATCH_0)), source, "b2")
    run(points.withColumn("resume_offset", F.lit(1000).cast("bigint")))
    assert _totals_by_row_key(store) == GOLDEN_1


def test_consumed_runs_are_merged_before_they_meet_in_one_task(spark, capsys):
    schema = "topic string, partition int, from_offset bigint, until_offset bigint"
    seen = spark.createDataFrame([("dns_raw", 0, 0, 10), ("dns_raw", 1, 5, 8)], schema)
    merged = consumed_runs(seen, spark.createDataFrame([("dns_raw", 0, 10, 15), ("dns_raw", 1, 9, 12)], schema))
    merged.explain()
    assert "Coalesce" not in capsys.readouterr().out
    assert merged.rdd.getNumPartitions() == 1
    assert {tuple(r) for r in merged.collect()} == {("dns_raw", 0, 0, 15), ("dns_raw", 1, 5, 8), ("dns_raw", 1, 9, 12)}
