"""Runs of offsets against a walk through the sorted offsets."""

from __future__ import annotations

import random

from dnstally.operators.offsets import offset_runs, offset_words


def _runs(offsets, chunk_bits):
    runs = []
    for partition, offset in sorted(set(offsets)):
        if runs and runs[-1][0] == partition and runs[-1][3] == offset and offset >> chunk_bits == runs[-1][1]:
            runs[-1][3] += 1
        else:
            runs.append([partition, offset >> chunk_bits, offset, offset + 1])
    return {(*run, run[3] - run[2]) for run in runs}


def test_runs_of_dense_sparse_and_repeated_offsets(spark):
    rng = random.Random(3)
    offsets = [(0, o) for o in range(50, 1000) if o not in (63, 64, 200, 511)] + [(0, 1 << 40), (1, 0), (1, 63), (1, 64), (1, 127)]
    offsets += [(2, rng.randrange(3000)) for _ in range(2000)] + [(3, o) for o in range(256)] + [(0, 70)] * 5
    rng.shuffle(offsets)
    log = spark.createDataFrame([("t", *o) for o in offsets], "topic string, partition int, offset bigint")
    for chunk_bits in (20, 8):
        got = offset_runs(log, chunk_bits).select("partition", "chunk", "from_offset", "until_offset", "message_count").collect()
        assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == _runs(offsets, chunk_bits)


def test_offsets_without_gaps_are_put_in_order_by_64(spark):
    log = spark.range(6400).selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    assert offset_words(log).count() == 100
