"""The query archive on log lines made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from dnstally.config import JobSettings
from dnstally.sources.log import LOG_SCHEMA
from dnstally.streaming import archive
from dnstally.streaming.store import BatchStore

AT = dt.datetime(2026, 3, 2, 8)
LINES = [
    "10.0.0.1|WWW.Example.com.|20260301235959|1.2.3.4; ;1.2.3.4|1|0|300|ns1|more",
    "10.0.0.1|www.example.com|20260301235959|1.2.3.4;;1.2.3.4|1|x|99999999999||more",
    "10.0.0.1|no_host|20260302000000||1",
    "10.0.0.1|a.com|20260231000000|1.2.3.4",
    "10.0.0.1|a.com|20260301",
    "here|a.com|20260301000000|1.2.3.4",
    None,
]


def _log(spark, lines, first=0):
    return spark.createDataFrame([("k", line, "t", 0, first + i, AT) for i, line in enumerate(lines)], LOG_SCHEMA)


def test_messages_are_typed_or_set_aside_with_a_reason(spark, scratch):
    store = BatchStore(spark, scratch)
    log = _log(spark, LINES)
    archive.archive_log(log.unionAll(log), store, JobSettings())
    typed = {r["offset"]: r for r in archive.archived_queries(store).collect()}
    assert sorted(typed) == [1, 2]
    assert tuple(typed[1])[3:] == (
        AT, "10.0.0.1", "www.example.com", dt.datetime(2026, 3, 1, 23, 59, 59), ["1.2.3.4", "1.2.3.4"], 1, None, None, None, "20260301",
    )
    assert typed[2]["domain"] == "no_host" and typed[2]["answers"] == [] and typed[2]["day"] == "20260302"
    aside = {r["offset"]: (r["value"], r["reason"]) for r in archive.set_aside_messages(store).collect()}
    assert aside == {
        0: (LINES[0], "field_3"), 3: (LINES[3], "bad_time"), 4: (LINES[4], "too_few_fields"),
        5: (LINES[5], "field_0"), 6: (None, "too_few_fields"),
    }


def test_archiving_again_adds_only_what_is_new_also_after_a_failure(spark, scratch, monkeypatch):
    store = BatchStore(spark, scratch)
    archive.archive_log(_log(spark, LINES[:3]), store, JobSettings())
    with monkeypatch.context() as broken:
        broken.setattr(BatchStore, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.archive_log(_log(spark, LINES), store, JobSettings())
    assert archive.archived_queries(store).count() == 2 and archive.set_aside_messages(store).count() == 1
    for _ in range(2):
        archive.archive_log(_log(spark, [*LINES, LINES[1]]), store, JobSettings())
        assert archive.archived_queries(store).count() == 3 and archive.set_aside_messages(store).count() == 5
