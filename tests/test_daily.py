"""The scheduled report run gives the same tables as the jobs run one by one."""

from __future__ import annotations

from collections import Counter

from compare import canon
from dnstally.plans.catalog import JOBS
from dnstally.plans.daily import report_builders, write_reports
from dnstally.plans.tables import Tables


def _rows(df, cols):
    return Counter(tuple(canon(r[c]) for c in cols) for r in df.collect())


def test_reports_share_one_parse_and_match_the_jobs(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    names = sorted(report_builders(Tables(spark, folder)))
    written = write_reports(spark, folder, str(tmp_path / "reports"), names)
    assert sorted(written) == names
    for name in names:
        expected = JOBS[name](spark, folder)
        got = spark.read.parquet(written[name])
        if name.startswith("approx_"):
            assert got.count() == expected.count(), name
            continue
        assert _rows(got, expected.columns) == _rows(expected, expected.columns), name
