"""Every job whose result plain SQL can state matches that SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import same_rows
from dnstally.plans.catalog import JOBS, REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, name):
    folder = str(data_root / "sf0.01")
    ok, detail = same_rows(JOBS[name](spark, folder), folder, REFERENCE_SQL[name])
    assert ok, f"{name}: {detail}"
