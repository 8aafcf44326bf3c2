"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def canon(value):
    """A hashable, engine-neutral form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return value


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in ("dns_log", "ip_ranges", "total_cells", "offset_commits", "count_deltas", "batch_log"):
        path = f"{folder}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def same_rows(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    """Compare a Spark DataFrame with DuckDB SQL as multisets of rows, by column name."""
    cols = spark_df.columns
    left = Counter(tuple(canon(r[c]) for c in cols) for r in spark_df.collect())
    dcols, drows = duck(folder, sql)
    if sorted(dcols) != sorted(cols):
        return False, f"columns differ: spark {cols} duckdb {dcols}"
    idx = [dcols.index(c) for c in cols]
    right = Counter(tuple(canon(r[i]) for i in idx) for r in drows)
    if left == right:
        return True, ""
    only_l = list((left - right).elements())[:5]
    only_r = list((right - left).elements())[:5]
    return False, (
        f"spark rows {sum(left.values())}, duckdb rows {sum(right.values())}\n"
        f"only in spark: {only_l}\nonly in duckdb: {only_r}"
    )
