"""Join rows with what is known of their group when a few groups may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstally.session import snapshot

# A group is large if it has over this share of all rows, so there are fewer than LARGE_GROUPS of them.
LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Each row with the columns of its group; rows whose group is not in `groups` are left out.

    `groups` has one row of bounded length for each value of `key`, with the number of its rows in
    `size`. Large groups are few, so theirs are broadcast, and their rows stay where they are. The
    other rows are shuffled by the key. `rows` is read twice.
    """
    groups = snapshot(groups)
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > total / LARGE_GROUPS
    large = F.broadcast(groups.where(is_large))
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(large, key).unionByName(others.join(groups.where(~is_large), key))
