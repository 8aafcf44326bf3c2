"""Connected components of a graph given as a table of links.

Each round merges every node into the neighbour that comes first in a random order of the nodes, and
goes on with the links between merged nodes. Links inside a merged node and repeated links drop out,
so the graph shrinks by a constant factor on average, whatever its shape and however its nodes are
named. Rounds end when no link is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnstally.session import stored


def _merge_round(links: DataFrame, round_no: int) -> DataFrame:
    """node, parent: where each node of the links goes in this round."""

    def placed(node: Column) -> Column:
        return F.struct(F.xxhash64(node, F.lit(round_no)).alias("place"), node.alias("node"))

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min(placed(F.col("b"))).alias("first"))
    return first.select(F.col("a").alias("node"), F.least(placed(F.col("a")), F.col("first"))["node"].alias("parent"))


def connected_components(links: DataFrame) -> tuple[DataFrame, int]:
    """The component of every node in `links` (columns a and b), and the number of rounds it took.

    Columns: node, component (its smallest node). Links with a null end and links from a node to
    itself join nothing; nodes that have no other link are left out.
    """
    links = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        merged = stored(_merge_round(links, len(rounds)))
        rounds.append(merged)
        links = stored(
            links.join(merged.select(F.col("node").alias("a"), F.col("parent").alias("_a")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("parent").alias("_b")), "b")
            .where(F.col("_a") != F.col("_b"))
            .select(F.col("_a").alias("a"), F.col("_b").alias("b"))
            .distinct()
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")), 0
    roots = rounds[-1]
    for earlier in reversed(rounds[:-1]):
        later = roots.select(F.col("node").alias("parent"), F.col("parent").alias("_root"))
        roots = stored(earlier.join(later, "parent", "left").select("node", F.coalesce("_root", "parent").alias("parent")))
    smallest = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return roots.join(smallest, "parent").select("node", "component"), len(rounds)
