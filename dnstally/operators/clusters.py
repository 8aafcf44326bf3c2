"""Connected clusters of names that share answer addresses.

The graph links each name to every answer entry of its lines; operators.components finds its
connected parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnstally.functions.network import answer_entries
from dnstally.operators.components import connected_components
from dnstally.session import snapshot


def name_address_edges(lines: DataFrame) -> DataFrame:
    """Distinct (domain, address) links from valid lines with domain and answers."""
    per_list = lines.select("domain", "answers").distinct()
    return per_list.select("domain", F.explode(answer_entries(F.col("answers"))).alias("address")).distinct()


def connected_clusters(names: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per name: cluster_id (smallest name of its cluster, binary order), cluster_size.

    `names` holds every name (column domain); `edges` links names to addresses. Only addresses
    seen with two or more names can join names; each becomes a star that links its names to the
    smallest of them, which keeps the graph linear in the edges (no pairs within a group).
    """
    shared = (
        edges.groupBy("address")
        .agg(F.min("domain").alias("b"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    components, _ = connected_components(edges.join(shared, "address").select(F.col("domain").alias("a"), "b"))
    clusters = snapshot(
        names.select("domain").distinct().join(components.withColumnRenamed("node", "domain"), "domain", "left")
        .select("domain", F.coalesce("component", "domain").alias("cluster_id"))
    )
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("domain", "cluster_id", "cluster_size")
