"""How unlike ordinary names the letters of a name follow each other.

Names that malware makes up are random letters, so pairs of letters that ordinary names rarely have
stand next to each other in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What can follow a symbol: 26 letters, 10 digits, the hyphen and the end of the name.
SYMBOLS = 38
START, END = "^", "$"


def name_strangeness(names: DataFrame, least: int = 10) -> DataFrame:
    """Score distinct registrable domains (name, n): main_domain, query_count and score.

    The score is the mean surprise, in bits, of each symbol of the name's first label after the one
    before it. Ordinary names, those with at least `least` queries, tell how often that happens; each
    counts once, and every pair of symbols once more. Without ordinary names all scores are equal.
    """
    word = F.concat(F.lit(START), F.substring_index("name", ".", 1), F.lit(END))
    places = F.sequence(F.lit(1), F.length(word) - 1)
    pairs = names.select("name", "n", F.explode(F.transform(places, lambda i: F.substring(word, i, F.lit(2)))).alias("pair"))
    first = F.substring("pair", 1, 1).alias("first")
    # At most one row for each two symbols, whatever the number of names.
    seen = pairs.where(F.col("n") >= least).groupBy("pair").agg(F.count("*").alias("n_pair"))
    after = seen.groupBy(first).agg(F.sum("n_pair").alias("n_first"))
    chance = (F.coalesce("n_pair", F.lit(0)) + 1) / (F.coalesce("n_first", F.lit(0)) + SYMBOLS)
    return (
        pairs.withColumn("first", first)
        .join(seen, "pair", "left")
        .join(after, "first", "left")
        .groupBy(F.col("name").alias("main_domain"), F.col("n").alias("query_count"))
        .agg(F.avg(-F.log2(chance)).alias("score"))
    )
