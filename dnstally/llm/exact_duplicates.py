"""Find documents with the same text, white space aside.

Texts are sorted across the cluster: sampled splitters cut the normalised texts into ranges, each
range is sorted, and equal neighbours fold into one row. A text with very many copies would fill a
range, so each text is sorted together with a number from its row's id, which spreads its copies
over up to SPREAD places. A last, small aggregation joins those places by the text's digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.llm.groups import join_groups
from dnstally.llm.row_keys import keyed_texts, with_row_keys
from dnstally.session import snapshot

SPREAD = 64

# Ranges are split by the beginnings of texts, so that the samples the driver sorts stay short.
FRONT = 32


def normalised(text: str) -> Column:
    """The text without ASCII white space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def copy_groups(documents: DataFrame) -> DataFrame:
    """One row per distinct text: text_sha256, group_size, and the id and length of the row to keep.

    The longest original text is kept, then the smallest id; a null id only if there is no other.
    """
    rank = F.struct(
        (-F.length(F.coalesce("text", F.lit("")))).alias("shorter"), F.isnull("doc_id").alias("no_id"), F.col("doc_id")
    )
    rows = documents.select(
        normalised("text").alias("body"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("place"), rank.alias("rank")
    )
    rows = rows.withColumn("front", F.substring("body", 1, FRONT))
    ranges = rows.repartitionByRange("front", "place").sortWithinPartitions("front", "place", "body")
    folded = ranges.groupBy("front", "place", "body").agg(F.min("rank").alias("rank"), F.count("*").alias("rows"))
    return (
        folded.select(F.sha2("body", 256).alias("text_sha256"), "rank", "rows")
        .groupBy("text_sha256")
        .agg(F.min("rank").alias("rank"), F.sum("rows").alias("group_size"))
        .select(
            "text_sha256", "group_size", F.col("rank.doc_id").alias("keep_id"), (-F.col("rank.shorter")).alias("keep_length")
        )
    )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For each row of `documents`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are the same after ASCII white space is deleted. Of equal texts the row
    with the longest original text stays, then the one with the smallest doc_id. A null text is an
    empty one. Rows that repeat the kept row's id and length stay with it. Other columns are ignored.
    """
    rows = snapshot(
        documents.select(
            "doc_id",
            F.sha2(normalised("text"), 256).alias("text_sha256"),
            F.length(F.coalesce("text", F.lit(""))).alias("length"),
        )
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("keep_length"))
    return join_groups(rows, copy_groups(documents), "text_sha256", "group_size").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each distinct text, in the columns of `documents`.

    It is the row that `exact_duplicates` keeps; of rows with the same id and length, one stays.
    """
    rows, key = with_row_keys(documents)
    stays = copy_groups(keyed_texts(rows, key)).select(F.col("keep_id.row").alias(key))
    return rows.join(stays, key, "left_semi").select(*documents.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a folder are copies, and which row of each group stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
