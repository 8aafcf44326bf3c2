"""Choosing labelled rows to train a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """doc_id, text and label of at most `most` labelled documents that are not held out.

    The rows with the lowest hash of their id are taken, so the choice is the same in every run and
    does not depend on the order of the tables. Rows without an id or a label are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~held_out).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
