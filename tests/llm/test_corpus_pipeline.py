"""The corpus pipeline over a folder of tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root):
    folder = str(data_root / "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    left = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, folder).cache()
        assert kept.columns == documents.columns and 0 < kept.count() <= left.count()
        left = kept
    assert left.count() < documents.count()
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == left.count() and tokens.where("size(ids) = 0").isEmpty()
