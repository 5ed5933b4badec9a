"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_their_columns_and_pack_the_rest(spark, data_root):
    folder = f"{data_root}/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == documents.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
