"""The corpus pipeline from documents to a mixed corpus."""

import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_clean_documents(spark):
    tables = os.path.join(data_root(), "sf0.001")
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns == [*documents.columns, "mix_slot", "mix_position"]
    assert documents.count() * 0.6 < mixed.count() < documents.count()
    assert mixed.select("doc_id").distinct().count() == mixed.count()
