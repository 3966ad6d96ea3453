"""The pipeline from raw documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm.tables import materialize


def test_stages_hand_on_documents(spark, odd):
    docs = start = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, odd), "stage")
        assert kept.columns == start.columns, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    assert packed.agg(F.sum("n_tokens")).first()[0] == docs.agg(F.sum(size)).first()[0]


def test_no_documents_give_no_sequences(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, odd), "stage")
        assert docs.isEmpty(), name
