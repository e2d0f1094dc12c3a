"""The pipeline's stages keep every column of their input, also those named like columns that they add."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ADDED = ["set_id", "n_words", "items", "kept", "score", "_text", "a.b"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:-1]])
def test_stages_keep_clashing_columns(spark, small_dir, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(60)
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in ADDED))
    found = stage(spark, docs, small_dir)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in ADDED)


def test_stages_take_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, small_dir).collect() == []
