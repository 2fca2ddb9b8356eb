"""The whole pipeline on a small corpus whose columns are called like those of its operators."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHES = ["score", "kept", "n_words", "n_hit", "matches", "lang_pred", "ids", "decoded", "host", "_text", "_words", "row", "key", "id", "_0"]


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300")
    docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHES}).write.parquet(f"{folder}/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_other_columns_pass_through_unchanged(spark, folder):
    first = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.keep(stage(spark, docs, folder), "stage")
        assert docs.columns == first.columns, name
        assert 0 < docs.count() <= before.count() and docs.exceptAll(first).count() == 0, name
    last = corpus_pipeline.run(spark, folder)
    assert last.count() == docs.count()
    assert sorted(last.columns) == sorted(set(first.columns) - {"text"})
    row = last.where("length(decoded) > 0").first()
    assert row.score == f"score{row.doc_id}" and row.ids[-1] == 2


def test_an_empty_corpus_stays_empty(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
