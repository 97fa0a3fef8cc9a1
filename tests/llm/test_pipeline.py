"""The stages drop what they should and keep the rest."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="module")
def pipeline():
    import corpus_pipeline
    return corpus_pipeline


def test_whole_run(spark, sf, pipeline):
    documents = spark.read.parquet(f"{sf}/documents.parquet")
    rows = pipeline.run(spark, sf).collect()
    ids = [r.doc_id for r in rows]
    assert len(set(ids)) == len(ids) and set(ids) <= {r.doc_id for r in documents.select("doc_id").collect()}
    assert 0.5 * documents.count() < len(ids) < documents.count()
    assert all(r.n_tokens == len(r.ids) for r in rows)


def test_stages_keep_columns(spark, sf, pipeline):
    documents = spark.read.parquet(f"{sf}/documents.parquet").limit(50)
    for _, stage in pipeline.STAGES[:-1]:
        found = stage(spark, documents, sf)
        assert found.dtypes == documents.dtypes
