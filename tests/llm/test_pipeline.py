"""All stages of the corpus pipeline in a row, on a small table with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tagtide.session import scratch_path


@pytest.fixture(scope="module")
def folder(spark, docs):
    path = scratch_path(spark, "tables")
    docs.union(docs.where("doc_id in (10, 101)")).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(100, 160)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_what_the_one_before_kept(spark, folder):
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = kept.columns, [kept.count()]
    for name, stage in corpus_pipeline.STAGES[:4]:
        path = scratch_path(spark, "stage")
        stage(spark, kept, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == columns, name
        counts.append(kept.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where("n_tokens > 0").count() == tokens.count() > 0


def test_no_documents_give_no_tokens(spark, folder, no_docs):
    path = scratch_path(spark, "tables")
    no_docs.write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
