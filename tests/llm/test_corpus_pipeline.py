"""The corpus pipeline, stage by stage, on tables with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_documents_and_columns(spark, odd_tables_dir, tmp_path):
    docs = corpus_pipeline.table(spark, odd_tables_dir, "documents")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, odd_tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids, name
        assert docs.columns[: len(columns)] == columns, name
        ids = left
    assert not docs.where("text rlike '[a-z0-9]@[a-z0-9-]+[.][a-z]'").count()
