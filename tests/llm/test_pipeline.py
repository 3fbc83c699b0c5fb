"""The stages of the corpus pipeline on the smallest tables and on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.odd import no_documents, odd_documents


def test_whole_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tokens = corpus_pipeline.run(spark, folder)
    assert 0 < tokens.count() <= spark.read.parquet(f"{folder}/documents.parquet").count()
    assert tokens.where("n_tokens * 4 != octet_length(ids)").count() == 0


def test_stages_take_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for make in (odd_documents, no_documents):
        docs = make(spark).withColumnRenamed("word", "source")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns, name
        assert corpus_pipeline.encode(spark, docs, folder).count() == docs.count()


def test_one_document_of_each_group_stays(spark):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_documents(spark), "").collect()
    assert sorted((r["doc_id"] for r in kept), key=str) == [0, 3, 4, 5, 6, 8, None]


def test_a_document_without_an_id_is_judged_by_its_text(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 200").first()["text"]
    docs = spark.createDataFrame([(None, "before " + leak), (None, "a clean text"), (None, None), (1, leak), (2, "clean")], "doc_id long, text string")
    kept = {(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()}
    assert kept == {(None, "a clean text"), (None, None), (2, "clean")}
