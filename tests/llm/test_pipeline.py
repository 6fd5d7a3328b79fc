"""The pipeline's stages in turn, over the smallest tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from facetline.session import stage_table
from tests.llm.corpora import odd_documents


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before
    assert corpus_pipeline.run(spark, folder).count() == packed.count()


def test_every_stage_takes_odd_rows_and_empty_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    clashing = {name: F.lit("clash") for name in ("hit", "found", "row", "document", "print", "member")}
    documents = odd_documents(spark).withColumns(clashing)
    long_text = documents.where("doc_id = 3").withColumn("text", F.lit("a few plain words, then more; " * 40_000))
    documents = documents.unionByName(documents.where("doc_id < 20")).unionByName(documents.where("doc_id > 200").withColumn("doc_id", F.lit(None).cast("long")))
    documents = stage_table(documents.unionByName(long_text), "odd-documents")
    given = {(r.doc_id, r.text) for r in documents.collect()}
    for name, stage in corpus_pipeline.STAGES:
        for docs in (documents, documents.limit(0)):
            out = stage(spark, docs, folder)
            rows = out.collect()
            assert bool(rows) == (docs is documents), name
            if name != "best-fit packing":
                assert out.columns == documents.columns and {r.hit for r in rows} <= {"clash"}, name
            if name in ("quality rules", "near-duplicates", "benchmark decontamination"):
                assert {(r.doc_id, r.text) for r in rows} <= given, name
