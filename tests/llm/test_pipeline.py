"""The whole pipeline on a few rows, and each stage on empty and odd ones."""

import os

import corpus_pipeline
from tests.support import ODD_DIR

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_a_small_table(spark, scratch):
    item = "How many red apples does the old farmer sell on a sunny market day if he brings two full baskets?"
    # Made-up documents; the address is invented.
    texts = {1: "the farmer and the dog walk in the green field near the river today", 2: "le fermier et le chien marchent dans le champ vert", 3: "123 456", 4: None, 5: "Please answer. " + item, 6: "write to jane@sample.example.org about the farm and the field"}
    langs = {2: "fr"}
    rows = [(i, t, langs.get(i, "en"), "s", len(t or "")) for i, t in texts.items()] + [(9, texts[1], "en", "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs = corpus_pipeline.read_table(spark, scratch, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, scratch)
        assert left.columns == docs.columns
        docs = corpus_pipeline.stored(left, "step")
    assert {r.doc_id: r.text for r in docs.collect()} == {1: texts[1], 2: texts[2], 6: "write to <EMAIL> about the farm and the field"}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 2, 6}


def test_stages_on_empty_and_odd_tables(spark):
    docs = corpus_pipeline.read_table(spark, ODD_DIR, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), ODD_DIR).count() == 0
    assert 0 < corpus_pipeline.run(spark, ODD_DIR).count() < docs.count()
