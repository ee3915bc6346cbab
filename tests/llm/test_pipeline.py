"""The corpus pipeline on a small invented corpus."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_of_documents(spark, corpus, tmp_path):
    spark.createDataFrame([(1, " ".join(f"i{k}" for k in range(30)))], "item_id int, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    good = "The cat sat on the mat and it was happy to be there with the dog that came from the old house number %d %d %d."
    rows = [(i, good % (i, i * 7, i * 13), "en", f"s{i % 3}", 99, "x", "y") for i in range(30)]
    docs = spark.createDataFrame(rows, corpus.schema).unionByName(corpus)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        docs = spark.createDataFrame(out.collect(), out.schema)
    assert 0 < docs.count() and all(r.doc_id < 30 for r in docs.collect())
