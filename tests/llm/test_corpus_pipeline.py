"""The whole pipeline over a small folder of tables."""

import os

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_ids(spark, root):
    for part in ("odd", "sf0.001"):
        folder = os.path.join(root, part)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        ids, first = {r.doc_id for r in docs.select("doc_id").collect()}, docs
        for _, stage in STAGES[:-1]:
            docs = stage(spark, docs, folder).cache()
            left = {r.doc_id for r in docs.select("doc_id").collect()}
            assert docs.columns == first.columns and left <= ids and len(left) > 0.6 * first.count()
            ids = left
        assert {r.doc_id for r in STAGES[-1][1](spark, docs, folder).collect()} == ids


def test_run_packs_sequences(spark, root):
    packed = run(spark, os.path.join(root, "sf0.001"))
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
    assert packed.count() > 100
