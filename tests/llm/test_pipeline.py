"""The whole corpus pipeline on the small tables and on odd rows."""

import os

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(root + "/documents.parquet")
    good = docs.filter("doc_id = 1").first().text
    odd = spark.createDataFrame([(-1, None, "en", None, None), (-2, "", None, "s", 0), (-3, good, "en", "s", 9)] * 2, docs.schema)
    docs = first = docs.unionByName(odd)
    for _, stage in STAGES[:-1]:
        before, docs = docs, stage(spark, docs, root).checkpoint()
        assert docs.columns == first.columns
        assert docs.join(before, "doc_id", "left_anti").count() == 0
    assert [r.text for r in docs.filter("doc_id = -3").collect()] == [good]
    assert docs.filter("doc_id = 1").count() == 0
    packed = STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run_reads_the_stored_tables(spark, data_dir):
    assert run(spark, os.path.join(data_dir, "sf0.001")).count() > 0
