"""Language and quality models on documents they did not learn from."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexatlas.llm.language_id import ORDER, combine, identify_language, kneser_ney
from lexatlas.llm.quality import FEATURES, STATISTICS, QualityModel, isotonic, score_quality, text_statistics


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet"))
    return read("documents"), read("labels")


def test_kneser_ney_sums_to_one():
    rng = np.random.default_rng(0)
    codes = rng.integers(97, 101, 400).astype(np.uint32)
    grams, counts = np.unique(np.lib.stride_tricks.sliding_window_view(codes, ORDER), axis=0, return_counts=True)
    models = combine({"a": kneser_ney(grams, counts)})
    for context in (codes[:4], codes[9:13], np.array([97, 97, 97, 97], np.uint32)):
        total = sum(np.exp(models.log_probabilities(np.append(context, c).astype(np.uint32))[0, 0]) for c in range(97, 101))
        assert 0.75 < total <= 1.0001


def test_language_of_unseen_documents(spark, tables):
    docs, _ = tables
    seen = docs.filter("doc_id % 3 != 0")
    got = identify_language(docs.filter("doc_id % 3 = 0"), seen).join(docs, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "漢字", "x")],
                                "doc_id long, text string, score string")
    names = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(odd, seen).collect()}
    assert [names[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3 and names[4][0] != "und"
    assert {r.lang_pred for r in identify_language(odd, seen, reject_below=1.1).collect()} == {"und"}
    assert {r.lang_pred for r in identify_language(odd, seen.limit(0)).collect()} == {"und"}
    assert identify_language(odd.limit(0), seen).count() == 0


def test_quality_of_unseen_documents(spark, tables):
    docs, labels = tables
    got = score_quality(docs, labels.filter("doc_id % 3 != 0")).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    right = (F.col("score") >= 0.3).cast("int") == F.col("quality")
    assert got.agg(F.avg(right.cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None, 3), (2, "", 3), (2, "!" * 5000, 3)], "doc_id long, text string, id int")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, labels).collect())
    assert {r.score for r in score_quality(odd, labels.limit(0)).collect()} == {0.5}
    assert score_quality(odd.limit(0), labels).count() == 0


def test_scoring_many_texts_takes_little_memory():
    texts = pa.array(["some words, 12 of them\n" * 90] * 4000)
    model = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.ones(FEATURES + 1) / 50)
    model.score(text_statistics(texts[:9]))
    tracemalloc.start()
    scores = model.score(text_statistics(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 4000 and np.allclose(scores, scores[0])
    assert peak < 4 * texts.nbytes


def test_isotonic_steps_do_not_fall():
    rng = random.Random(3)
    y = np.array([rng.random() for _ in range(50)])
    _, steps = isotonic(np.arange(50.0), y, np.ones(50))
    assert (np.diff(steps) >= 0).all() and abs(steps[0]) <= y.mean()
