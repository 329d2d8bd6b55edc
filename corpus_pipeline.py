"""From raw documents to packed training sequences, in five stages.

Poor documents go, one document of each group of near copies stays, passages
that repeat an earlier document are cut, then passages of the benchmark, and
what is left is laid into training sequences.

``python corpus_pipeline.py ROOT OUTPUT`` runs all stages on the tables in
``ROOT`` (documents, labels, benchmark) and writes the sequences to ``OUTPUT``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexatlas.llm import decontamination, jobs, ngram_join, quality, substring_dedup
from lexatlas.llm.storage import stored_alone
from lexatlas.session import build_session
from lexatlas.sources.tables import read_table

GOOD_SCORE = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance of being good is at least 0.3, judged by the stored labels."""
    scores = quality.score_quality(docs, read_table(spark, sf_dir, "labels"), keep=docs.columns)
    return scores.filter(F.col("score") >= GOOD_SCORE).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80% of its five-word shingles.

    Documents without words stay; of rows that repeat an id and its text one stays.
    """
    groups = stored_alone(lambda: ngram_join.similar_documents(docs, size=5, percent=80), "similar-documents")
    copies = groups.filter("component_id != doc_id").select("doc_id").distinct()
    again = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti").select(F.struct("*").alias("row"), again.alias("again"))
    return kept.filter("again = 1 or row.doc_id is null").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the 50-word passages that an earlier document holds."""
    return substring_dedup.remove_repeats(docs, window=50)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without ten-word phrases of the benchmark."""
    return decontamination.remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document in training sequences of 8,192, 16,384 and 32,768 tokens."""
    return jobs.pack_by_tokens(spark, docs)


STAGES = [
    ("keep good documents", keep_good),
    ("keep one of similar documents", keep_one_of_similar),
    ("cut repeated passages", cut_repeated_passages),
    ("cut benchmark passages", cut_benchmark_passages),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the stored documents, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_alone(lambda: stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
