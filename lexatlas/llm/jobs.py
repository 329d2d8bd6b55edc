"""The corpus operators applied to the stored tables, ``job(spark, root)``.

A root folder holds one Parquet table per name: ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexatlas.llm import (decontamination, embedding_dedup, exact_dedup, language_id, license_scan,
                          ngram_join, packing, quality, sharding, substring_dedup, token_counts)
from lexatlas.llm.storage import stored
from lexatlas.session import fresh_dir
from lexatlas.sources.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_CACHE_CONF = "spark.lexatlas.tokenCacheDir"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = (8192, 16384, 32768)
GOOD_SCORE = 0.3


def count_document_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Bytes and tokens of every document (doc_id, n_bytes, n_tokens).

    The tokenizer lies in the folder TOKENIZER_DIR names.  Set
    ``spark.lexatlas.tokenCacheDir`` to keep the digest cache between runs;
    otherwise each run starts one of its own.
    """
    cache = spark.conf.get(TOKEN_CACHE_CONF, None) or fresh_dir(spark, "token-cache")
    return token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), cache)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    counts = count_document_tokens(spark, read_table(spark, root, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def shard_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = sharding.balanced_shards(read_table(spark, root, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats ten-word phrases of the benchmark, and which items."""
    marks = decontamination.find_benchmark_passages(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window=10)
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    items = F.array_sort(F.array_distinct("items"))
    return marks.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return ngram_join.similar_documents(read_table(spark, root, "documents"), size=3, percent=90)


def cut_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier documents.

    ``kept_sha256`` is the digest of the remaining words, one space between them.
    """
    docs = read_table(spark, root, "documents")
    words = F.split(F.regexp_replace(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), r"^ | \z", ""), " ")
    whole = docs.select(
        "doc_id", F.xxhash64("text").alias("version"),
        F.when(F.coalesce(F.array_join(words, ""), F.lit("")) == "", 0).otherwise(F.size(words)).cast("long").alias("n_words"),
        F.sha2(F.coalesce(F.array_join(words, " "), F.lit("")), 256).alias("whole_sha256"))
    changed = (substring_dedup.cut_repeats(docs, window=50)
               .select(F.col("id").alias("doc_id"), "version", "n_removed", F.sha2("kept", 256).alias("cut_sha256")))
    return (whole.join(changed, ["doc_id", "version"], "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256")))


def _fold(parts: int) -> Column:
    """The fold of a document, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def identify_language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document; a quarter of them, fold 2 of 4, is never learnt from."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    found = language_id.identify_language(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is good; labels of a fifth, fold 0 of 5, are never learnt from."""
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    scores = quality.score_quality(read_table(spark, root, "documents"),
                                   read_table(spark, root, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def pack_by_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Place of every document in training sequences of 8,192, 16,384 and 32,768 tokens."""
    lengths = stored(count_document_tokens(spark, docs).select("doc_id", "n_tokens"), "document-lengths")
    return packing.pack_documents(lengths, capacities=SEQUENCE_TOKENS, length_col="n_tokens")


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents laid into training sequences by their tokens."""
    return pack_by_tokens(spark, read_table(spark, root, "documents"))


def link_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label whose cosine is at least 0.93, and which of each group stays."""
    links = embedding_dedup.link_vectors(read_table(spark, root, "embeddings"), threshold=0.93)
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def scan_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document, at least nine tenths of a notice's words being there."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"), coverage=0.9)


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts, white space aside, and which one of them stays."""
    found = exact_dedup.find_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
