"""Exact duplicates: texts that are equal up to white space.

Texts are grouped by the first 128 bits of the SHA-256 digest of their
normalised form.  The grouping also compares the bytes of the texts, so two
texts that share a hash by chance or by design stay apart.  Rows with the same
text are merged before they are shuffled, and only digests travel afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexatlas.llm.spread import look_up
from lexatlas.llm.storage import stored

#: White space that is not one single space already.
SPACES = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def content_hash(digest: Column) -> Column:
    """The first 128 bits of a hexadecimal digest."""
    return F.unhex(F.substring(digest, 1, 32))


def find_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, text_sha256.

    Texts are equal when they are identical after each run of spaces, tabs and
    line breaks (bytes 9 to 13 and 32) became one space.  ``keep_id`` is the
    smallest doc_id of the documents with that text, ``group_size`` their
    number, ``text_sha256`` the digest of the normalised text.

    Null texts count as empty and are equal to each other.  Rows that repeat an
    id count one by one.  Null ids are never the smallest, unless no other id
    has the text; then ``keep_id`` is null.  Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    texts = (docs.select("doc_id", text.alias("text"))
             .withColumn("text_sha256", F.sha2("text", 256))
             .withColumn("hash", content_hash(F.col("text_sha256"))))
    group = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    of_hash = stored(
        texts.groupBy("hash", "text").agg(*group)
        .groupBy("hash").agg(F.count(F.lit(1)).alias("texts"), F.min("keep_id").alias("keep_id"),
                             F.sum("group_size").alias("group_size")), "content-hashes")
    rows = texts.drop("text")
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    found = look_up(rows, of_hash.filter("texts = 1").drop("texts"), ["hash"], ["doc_id"]).select(columns)
    shared = of_hash.filter("texts > 1").select("hash")
    if shared.isEmpty():
        return found
    clashing = texts.join(shared, "hash", "left_semi")
    apart = look_up(clashing, clashing.groupBy("hash", "text").agg(*group), ["hash", "text"], ["doc_id"])
    return found.unionByName(apart.select(columns))
