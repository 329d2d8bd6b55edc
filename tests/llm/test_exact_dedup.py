"""Exact duplicates against a brute-force grouping."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from lexatlas.llm.exact_dedup import find_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), digest) for i in ids]
    return sorted(out, key=str)


ROWS = ([(9, None), (4, ""), (7, " "), (3, "\t\n"), (12, " a b"), (11, "a b"), (10, "a \x0b\r\n b"), (2, "a b "),
         (5, "a b"), (6, "a b"), (8, "A b"), (None, "a b"), (None, "alone"), (1, "a b\x85"),
         (20, "long " * 300_000), (19, "long  " * 300_000), (18, "long " * 300_000 + "x")]
        + [(i, "often") for i in range(100, 400)] + [(30, "twice"), (30, "twice")])


def test_groups_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, hash string, keep_id int")
    found = find_copies(docs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "text_sha256"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(ROWS)
    assert find_copies(docs.limit(0)).count() == 0


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = find_copies(docs, content_hash=lambda digest: F.substring(digest, 1, 1))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(ROWS)
