"""The jobs' own columns on odd rows, against brute force."""

import hashlib
import os
import re

from lexatlas.llm import jobs
from lexatlas.llm.substring_dedup import remove_repeats

LONG = " ".join(f"w{i}" for i in range(60))
TEXTS = [None, "", " ", "a b", " a  b\t", "a b  ", "a b \x85", "a  ", "x  y  ", LONG, "new " + LONG + " \x85",
         LONG.upper(), "é " * 20_000]


def test_cut_repeats_columns(spark, scratch):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    expected = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        kept = ["new", "\x85"] if i == 10 else words
        expected.append((i, len(words), len(words) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    found = jobs.cut_repeats_job(spark, scratch)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_removal_keeps_columns_with_helper_names(spark):
    names = ["doc_id", "text", "kept", "id", "a.b", "_kept", "version", "row"]
    docs = spark.createDataFrame([(i, t, *"uvwxyz") for i, t in enumerate(TEXTS)], names)
    found = remove_repeats(docs)
    assert found.columns == names
    rows = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert rows[10] == ("new \x85", *"uvwxyz") and all(rows[i] == (t, *"uvwxyz") for i, t in enumerate(TEXTS) if i != 10)
