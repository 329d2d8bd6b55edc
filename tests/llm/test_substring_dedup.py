"""Removal of repeated passages against a brute-force search, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lexatlas.llm.substring_dedup import cut_repeats, earliest_matches, remove_repeats


def brute(docs, window):
    words = [(i, (t or "").encode().split()) for i, t in docs]
    first = {}
    for doc, own in words:
        for i in range(len(own) - window + 1):
            key = tuple(own[i:i + window])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, own in words:
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < doc:
                gone.update(range(i, i + window))
        if gone:
            out.append((doc, len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    return sorted(out)


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["Ab", "ça", "d.", "x"]) + str(rng.randrange(9))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 60, 150)]
    docs = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(4)):
            parts += [word() for _ in range(rng.randrange(30))] + rng.choice(passages)
        if parts and rng.random() < 0.3:
            parts[rng.randrange(len(parts))] = word()
        docs.append(rng.choice([" ", "\n", " \t "]).join(parts))
    docs += [None, "", " ", "x " * 70, "x " * 64, docs[3], docs[3]]
    order = list(range(len(docs)))
    rng.shuffle(order)
    return list(zip(order, docs))


@pytest.mark.parametrize("common_passages", [10_000, 2])
def test_equals_brute_force(spark, common_passages):
    docs = made_up(5)
    table = spark.createDataFrame([(*d, 1, "k") for d in docs], "doc_id long, text string, id int, key string")
    got = sorted((r.id, r.n_removed, r.kept) for r in
                 cut_repeats(table, 20, common_passages=common_passages).collect())
    assert got == brute(docs, 20)


def test_earliest_document_of_each_window():
    texts = ["a b c d e", "x a b c d", "b c d", "a b"]
    found, windows = earliest_matches(pa.array(texts), np.array([7, 3, 5, 1]), 3)
    assert windows.tolist() == [3, 3, 1, 0]
    assert found.tolist() == [3, 3, 7, 3, 3, 3, 3]


def test_repeated_ids_and_empty_table(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "b"), (2, "new " + text, None), (2, "short", "d"),
                                  (None, text, "e")], "doc_id long, text string, kept string")
    got = sorted(((r.doc_id or 0, r.text, r.kept or "") for r in remove_repeats(docs).collect()))
    assert got == [(0, text, "e"), (1, text, "a"), (1, text, "b"), (2, "new", ""), (2, "short", "d")]
    assert remove_repeats(docs.limit(0)).count() == 0
