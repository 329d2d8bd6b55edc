"""Benchmark passages against a brute-force search, on made-up texts."""

import random
import re

import pytest

from lexatlas.llm.decontamination import find_benchmark_passages, remove_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(low)


def brute(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        tokens = words(item)
        n = min(window, len(tokens))
        for i in range(len(tokens) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == tokens[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(name))
    return len(own), hit, found


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = ["Ab", "cd", "é1", "x", "YZ", "ñu", "q9"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", ".", "!\n"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 2, 4, 6, 9]))) for i in range(8)] + [(8, None), (8, "Ab, CD x")]
    docs = [(i, text(rng.choice([0, 3, 40, 200]))) for i in range(30)]
    docs += [(30, None), (30, ""), (31, "..."), (32, items[3][1]), (32, items[3][1]), (None, "ab cd x")]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_matches_brute_force(spark, block_bytes):
    docs, items = made_up(3)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr(
        "doc_id", "text", "'x' as spans", "1 as id")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(table, benchmark, window=4, block_bytes=block_bytes).collect()
    seen = sorted((str(r.doc_id), r.n_words, sorted(i for a, b in r.spans for i in range(a, b)),
                   sorted(set(r["items"]))) for r in got)
    expected = []
    for doc, text in docs:
        n, hit, found = brute(text, items, 4)
        expected.append((str(doc), n, sorted(hit), sorted(found)))
    assert seen == sorted(expected)


def test_removal_keeps_other_text_and_columns(spark):
    docs = spark.createDataFrame(
        [(1, "Keep this. One two three four! And  this.", "a"), (2, "one two three", None), (3, None, "c"),
         (4, "x one two three four", "d")], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([("k", "one, two, three, four")], "item_id string, text string")
    got = {r.doc_id: r.text for r in remove_benchmark_passages(docs, benchmark, window=4).collect()}
    assert got == {1: "Keep this. And  this.", 2: "one two three", 3: None, 4: "x "}


def test_removal_is_the_same_in_many_blocks(spark):
    word = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    docs = spark.createDataFrame([(1, f"start {word(1, 16)} end", "a"), (2, f"w1 w2 {word(6, 16)} w3 w4", None),
                                  (3, None, "c")], "doc_id long, text string, spans string")
    items = [(i, word(i, i + 10)) for i in range(1, 7)] + [(7, "w1 w2 w3 w4")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 20):
        got = remove_benchmark_passages(docs, benchmark, window=10, block_bytes=block_bytes)
        assert got.schema == docs.schema
        assert {r.doc_id: (r.text, r.spans) for r in got.collect()} == {
            1: ("start end", "a"), 2: ("w1 w2 w3 w4", None), 3: (None, "c")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_passages(docs, none).collect()] == [(1, 2, [], [])]
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
