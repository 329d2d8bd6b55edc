"""The prefix trie against a brute-force one, and sums along lists."""

import hashlib
import random
from collections import defaultdict

import pytest

from lexatlas.llm.list_ranking import rank_list
from lexatlas.llm.prefix_trie import prefix_trie


def expected(turns, turnless=()):
    convs = defaultdict(list)
    for c, turn, role, text in turns:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(rows)] for c, rows in convs.items()} | {c: [] for c in turnless}
    members = defaultdict(list)
    for c, rows in convs.items():
        for d in range(len(rows) + 1):
            members[tuple(rows[:d])].append(c)
    own = {n: (len(m) - 1) * len(n[-1][1].encode()) if n else 0 for n, m in members.items()}
    out = []
    for node, m in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        childless = [n for n in subtree if not any(len(o) == len(n) + 1 and o[:-1] == n for o in members)]
        ends = ",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node))
        out.append((min(m), len(node), min(members[node[:-1]]) if node else None, len(m),
                    sum(len(n) == len(node) + 1 for n in subtree), len(childless), sum(own[n] for n in subtree),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("small", [150, 100_000])
def test_trie_of_odd_conversations(spark, small):
    rng = random.Random(5)
    # Invented chat turns, made up for this test.
    turns = [(c, t, rng.choice(["user", "bot", None]), rng.choice(["hi", "é", "", None]))
             for c in range(-3, 40) for t in range(rng.randrange(1, 4))]
    turns += [(50, None, "user", "first"), (50, 0, "user", "first"), (50, 0, "user", "first"), (None, 1, "user", "x")]
    turns += [(c, t, "user", f"long {t}") for c in (60, 61) for t in range(60)] + [(62, 1, "user", "w " * 100_000)]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, depth int")
    lone = spark.createDataFrame([(70,), (71,), (None,)], "conv_id long")
    found = prefix_trie(df, lone, small=small)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(turns, (70, 71))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(none).count() == 0


def test_sums_along_a_shuffled_list(spark):
    items = list(range(10, 210))
    random.Random(1).shuffle(items)
    rows = [(a, b, a * 3, 1) for a, b in zip(items, items[1:] + [-1])]
    found = rank_list(spark.createDataFrame(rows, "item long, next long, w long, one long"), ["w", "one"], small=20)
    sums = {r.item: (r.w, r.one) for r in found.collect()}
    assert sums == {a: (3 * sum(items[i:]), len(items) - i) for i, a in enumerate(items)}
