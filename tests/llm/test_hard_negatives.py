"""Hard negatives against a brute-force search."""

import math
import random

from pyspark.sql import functions as F

from lexatlas.llm import hard_negatives
from lexatlas.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, place string"


def expected(rows, anchors, k=5, scale=256):
    def usable(r):
        return None not in r[:3] and all(x is not None and math.isfinite(x) and abs(x) < 1.5e5 for x in r[1])
    vectors = [(i, [math.floor(scale * x) for x in v], label) for i, v, label, _ in filter(usable, rows)]
    out = []
    for a, q, label in vectors:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, other) for i, v, other in vectors if len(v) == len(q))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:k]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


def make_rows(n, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(i, [float(exact(c + rng.gauss(0, 0.7))) for c in rng.choice(centres)], rng.randrange(3), "x") for i in range(n)]
    return rows


def exact(x):
    """A value that a float column keeps as it is."""
    return round(x * 1024) / 1024


ODD = [(1001, None, 1, ""), (1002, [], 1, ""), (1003, [1.0] * 20, None, ""), (1004, [math.nan] * 20, 1, ""),
       (1005, [None] + [1.0] * 19, 1, ""), (1006, [math.inf] * 20, 2, ""), (None, [1.0] * 20, 2, ""),
       (1007, [1e30] * 20, 2, ""), (1008, [0.0] * 20, 1, ""), (1009, [0.5, -0.25], 1, ""), (1010, [0.5, -0.5], 1, ""),
       (1011, [0.5, -0.25], 2, ""), (1012, [-1.0] * 20, 7, ""), (1013, [-100000.0] * 20, 0, "")]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 3000)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", 20)
    rows = make_rows(500, 3)
    rows += [(2000 + i, rows[7][1], i % 3, "copy") for i in range(40)] + ODD
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA), (F.col("vec_id") % 9 == 0) | (F.col("vec_id") > 1000))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, {r[0] for r in rows if r[0] and (r[0] % 9 == 0 or r[0] > 1000)} | {0})


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_negatives(none, F.lit(True)).count() == 0
    lone = spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA)
    assert mine_negatives(lone, F.lit(True)).count() == 0
