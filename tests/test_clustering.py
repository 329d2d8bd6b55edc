"""Distances, core distances, spanning tree and clusters against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from lexatlas.operators.cluster_tree import tree_clusters
from tests.density_tree import condense_and_label


def _wordlist(spark, sets):
    rows = [(f"g{i:03d}", float(i + 1), float(i + 1), c, "w") for i, s in enumerate(sets) for c in s]
    return spark.createDataFrame(rows, "Glottocode string, Latitude double, Longitude double, "
                                       "Concept string, Form string")


def _brute(sets, k=3):
    n = len(sets)
    d = np.ones((n, n))
    for i, j in itertools.combinations(range(n), 2):
        a, b = set(sets[i]), set(sets[j])
        d[i, j] = d[j, i] = 1 - len(a & b) / len(a | b)
    core = [sorted(d[i, j] for j in range(n) if j != i)[k - 1] for i in range(n)]
    edges = sorted((max(core[i], core[j], d[i, j]), i, j) for i, j in itertools.combinations(range(n), 2))
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    tree = []
    for w, i, j in edges:
        ri, rj = find(i), find(j)
        if ri != rj:
            parent[ri] = rj
            tree.append((i, j, w))
    return d, core, tree


def _planted(seed=7):
    rng = np.random.default_rng(seed)
    sets = []
    for g in range(4):
        base = [f"C{g}_{i}" for i in range(12)]
        for _ in range(7):
            drop = set(rng.choice(12, size=2, replace=False).tolist())
            sets.append([c for i, c in enumerate(base) if i not in drop] + ["SHARED"])
    sets += [[f"odd{i}", "SHARED"] for i in range(3)] + [[f"lonely{i}"] for i in range(2)]
    sets += [sets[0]]  # an exact copy of a set
    return sets


def test_condense_small_cases():
    assert condense_and_label(0, [], 5) == []
    assert condense_and_label(3, [(0.5, 0, 1), (0.5, 1, 2)], 5) == [-1, -1, -1]
    # Two tight groups of five far apart.
    edges = [(0.1, i, i + 1) for i in range(4)] + [(0.1, i, i + 1) for i in range(5, 9)] + [(0.9, 4, 5)]
    assert condense_and_label(10, edges, 5) == [0] * 5 + [1] * 5


@pytest.mark.parametrize("edges_in_round", [60, 500_000])
def test_clusters_in_rounds_equal_the_whole_tree(spark, edges_in_round):
    rng = np.random.default_rng(11)
    n, centres = 160, rng.uniform(0, 100, 9)
    for weights in (rng.choice([0.0, 0.1, 0.2, 0.5, 0.9], n - 1), None):
        if weights is None:  # points on a line in groups of uneven density
            at = np.sort(np.concatenate([c + rng.normal(0, rng.uniform(0.1, 3), n // 9) for c in centres]))
            n, weights = len(at), np.diff(at)
            edges = [(float(w), i, i + 1) for i, w in enumerate(weights)]
        else:
            edges = [(float(w), int(rng.integers(0, i + 1)), i + 1) for i, w in enumerate(weights)]
        tree = spark.createDataFrame([(a, b, w) for w, a, b in edges], "a long, b long, w double")
        found = tree_clusters(spark.range(n), tree, 5, edges_in_round).orderBy("id").collect()
        assert [r.cluster_id for r in found] == condense_and_label(n, edges, 5)


def _brute_metric(sets, metric, k=3):
    n = len(sets)
    vocab = sorted({c for s in sets for c in s})
    d = np.zeros((n, n))
    for i, j in itertools.combinations(range(n), 2):
        a, b = set(sets[i]), set(sets[j])
        s, na, nb = len(a & b), len(a), len(b)
        d[i, j] = d[j, i] = {"dice": 1 - 2 * s / (na + nb), "hamming": (na + nb - 2 * s) / len(vocab),
                             "manhattan": na + nb - 2 * s, "euclidean": (na + nb - 2 * s) ** 0.5}[metric]
    core = [sorted(d[i, j] for j in range(n) if j != i)[k - 1] for i in range(n)]
    edges = sorted((max(core[i], core[j], d[i, j]), i, j) for i, j in itertools.combinations(range(n), 2))
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    tree = []
    for w, i, j in edges:
        ri, rj = find(i), find(j)
        if ri != rj:
            parent[ri] = rj
            tree.append((i, j, round(w, 9)))
    return sorted(tree)
