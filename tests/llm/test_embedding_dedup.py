"""Vector links against a comparison of all pairs, on random vectors."""

import numpy as np

from lexatlas.llm.embedding_dedup import link_vectors


def made_up():
    rng = np.random.default_rng(4)
    rows = []
    for label in (1, 2, None):
        centres = rng.normal(size=(250, 24))
        for c in centres:
            for _ in range(rng.integers(1, 5)):
                rows.append((c + rng.normal(size=24) * rng.choice([0.1, 0.25, 0.4]), label))
        rows += [(centres[0], label)] * 40
    vectors = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23]
    return vectors + [(len(vectors) + i, v, 1) for i, v in enumerate(odd)]


def test_links_nearly_all_and_nothing_else(spark):
    rows = made_up()
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, n int")
    got = {r.vec_id: r for r in link_vectors(table, 0.93, leaf_rows=100, sample_rows=500).collect()}
    assert len(got) == len(rows)
    found = expected = 0
    linked = set()
    for label in (1, 2):
        own = [(i, v) for i, v, k in rows[:-6] if k == label]
        unit = np.array([v for _, v in own])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        near = unit @ unit.T >= 0.93
        for (i, _), links in zip(own, near.sum(axis=1) - 1):
            assert got[i].n_links <= links
            found, expected = found + got[i].n_links, expected + links
            linked |= {i} if links else set()
            assert rows[got[i].component_id][2] == label
    assert found >= 0.95 * expected > 0
    assert all(r.n_links == 0 and r.component_id == i for i, r in got.items() if i not in linked)
    assert link_vectors(table.limit(0)).count() == 0


def test_one_large_group_of_distinct_near_copies(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=24)
    rows = np.concatenate([centre + rng.normal(size=(1500, 24)) * 0.15 * np.linalg.norm(centre) / 24 ** 0.5,
                           rng.normal(size=(500, 24))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert near[:1500].min() > 1000
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in link_vectors(table, 0.93, leaf_rows=100, sample_rows=500).collect()}
    assert all(got[i].n_links <= links for i, links in enumerate(near))
    assert sum(r.n_links for r in got.values()) >= 0.98 * near.sum()
    assert {got[i].component_id for i in range(1500)} == {0}
