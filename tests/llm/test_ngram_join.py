"""Groups of similar documents against a comparison of all pairs, on made-up texts."""

import random

import pytest

from lexatlas.llm import components, ngram_join
from lexatlas.llm.components import connected_components
from lexatlas.llm.ngram_join import similar_documents


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = words.encode().split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def brute(docs, size, percent):
    sets = [shingles(t, size) for _, t in docs]
    group = list(range(len(docs)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (one, _) in enumerate(docs):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                group[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[top(i)] = min(doc, least.get(top(i), doc))
    return sorted((doc, len(sets[i]), least[top(i)]) for i, (doc, _) in enumerate(docs))


def made_up(seed, percent):
    rng = random.Random(seed)
    word = lambda: rng.choice(["Alpha", "be", "ça", "d", "E!"]) + str(rng.randrange(40))
    line = [word() for _ in range(12)]
    docs = []
    for n in [1, 2, 3, 4, 5, 8, 12, 20, 33, 50, 90, 200, 700]:
        base = [word() for _ in range(n)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + max(1, n * (100 - percent) // 250))):
                copy[rng.randrange(n)] = word()
            docs.append(" ".join(copy[:n - rng.randrange(1 + n // 20)]))
    for _ in range(80):
        docs.append("\n".join([" ".join(word() for _ in range(rng.randrange(3, 30))), " ".join(line)]))
    docs += [None, "", " \t", "same", "SAME", "same"]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    docs = made_up(size, percent)
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, set int, component int")
    got = sorted(tuple(r) for r in similar_documents(table, size, percent).collect())
    assert got == brute(docs, size, percent)


def test_groups_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 4)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 400)
    docs = made_up(9, 80)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted(tuple(r) for r in similar_documents(table, 5, 80).collect()) == brute(docs, 5, 80)


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, "A b c d")],
                                 "doc_id long, text string")
    got = similar_documents(docs).collect()
    assert sorted(map(str, (r.component_id for r in got))) == ["2", "2", "2", "None"]
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 140)} or got == (
        {i: 10 for i in range(11, 61)} | {i: 100 for i in range(101, 140)})


def test_components_need_no_round_to_see_that_they_are_settled(spark, monkeypatch):
    stored, names = components.stored, []
    monkeypatch.setattr(components, "stored", lambda df, name: (names.append(name), stored(df, name))[1])
    links = spark.createDataFrame([(1, 2), (1, 3), (5, 4)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(2, 1), (3, 1), (5, 4)}
    assert len(names) == 2  # the links and one round
