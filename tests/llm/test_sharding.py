"""Balanced shards keep equal texts together and number their rows."""

import zlib
from collections import defaultdict

from lexatlas.llm.sharding import balanced_shards, least_loaded


def test_largest_goes_first_to_the_least_loaded():
    assert least_loaded([3, 8, 5, 4, 4], 2) == [0, 0, 1, 1, 0] or sum(
        [3, 8, 5, 4, 4][i] for i, s in enumerate(least_loaded([3, 8, 5, 4, 4], 2)) if s == 0) == 12


def test_shards_of_odd_rows(spark):
    texts = [None, "", "é"] + ["same"] * 40 + [f"text {i} " * (i % 17) for i in range(400)]
    docs = spark.createDataFrame([(i // 2 * 2, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard int")
    rows = balanced_shards(docs, shards=5).collect()
    assert len(rows) == len(texts)
    expected = sorted((i // 2 * 2, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()))
                      for i, t in enumerate(texts))
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == expected
    slots, loads, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        homes[r.text_crc32, r.size].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(loads.values()) - min(loads.values()) < 200
    assert balanced_shards(docs.limit(0)).count() == 0
