"""Packed sequences hold every byte once and waste little."""

import os
import random
from collections import defaultdict

import sentencepiece

from lexatlas.llm.jobs import TOKENIZER_FILE, pack_by_tokens
from lexatlas.llm.packing import best_fit, pack_documents


def test_best_fit_cuts_sequences_down():
    place, sizes = best_fit([9, 7, 4, 1], [4, 8, 16])
    assert len(place) == 4
    used = defaultdict(int)
    for own, n in zip(place, [9, 7, 4, 1]):
        used[own] += n
    assert all(used[k] <= size and not any(used[k] <= c < size for c in (4, 8, 16)) for k, size in enumerate(sizes))


def test_every_document_is_laid_out_whole(spark):
    rng = random.Random(2)
    texts = [None, "", "é" * 40, "x" * 1000] + ["y" * rng.randrange(60) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    for group_pieces in (100, 10_000):
        rows = pack_documents(docs, (16, 32, 64), group_pieces=group_pieces).collect()
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in rows:
            pieces[r.doc_id].append((r.start, r.length))
            sequences[r.sequence, r.capacity].append((r.offset, r.length))
        for i, text in enumerate(texts):
            at = 0
            for start, length in sorted(pieces[i]):
                assert start == at
                at += length
            assert at == len((text or "").encode()) + 1
        for (_, capacity), parts in sequences.items():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= capacity
        assert sum(r.length for r in rows) > 0.9 * sum(c for _, c in sequences)
    assert pack_documents(docs.limit(0)).count() == 0


def test_ids_stay_exact_beside_null_and_repeated_ones(spark):
    ids = [2**53 + 1, None, None, 7, 7, -2**63]
    docs = spark.createDataFrame([(i, "abc" * n) for n, i in enumerate(ids)], "doc_id long, text string")
    rows = pack_documents(docs, (16, 32)).collect()
    assert sorted((str(r.doc_id), r.length) for r in rows) == sorted((str(i), 3 * n + 1) for n, i in enumerate(ids))


def test_documents_are_as_long_as_their_tokens(spark):
    texts = [None, "", "several common English words", "one two three " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    laid = {r.doc_id: r.n for r in pack_by_tokens(spark, docs).groupBy("doc_id").agg({"length": "sum"})
            .withColumnRenamed("sum(length)", "n").collect()}
    assert laid == {i: len(model.encode(text or "")) + 1 for i, text in enumerate(texts)}
