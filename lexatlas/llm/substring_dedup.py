"""Passages that repeat an earlier document, found through FM-indexes.

A window is a fixed number of consecutive words.  A window that also starts in
a document with a smaller id is a repeat, and every word that a repeat covers
is removed.

Comparing each document with an index of the whole corpus would cost the
square of its size, so passages are dealt to shards by what they say.  The
least n-gram of a window (its anchor) depends on the window's words alone:
equal windows have equal anchors, wherever they stand.  Anchors found in one
document only cannot belong to a repeat.  Around each other anchor the
document's passage goes to the anchor's shard, equal passages merged into one
with the smallest id.  Each shard builds a compressed FM-index of its passages
and streams them through it: backward search tells which windows match for
their whole length, and the interval of matches holds the earliest document.

Anchors with very many different passages around them, such as a common line,
would overfill a shard.  Their windows are compared one by one, by hash
aggregation, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexatlas.llm.fm_index import FMIndex
from lexatlas.llm.storage import stored, stored_alone
from lexatlas.llm.text_arrays import (SPACED, binary_column, find_words, list_array, ngram_hashes,
                                      ragged, slices)

ANCHOR_WORDS = 15
BLOCK_WORDS = 10
SHARD_WORDS = 2_000_000
COMMON_PASSAGES = 20_000


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a text the place of its anchor, and the n-gram hashes."""
    size = min(ANCHOR_WORDS, window)
    grams = ngram_hashes(hashes, size)
    width = window - size + 1
    if len(grams) < width:
        return np.zeros(0, dtype=np.int64), grams
    views = np.lib.stride_tricks.sliding_window_view(grams, width)
    return np.arange(len(views)) + views.argmin(axis=1), grams


def _texts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, word bounds and word hashes of each text."""
    data, offsets = binary_column(column)
    for i, j in slices(offsets):
        words = find_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], SPACED)
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield words.data, words.start[a:b], words.end[a:b], words.hashes[a:b]


def _anchor_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for *_, hashes in _texts(batch.column(1)):
                at, grams = anchors(hashes, window)
                keys.append(np.unique(grams[at[np.diff(at, prepend=-1) != 0]]))
            counts = np.array([len(k) for k in keys])
            flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat.view(np.int64)), batch.column(0).take(pa.array(np.repeat(np.arange(len(keys)), counts)))],
                ["key", "id"])
    return run


def _join_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    return b" ".join(data[start[0]:end[-1]].tobytes().split()) if len(start) else b""


def _passages(window: int):
    """Passages around anchors that several documents share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[int] = []
            keys, firsts, counts, passages = [], [], [], []
            shared_keys = batch.column(3)
            for row, (data, start, end, hashes) in enumerate(_texts(batch.column(2))):
                at, grams = anchors(hashes, window)
                if not len(at):
                    continue
                begin = np.flatnonzero(np.diff(at, prepend=-1))
                size = np.diff(begin, append=len(at))
                key = grams[at[begin]].view(np.int64)
                shared = np.isin(key, shared_keys[row].values.to_numpy())
                for k, b, n in zip(key[shared], begin[shared], size[shared]):
                    rows.append(row)
                    keys.append(k)
                    firsts.append(b)
                    counts.append(n)
                    passages.append(_join_words(data, start[b:b + n + window - 1], end[b:b + n + window - 1]))
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(keys, pa.int64()),
                 pa.array(firsts, pa.int32()), pa.array(counts, pa.int32()), pa.array(passages, pa.binary())],
                ["id", "version", "key", "first", "windows", "passage"])
    return run


def earliest_matches(texts: pa.Array, ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of every text the smallest id of a text that holds it.

    The index's symbols are n-grams of ``BLOCK_WORDS`` words, listed so that
    each continues the one before it; a window is then a few symbols long.
    Returns the matches and the number of windows of each text.
    """
    step = next(b for b in range(min(BLOCK_WORDS, window), 0, -1) if window % b == 0)
    data, offsets = binary_column(texts)
    words = find_words(data, offsets, SPACED)
    counts = words.counts()
    windows = np.maximum(counts - window + 1, 0)
    names, grams = np.unique(ngram_hashes(words.hashes, step), return_inverse=True)
    per_class = np.maximum(-(-(np.maximum(counts - step + 1, 0)[:, None] - np.arange(step)) // step), 0)
    lists, within = ragged((per_class + 1).ravel())
    text, residue = lists // step, lists % step
    separator = within == per_class.ravel()[lists]
    place = words.first[text] + residue + within * step
    symbols = np.full(len(lists), len(names) + 1, dtype=np.int64)
    symbols[~separator] = grams[place[~separator]] + 1
    index = FMIndex(symbols, len(names) + 1, depth=window // step)
    owner, at = ragged(windows)
    begin = words.first[owner] + at
    pattern = grams[begin[:, None] + np.arange(0, window, step)] + 1 if len(begin) else \
        np.zeros((0, window // step), np.int64)
    low, high = index.search(pattern, np.full(len(pattern), window // step))
    if not len(low):
        return np.zeros(0, dtype=np.int64), windows
    low, which = np.unique(low, return_inverse=True)
    top = np.zeros(len(low), dtype=np.int64)
    top[which] = high
    holder = np.append(ids[text], np.iinfo(np.int64).max)[index.order]
    bounds = np.append(np.stack((low, top), 1).ravel(), 0)[:-1]
    holder = np.append(holder, np.iinfo(np.int64).max)
    return np.minimum.reduceat(holder, bounds)[::2][which], windows


def _search_shards(window: int, limit: int):
    """Earliest document of every window; rows arrive in the order of their keys."""
    def found(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        passage = table.column("passage").combine_chunks()
        earliest, windows = earliest_matches(passage, table.column("id").to_numpy(), window)
        return pa.RecordBatch.from_arrays(
            [table.column("name").combine_chunks(), list_array(pa.array(earliest), windows)],
            ["name", "earliest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            key = batch.column(0).to_numpy()
            if not len(key):
                continue
            changes = np.flatnonzero(np.append(last is not None and key[0] != last, np.diff(key) != 0))
            size, last = size + len(key) * window, key[-1]
            if size >= limit and len(changes):
                cut = int(changes[-1])
                if held or cut:
                    yield found([*held, batch.slice(0, cut)])
                batch, held = batch.slice(cut), []
                size = batch.num_rows * window
            held.append(batch)
        if held:
            yield found(held)
    return run


def _common_windows(passages: DataFrame, window: int) -> DataFrame:
    """The same answer for passages of common anchors, by hash aggregation of their windows."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                words = find_words(*binary_column(part.column(1)), SPACED)
                row, at = ragged(np.maximum(words.counts() - window + 1, 0))
                hashes = ngram_hashes(words.hashes, window)[words.first[row] + at]
                taken = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(taken), pa.array(at.astype(np.int32)),
                     pa.array(hashes.view(np.int64)), part.column(2).take(taken)],
                    ["name", "at", "hash", "id"])

    windows = (passages.select("name", "passage", "id")
               .mapInArrow(explode, "name binary, at int, hash long, id long"))
    first = windows.groupBy("hash").agg(F.min("id").alias("earliest"))
    return (windows.join(first, "hash").groupBy("name")
            .agg(F.array_sort(F.collect_list(F.struct("at", "earliest"))).alias("all"))
            .select("name", F.col("all.earliest").alias("earliest")))


def _cut(window: int):
    """Words that no repeat covers, joined by one space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            repeats = batch.column(3)
            for row, (data, start, end, _) in enumerate(_texts(batch.column(2))):
                change = np.zeros(len(start) + 1, dtype=np.int64)
                begins = repeats[row].values.to_numpy() if repeats[row].is_valid else []
                np.add.at(change, begins, 1)
                np.add.at(change, np.asarray(begins, dtype=np.int64) + window, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                words = data[start[0]:end[-1]].tobytes().split() if len(start) else []
                kept.append(b" ".join(w for w, g in zip(words, gone) if not g))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "version", "n_removed", "kept"])
    return run


def cut_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                common_passages: int = COMMON_PASSAGES) -> DataFrame:
    """Documents that repeat an earlier one, with the repeats cut out.

    Words are what ASCII white space separates.  Returns one row for each
    changed document: ``id``, ``version`` (hash of its text, which tells rows
    with the same id apart), ``n_removed`` words and ``kept``, the remaining
    words joined by one space.  The id must be an integer.  Null texts and
    rows with a null id neither repeat anything nor are repeated; windows of
    the same id are not repeats of each other.
    """
    rows = (docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    by_key = Window.partitionBy("key").orderBy("id")
    shared = (rows.mapInArrow(_anchor_rows(window), "key long, id long")
              .withColumn("before", F.lag("id").over(by_key)).withColumn("after", F.lead("id").over(by_key))
              .filter("coalesce(before, id) != id or coalesce(after, id) != id")
              .groupBy("id").agg(F.collect_set("key").alias("keys")))
    candidates = stored(rows.join(shared, "id").select("id", F.xxhash64("text").alias("version"), "text", "keys"),
                        "passage-candidates")
    places = candidates.mapInArrow(
        _passages(window), "id long, version long, key long, first int, windows int, passage binary")
    places = stored(places.withColumn("name", F.unhex(F.md5("passage"))), "passages")
    passages = places.groupBy("key", "name", "passage").agg(F.min("id").alias("id"))
    passages = stored(passages, "distinct-passages")
    common = passages.groupBy("key").count().filter(F.col("count") > common_passages).select("key")
    sharded = (passages.join(common, "key", "left_anti").select("key", "name", "passage", "id")
               .repartition("key").sortWithinPartitions("key")
               .mapInArrow(_search_shards(window, SHARD_WORDS), "name binary, earliest array<long>"))
    earliest = sharded.unionByName(_common_windows(passages.join(common, "key", "left_semi"), window))
    repeats = (places.select("id", "version", "name", "first").join(earliest, "name")
               .withColumn("at", F.filter(F.transform("earliest", lambda e, i: F.when(e < F.col("id"), i + F.col("first"))),
                                          lambda i: i.isNotNull()))
               .filter(F.size("at") > 0)
               .groupBy("id", "version").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("at")))
    return (candidates.select("id", "version", "text").distinct().join(repeats, ["id", "version"])
            .select("id", "version", "text", "at")
            .mapInArrow(_cut(window), "id long, version long, n_removed long, kept string"))


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The documents with repeats of earlier ones cut out of their texts.

    Keeps all rows and columns; a changed text has one space between its words.
    """
    changed = stored_alone(lambda: cut_repeats(docs, window, id_col, text_col), "changed-texts")
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row").getField(text_col)
    same = (F.col("row").getField(id_col) == changed["id"]) & (F.xxhash64(text) == changed["version"])
    columns = [F.coalesce("kept", text).alias(c) if c == text_col else F.col("row").getField(c).alias(c)
               for c in docs.columns]
    return rows.join(changed, same, "left").select(columns)
