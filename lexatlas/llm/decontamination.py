"""Benchmark passages inside training documents.

Every batch of documents becomes a shard with an FM-index of its words; the
benchmark's phrases are searched backwards through the index, their places
located by sampled suffix positions and overlapping places merged into spans.
The benchmark is the small side: it is collected in blocks of bounded size,
and one block at a time travels to the tasks, while every document is read.

Only words that the benchmark uses get a symbol of their own.  Runs of such
words shorter than the shortest phrase cannot hold an occurrence and are left
out of the index, which changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from lexatlas.llm.fm_index import FMIndex
from lexatlas.llm.text_arrays import (ALPHANUMERIC, binary_column, covered_runs, find_words,
                                      list_array, ragged, slices)

BLOCK_BYTES = 16 << 20
PATTERNS_AT_ONCE = 100_000


@dataclass
class Phrases:
    """The words of a benchmark block, stored once, and where its phrases lie in them."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    end: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    names: list[str]

    def within(self, used: np.ndarray) -> np.ndarray:
        """Phrases of which every word is flagged in ``used``."""
        missing = np.zeros(len(self.symbols) + 1, dtype=np.int32)
        np.cumsum(~used[self.symbols], out=missing[1:])
        return np.flatnonzero(missing[self.end] == missing[self.end - self.lengths])

    def patterns(self, phrase: np.ndarray) -> np.ndarray:
        """Symbols of the given phrases, right-aligned in a matrix; 0 fills shorter ones."""
        lengths = self.lengths[phrase][:, None]
        back = np.arange(lengths.max(), 0, -1)
        places = np.where(back <= lengths, self.end[phrase][:, None] - back, 0)
        return np.where(back <= lengths, self.symbols[places], 0).astype(np.int64)


def phrases_of(names: list[str], texts: pa.Array, window: int) -> Phrases:
    """All windows of ``window`` words; a shorter item is one phrase of its own."""
    data, offsets = binary_column(texts)
    words = find_words(data, offsets, ALPHANUMERIC, lower=True)
    vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
    counts = words.counts()
    per_item = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(names)), per_item)
    at = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    lengths = np.minimum(counts[item], window)
    end = words.first[item] + at + lengths
    return Phrases(vocabulary, (symbols + 1).astype(np.int32), end.astype(np.int32), lengths.astype(np.int32),
                   item.astype(np.int32), names)


def _search(symbols: np.ndarray, first: np.ndarray,
            phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hit flag per word, and the (document, item) pairs with an occurrence."""
    hit = np.zeros(len(symbols), dtype=bool)
    none = np.zeros(0, dtype=np.int64)
    if not len(phrases.lengths):
        return hit, none, none
    text, begin, end = covered_runs(symbols > 0, first)
    long_enough = end - begin >= phrases.lengths.min()
    text, begin, end = text[long_enough], begin[long_enough], end[long_enough]
    if not len(text):
        return hit, none, none
    size = end - begin + 1
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first[text] - begin, size)
    top = len(phrases.vocabulary) + 1
    separator = np.cumsum(size) - 1
    place[separator] = 0
    indexed = symbols[place].astype(np.int64)
    indexed[separator] = top
    used = np.zeros(top + 1, dtype=bool)
    used[indexed] = True
    possible = phrases.within(used)
    index = FMIndex(indexed, top)
    change, pairs = np.zeros(len(symbols) + 1, dtype=np.int64), [none]
    for i in range(0, len(possible), PATTERNS_AT_ONCE):
        phrase = possible[i:i + PATTERNS_AT_ONCE]
        low, high = index.search(phrases.patterns(phrase), phrases.lengths[phrase])
        found, nth = ragged(high - low)
        at, phrase = place[index.locate(low[found] + nth)], phrase[found]
        np.add.at(change, at, 1)
        np.add.at(change, at + phrases.lengths[phrase], -1)
        document = np.searchsorted(first, at, side="right") - 1
        pairs.append(np.unique(document * len(phrases.names) + phrases.item[phrase]))
    every = np.unique(np.concatenate(pairs))
    return np.cumsum(change[:-1]) > 0, every // len(phrases.names), every % len(phrases.names)


def _symbols(column: pa.Array, vocabulary: np.ndarray):
    """Benchmark symbol of every word (0: not in the benchmark), word bounds and offsets."""
    data, offsets = binary_column(column)
    symbols, starts, ends, first = [], [], [], [np.zeros(1, dtype=np.int64)]
    total = 0
    for i, j in slices(offsets):
        words = find_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i],
                           ALPHANUMERIC, lower=True)
        at = np.searchsorted(vocabulary, words.hashes)
        at[at == len(vocabulary)] = 0
        known = vocabulary[at] == words.hashes if len(vocabulary) else np.zeros(len(at), bool)
        symbols.append(np.where(known, at + 1, 0).astype(np.int32))
        starts.append(words.start + offsets[i])
        ends.append(words.end + offsets[i])
        first.append(words.first[1:] + total)
        total += len(words.hashes)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
    return (data, offsets, join(symbols, np.int32), join(starts, np.int64), join(ends, np.int64),
            np.concatenate(first))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int,
            limit: int = BLOCK_BYTES) -> Iterator[tuple[Phrases, bool]]:
    """Phrases of one benchmark block after another, and whether it is the last."""
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             F.col(text_col).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // limit) + 1
    for block in range(n):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == block) if n > 1 else items
        rows = part.toArrow().combine_chunks()
        texts = pa.concat_arrays(rows.column("text").chunks or [pa.array([], pa.string())])
        yield phrases_of(rows.column("item").to_pylist(), texts, window), block == n - 1


_MARKS = "n_words long, spans array<array<int>>, items array<string>"


def _add_spans(hit: np.ndarray, first: np.ndarray, spans: list[list[list[int]]]) -> None:
    """Flag the words that earlier benchmark blocks hit."""
    for row, own in enumerate(spans):
        for begin, end in own:
            hit[first[row] + begin:first[row] + end] = True


def _span_column(hit: np.ndarray, first: np.ndarray) -> pa.Array:
    """Runs of hit words of each text, as pairs of first and past-the-last word."""
    text, begin, end = covered_runs(hit, first)
    pairs = list_array(pa.array(np.stack((begin, end), 1).ravel().astype(np.int32)), np.full(len(text), 2))
    return list_array(pairs, np.bincount(text, minlength=len(first) - 1))


def _mark(shared, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add one benchmark block's hits to those that earlier blocks left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            n, earlier = batch.num_rows, batch.to_pydict() if batch.num_columns > 2 else None
            _, _, symbols, _, _, first = _symbols(batch.column(1), known.vocabulary)
            hit, document, item = _search(symbols, first, known)
            items: list[list[str]] = [[] for _ in range(n)]
            for row, i in zip(document, item):
                items[row].append(known.names[i])
            if earlier:
                items = [list(dict.fromkeys(old + new)) for old, new in zip(earlier["items"], items)]
                _add_spans(hit, first, earlier["spans"])
            marks = [pa.array(np.diff(first)), _span_column(hit, first), pa.array(items, pa.list_(pa.string()))]
            names = ["id", *["text"] * (not last), "n_words", "spans", "items"]
            yield pa.RecordBatch.from_arrays(batch.columns[:len(names) - 3] + marks, names)
    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat benchmark phrases.

    Returns one row per document row: the id, ``n_words``, ``spans`` (pairs of
    first and past-the-last word, merged, in order) and ``items`` (ids of the
    items with an occurring phrase).  Words are lower-cased runs of ASCII
    letters, digits and non-ASCII characters; a phrase is ``window``
    consecutive words of an item, or the whole item when it has fewer.  Null
    and empty texts have no words and no spans; an empty benchmark marks
    nothing; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    for phrases, last in _blocks(benchmark, item_col, text_col, window, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        text = "" if last else "text string, "
        rows = rows.mapInArrow(_mark(shared, last), f"id {kind}, {text}{_MARKS}")
    return rows.withColumnRenamed("id", id_col)


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                              text_col: str = "text", item_col: str = "item_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, each occurrence of a benchmark phrase cut out of its text.

    All phrases are searched in the unchanged text and cut out at once.  Keeps
    all columns, rows and texts without an occurrence as they are.
    """
    spark = docs.sparkSession
    names, place = docs.columns, docs.columns.index(text_col)
    spans_col = "spans" + "_" * max(map(len, names))  # longer than any name, so it is free
    marked = StructType([*docs.schema.fields, StructField(spans_col, ArrayType(ArrayType(IntegerType())))])

    def remover(shared, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                column = batch.column(place)
                data, offsets, symbols, start, end, first = _symbols(column, known.vocabulary)
                hit, _, _ = _search(symbols, first, known)
                if batch.num_columns > len(names):
                    _add_spans(hit, first, batch.column(len(names)).to_pylist())
                columns = batch.columns[:len(names)]
                if not last:
                    yield pa.RecordBatch.from_arrays([*columns, _span_column(hit, first)], [*names, spans_col])
                    continue
                text, begin, stop = covered_runs(hit, first)
                if len(text):
                    changed = column.to_pylist()
                    for row in np.unique(text):
                        own = text == row
                        kept, at = [], int(offsets[row])
                        for b, s in zip(begin[own] + first[row], stop[own] + first[row]):
                            kept.append(data[at:start[b]].tobytes())
                            at = int(start[s]) if s < first[row + 1] else int(end[s - 1])
                        kept.append(data[at:offsets[row + 1]].tobytes())
                        changed[row] = b"".join(kept).decode("utf-8", "replace")
                    columns[place] = pa.array(changed, column.type)
                yield pa.RecordBatch.from_arrays(columns, names)
        return run

    schema = docs.schema
    for phrases, last in _blocks(benchmark, item_col, text_col, window, block_bytes):
        docs = docs.mapInArrow(remover(spark.sparkContext.broadcast(phrases), last), schema if last else marked)
    return docs
