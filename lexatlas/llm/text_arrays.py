"""Words of many texts as flat arrays, straight from Arrow's buffers.

A word is a run of bytes that a 256-entry table marks as word bytes, so the
character classes used here (ASCII separators, everything else a word) hold on
UTF-8 without decoding.  Words are named by a 64-bit hash of their bytes;
n-grams by a hash over the hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
HASH_BYTES = 1 << 20

_SEED = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_MASK = (1 << 64) - 1


def _word_table(separators: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in separators:
        table[first:last + 1] = False
    return table


#: Words split at ASCII white space: space and bytes 9 to 13.
SPACED = _word_table([(0x20, 0x20), (0x09, 0x0D)])
#: Words of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = _word_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of an odd base and of its inverse, grown when needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = powers(self.base, n), powers(self.inverse, n)
        return self.up, self.down


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_SEED))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


@dataclass
class Words:
    """Words of consecutive texts: byte bounds, hashes, and each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each value (nulls are empty)."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows with at most ``limit`` bytes, or a single longer row."""
    row, n = 0, len(offsets) - 1
    while row < n:
        last = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        last = min(n, max(row + 1, last))
        yield row, last
        row = last


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED,
               lower: bool = False) -> Words:
    """The words of each text; texts border each other without a separator."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts_text = offsets[:-1]
    begins[starts_text] = inside[starts_text]
    start = np.flatnonzero(begins)
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    end = np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, _hash_words(data, start, end, lower), first)


_POWERS = _Powers(_BASE)


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    out = np.empty(len(start), dtype=np.uint64)
    codes, i = _byte_codes(lower), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + HASH_BYTES, side="right")))
        at, length = int(start[i]), int(end[j - 1] - start[i])
        up, down = _POWERS.upto(max(length, HASH_BYTES))
        total = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(codes[data[at:at + length]] * up[:length], out=total[1:])
        s, e = start[i:j] - at, end[i:j] - at
        out[i:j] = mix((total[e] - total[s]) * down[s])
        i = j
    return out


_GRAM_POWERS = _Powers(0xDA942042E4DD58B5)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive words, across text borders too."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    up, down = _GRAM_POWERS.upto(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[n:] - total[:-n]) * down[:len(hashes) - n + 1])


def ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of the given lengths: each element's row and its place in the row."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column whose rows take the given numbers of values in turn."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def covered_runs(hit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of hit words inside each text: text number, first and past-the-last word.

    ``hit`` has one flag per word of all texts, ``first`` each text's first word.
    """
    if not hit.any():
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    border = np.zeros(len(hit) + 1, dtype=bool)
    border[first] = True
    padded = np.concatenate(([False], hit, [False]))
    begins = np.flatnonzero(padded[1:-1] & (~padded[:-2] | border[:-1]))
    ends = np.flatnonzero(padded[1:-1] & (~padded[2:] | border[1:])) + 1
    text = np.searchsorted(first, begins, side="right") - 1
    return text, begins - first[text], ends - first[text]
