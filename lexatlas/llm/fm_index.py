"""Compressed full-text index over integer symbols (FM-index).

The Burrows-Wheeler transform is kept in a wavelet matrix: one packed bit
vector per bit of the alphabet, with a running count every 64 bits.  Backward
search narrows an interval of the suffix order by one symbol per step, here
for many patterns at once; occurrences are located through sampled suffix
positions.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """Packed bits with constant-time rank."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        words.view(np.uint8)[:len(packed)] = packed
        self.words = words
        counts = np.bitwise_count(words).astype(np.int64)
        self.before = np.concatenate(([0], np.cumsum(counts)[:-1]))
        self.ones = int(counts.sum())

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Ones before position i."""
        at = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at] + np.bitwise_count(self.words[at] & below)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletMatrix:
    """Symbols below 2**levels, with rank of any symbol and access."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels, self.size = levels, len(symbols)
        self.bits, self.zeros = [], []
        for level in range(levels - 1, -1, -1):
            bit = (symbols >> level) & 1 == 1
            self.bits.append(_Bits(bit))
            self.zeros.append(len(bit) - self.bits[-1].ones)
            symbols = np.concatenate((symbols[~bit], symbols[bit]))

    def rank(self, symbol: np.ndarray, low: np.ndarray,
             high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol occurs before low and before high."""
        base = np.zeros_like(low)
        for k, (bits, zeros) in enumerate(zip(self.bits, self.zeros)):
            one = (symbol >> (self.levels - 1 - k)) & 1 == 1
            rb, rl, rh = bits.rank(base), bits.rank(low), bits.rank(high)
            base = np.where(one, zeros + rb, base - rb)
            low = np.where(one, zeros + rl, low - rl)
            high = np.where(one, zeros + rh, high - rh)
        return low - base, high - base

    def step(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at i and how often it occurs before i."""
        symbol, base = np.zeros_like(i), np.zeros_like(i)
        for bits, zeros in zip(self.bits, self.zeros):
            one = bits.get(i)
            ri, rb = bits.rank(i), bits.rank(base)
            i = np.where(one, zeros + ri, i - ri)
            base = np.where(one, zeros + rb, base - rb)
            symbol = symbol * 2 + one
        return symbol, i - base


def suffix_order(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions in the order of their suffixes, by prefix doubling.

    With ``depth`` the order need only hold for the first ``depth`` symbols.
    The end of the text sorts before every symbol.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) if n else symbols
    known = 1
    order = np.argsort(rank, kind="stable")
    while n and known < (depth or n):
        key = rank * (n + 1)
        key[:n - known] += rank[known:] + 1
        order = np.argsort(key, kind="stable")
        key = key[order]
        ranks = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = ranks
        known *= 2
        if ranks[-1] == n - 1:
            break
    return order


class FMIndex:
    """Index of a text of symbols 1..top; ``sample`` spaces the kept positions.

    ``depth`` bounds the pattern length and makes building cheaper; such an
    index finds intervals, whose rows ``order`` lists, and keeps no samples.
    """

    def __init__(self, text: np.ndarray, top: int, sample: int = 16, depth: int | None = None):
        text = np.append(text.astype(np.int64), 0)
        order = suffix_order(text, depth)
        last = text[order - 1]
        self.size = len(text)
        self.wavelet = WaveletMatrix(last, max(1, int(top).bit_length()))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=top + 1))))
        self.order = order if depth else None
        if not depth:
            kept = order % sample == 0
            self.sampled, self.positions = _Bits(kept), order[kept]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval of suffixes starting with each pattern.

        ``patterns`` is a matrix whose rows are right-aligned; symbol 0 matches
        nothing.  Backward search starts at the last column.
        """
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), self.size, dtype=np.int64)
        width = patterns.shape[1] if len(patterns) else 0
        live = np.flatnonzero(lengths > 0)
        for step in range(width):
            live = live[(lengths[live] > step) & (high[live] > low[live])]
            if not len(live):
                break
            symbol = patterns[live, width - 1 - step]
            below, upto = self.wavelet.rank(symbol, low[live], high[live])
            known = symbol > 0
            low[live] = np.where(known, self.first[symbol] + below, 0)
            high[live] = np.where(known, self.first[symbol] + upto, 0)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row of the suffix order."""
        rows, out = rows.astype(np.int64), np.empty(len(rows), dtype=np.int64)
        open_, walked = np.arange(len(rows)), 0
        while len(open_):
            found = self.sampled.get(rows)
            out[open_[found]] = self.positions[self.sampled.rank(rows[found])] + walked
            open_, rows = open_[~found], rows[~found]
            symbol, before = self.wavelet.step(rows)
            rows = self.first[symbol] + before
            walked += 1
        return out
