"""A compressed full-text index over sequences of symbols, searched backwards.

The Burrows-Wheeler transform of the symbols is kept as a wavelet tree: one packed bit
vector for each bit of a symbol, with a running count for each 64 bits. Suffixes are sorted
by their first ``depth`` symbols, which orders them well enough for patterns up to that length.
"""

from __future__ import annotations

import numpy as np

_BATCH = 1 << 14


class BitVector:
    """Counts ones before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    def rank(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class WaveletTree:
    """Counts a symbol before a position, one bit of the symbol at each level."""

    def __init__(self, symbols: np.ndarray, size: int) -> None:
        self.levels = []
        for shift in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> shift) & 1 == 1
            self.levels.append((shift, BitVector(ones), int(len(symbols) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.origin = self._follow(np.arange(size), np.zeros(size, dtype=np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = np.where((symbol >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(symbol, at) - self.origin[symbol]


class FMIndex:
    """Finds where a pattern of up to ``depth`` symbols occurs; symbols are 0 to ``size`` - 1."""

    def __init__(self, symbols: np.ndarray, size: int, depth: int) -> None:
        rank, reach = symbols.astype(np.int64), 1
        while reach < depth:
            after = np.zeros_like(rank)
            after[:-reach] = rank[reach:] + 1
            rank = np.unique(rank * (len(rank) + size + 2) + after, return_inverse=True)[1]
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.tree = WaveletTree(symbols[self.suffixes - 1], size)
        self.begins = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])

    def search(self, symbols: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes low:high that begin with the ``length`` symbols up to each position of ``last``.

        A search ends early, with a range of one or none, once a single suffix is left.
        """
        low, high = np.zeros(len(last), np.int64), np.zeros(len(last), np.int64)
        for at in range(0, len(last), _BATCH):
            end = last[at:at + _BATCH]
            live, lo, hi = np.arange(len(end)), self.begins[symbols[end]], self.begins[symbols[end] + 1]
            for step in range(1, length + 1):
                many = hi - lo > 1
                if not many.all() or step == length:
                    low[at + live], high[at + live] = lo, hi
                    live, lo, hi = live[many], lo[many], hi[many]
                if step == length or not len(live):
                    break
                symbol = symbols[end[live] - step]
                begin = self.begins[symbol]
                lo, hi = begin + self.tree.rank(symbol, lo), begin + self.tree.rank(symbol, hi)
        return low, high
