"""Splitting columns of text into words with NumPy, a slice of bytes at a time.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Words are told apart by 64-bit hashes, so no dictionary is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C55


@dataclass
class Words:
    """The words of some texts: byte positions in ``data``; text i has words first[i]:first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(column: pa.ChunkedArray | pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive texts of about ``most`` bytes; a longer text is a slice of its own."""
    for texts in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + most, "right")))
            yield texts.slice(at, to - at)
            at = to


def split(texts: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """The words of each text; null has none. ``lower`` turns A-Z into a-z; ``gaps`` tells which bytes part words."""
    data, at = _bytes_of(texts)
    if lower:
        data = _LOWER[data]
    inside = ~gaps[data]
    n = len(data)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < n)]
    opens[edge] = inside[edge]
    closes[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, at))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _table(n: int, base: int) -> np.ndarray:
    return _powers(max(SLICE_BYTES + 1, 1 << int(n).bit_length()), base)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that gives a 64-bit hash of each data[start:end]; equal spans have equal hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _table(len(data), _BASE)[:len(data)], out=sums[1:])
    back = _table(len(data) + 1, pow(_BASE, -1, 1 << 64))
    return lambda start, end: mix((sums[end] - sums[start]) * back[start])


def word_hashes(column: pa.ChunkedArray | pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and where each text's words begin (one more entry at the end)."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for texts in slices(column):
        w = split(texts, lower)
        hashes.append(hasher(w.data)(w.start, w.end))
        counts.append(np.diff(w.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))
