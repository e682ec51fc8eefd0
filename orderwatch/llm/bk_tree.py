"""BK-trees over 64-bit fingerprints, many trees at once.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, what
lies within a radius of a query is only below edges whose distance differs from the query's own
distance to the node by at most that radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from orderwatch.llm.cells import spread

_EDGES = 65
_FRONTIER = 1 << 20


class Forest:
    """One tree for each group of fingerprints; ``group`` must be sorted."""

    def __init__(self, group: np.ndarray, prints: np.ndarray) -> None:
        self.prints = prints
        roots = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        self.size = np.diff(np.append(roots, len(group)))
        self.root = np.repeat(roots, self.size)
        node, moving, edges, below = self.root.copy(), np.arange(len(prints)), [], []
        moving = moving[moving != self.root]
        while len(moving):
            edge = node[moving] * _EDGES + self._distance(moving, node[moving])
            found, first, place = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(found)
            below.append(moving[first])
            node[moving] = moving[first][place]
            stay = np.ones(len(moving), bool)
            stay[first] = False
            moving = moving[stay]
        edge = np.concatenate([np.zeros(0, np.int64), *edges])
        order = np.argsort(edge)
        self.edge, self.below = edge[order], np.concatenate([np.zeros(0, np.int64), *below])[order]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in one group with at most ``radius`` differing bits, a batch at a time."""
        queries = np.flatnonzero(np.repeat(self.size, self.size) > 1)
        reach = np.cumsum(np.repeat(self.size, self.size)[queries])
        at = 0
        while at < len(queries):
            to = max(at + 1, int(np.searchsorted(reach, (reach[at - 1] if at else 0) + _FRONTIER, "right")))
            query = queries[at:to]
            node, at = self.root[query], to
            while len(query):
                distance = self._distance(query, node)
                hit = (distance <= radius) & (query > node)
                yield query[hit], node[hit]
                low = np.searchsorted(self.edge, node * _EDGES + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.edge, node * _EDGES + np.minimum(distance + radius, _EDGES - 1), "right")
                which, child = spread(low, high)
                query, node = query[which], self.below[child]
