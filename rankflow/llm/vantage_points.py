"""Vantage-point trees over 64-bit fingerprints under Hamming distance; see Yianilos (1993)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NUM_VANTAGE_CANDIDATES = 3
_QUERY_BATCH_SIZE = 4096


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between signed 64-bit fingerprints, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64))


class _TreeNode(NamedTuple):
    """An internal node. Points within ``radius`` of ``vantage`` go inside; leaves are plain IDs."""

    vantage: int
    radius: int
    inside: _TreeNode | int
    outside: _TreeNode | int


class VantagePointTree:
    """Partitions distinct fingerprints into leaves of at most ``leaf_size`` points."""

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        self.leaves = 0
        self.root = self._grow(points, leaf_size, np.random.default_rng(0))

    def route(
        self, queries: np.ndarray, max_distance: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf ID, query indices) for leaves that may hold a point within ``max_distance``.

        By the triangle inequality, such a point's distance from a vantage point differs from the
        query's by at most ``max_distance``. If that is 0, a query is routed only to its own leaf.
        """
        stack = [(self.root, np.arange(len(queries)))]
        while stack:
            node, query_idx = stack.pop()
            if not len(query_idx):
                continue
            if isinstance(node, int):
                yield node, query_idx
                continue
            distances = hamming_distances(queries[query_idx], node.vantage)
            stack.append(
                (node.outside, query_idx[distances > node.radius - max_distance])
            )
            stack.append(
                (node.inside, query_idx[distances <= node.radius + max_distance])
            )

    def _grow(
        self, points: np.ndarray, leaf_size: int, rng: np.random.Generator
    ) -> _TreeNode | int:
        if len(points) <= leaf_size:
            self.leaves += 1
            return self.leaves - 1
        candidates = rng.choice(points, _NUM_VANTAGE_CANDIDATES).tolist()
        vantage = max(
            candidates, key=lambda candidate: hamming_distances(points, candidate).var()
        )
        distances = hamming_distances(points, vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
        subsets = points[distances <= radius], points[distances > radius]
        return _TreeNode(
            vantage, radius, *(self._grow(subset, leaf_size, rng) for subset in subsets)
        )


class NeighbourIndex:
    """A vantage-point tree together with its points, for exact range queries."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128) -> None:
        self.tree = VantagePointTree(points, leaf_size)
        self.points = {leaf: points[idx] for leaf, idx in self.tree.route(points)}

    def pairs(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of all (query, point) pairs differing in at most ``max_distance`` bits."""
        for leaf, query_idx in self.tree.route(queries, max_distance):
            points = self.points.get(leaf, queries[:0])
            for batch_start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
                batch = queries[
                    query_idx[batch_start : batch_start + _QUERY_BATCH_SIZE]
                ]
                matches = np.flatnonzero(
                    hamming_distances(batch[:, None], points) <= max_distance
                )
                if len(matches):
                    yield batch[matches // len(points)], points[matches % len(points)]
