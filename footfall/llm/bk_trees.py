"""BK-trees over 64-bit fingerprints, stored as flat arrays so that they can be serialized in a single row."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Exceeds the maximum distance plus the maximum radius, so a range lookup never matches another parent's edges.
_EDGE_STRIDE = 256
_VISIT_BATCH_SIZE = 2**16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The number of differing bits between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """One BK-tree per bucket.

    ``roots`` holds the bucket IDs. ``nodes`` holds the root fingerprints in the same order, then one child
    per entry in ``edges``. An edge encodes the parent's index and the child's distance to it. Edges are
    sorted, so the children within a distance range are contiguous.
    """

    roots: np.ndarray
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build the trees level by level. The first fingerprint mapped to an edge becomes its child node."""
        roots, inserted_idx, parent_idx = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        nodes = fingerprints[inserted_idx]
        edges = np.empty(0, np.int64)
        while len(inserted_idx) < len(fingerprints):
            fingerprints = np.delete(fingerprints, inserted_idx)
            parent_idx = np.delete(parent_idx, inserted_idx)
            edge_keys = parent_idx * _EDGE_STRIDE + hamming_distance(
                fingerprints, nodes[parent_idx]
            )
            level_edges, inserted_idx, child_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parent_idx = len(nodes) + child_idx
            nodes = np.concatenate([nodes, fingerprints[inserted_idx]])
            edges = np.concatenate([edges, level_edges])
        return cls(roots, nodes, edges)

    def search(
        self, buckets: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of same-bucket (query, fingerprint) pairs within ``radius``, excluding exact matches.

        At a node ``d`` bits from the query, the triangle inequality limits the search to edges from
        ``d - radius`` to ``d + radius``.
        """
        root_idx = np.minimum(np.searchsorted(self.roots, buckets), len(self.roots) - 1)
        has_tree = self.roots[root_idx] == buckets
        stack = [(queries[has_tree], root_idx[has_tree])]
        while stack:
            query_batch, node_idx = stack.pop()
            distance = hamming_distance(query_batch, self.nodes[node_idx])
            is_match = (distance > 0) & (distance <= radius)
            yield query_batch[is_match], self.nodes[node_idx[is_match]]

            edge_keys = node_idx * _EDGE_STRIDE + distance
            first_edge = np.searchsorted(self.edges, edge_keys - radius)
            fanout = (
                np.searchsorted(self.edges, edge_keys + radius, side="right")
                - first_edge
            )
            query_batch = np.repeat(query_batch, fanout)
            node_idx = (
                len(self.roots)
                + np.repeat(first_edge - (np.cumsum(fanout) - fanout), fanout)
                + np.arange(len(query_batch))
            )
            for start in range(0, len(query_batch), _VISIT_BATCH_SIZE):
                stack.append(
                    (
                        query_batch[start : start + _VISIT_BATCH_SIZE],
                        node_idx[start : start + _VISIT_BATCH_SIZE],
                    )
                )
