"""A BK-tree over 64-bit fingerprints, with vectorized level-by-level construction and search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BITS = 64


class BKTree(NamedTuple):
    """A BK-tree rooted at node 0. Children are keyed by Hamming distance to their parent."""

    fingerprints: np.ndarray
    parents: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from distinct fingerprints, equivalent to inserting them in order."""
        parents = np.zeros(len(fingerprints), np.int32)
        pending = np.arange(1, len(fingerprints))
        while len(pending):
            parent_idx = parents[pending].astype(np.int64)
            edge_keys = parent_idx * (BITS + 1) + hamming_distance(
                fingerprints[pending], fingerprints[parent_idx]
            )
            _, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            child_idx = pending[first_idx][edge_idx]
            pending, child_idx = (
                pending[child_idx != pending],
                child_idx[child_idx != pending],
            )
            parents[pending] = child_idx
        return cls(fingerprints, parents)

    def children(self) -> np.ndarray:
        """Return a child lookup table indexed by node and distance, where 0 means no child."""
        table = np.zeros((len(self.fingerprints), BITS + 1), np.int32)
        distances = hamming_distance(self.fingerprints, self.fingerprints[self.parents])
        table[self.parents, distances] = np.arange(len(self.fingerprints))
        return table

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs within Hamming distance ``radius``.

        By the triangle inequality, a query at distance ``d`` from a node can only have matches
        in the subtrees with edge distances from ``d - radius`` to ``d + radius``.
        """
        children = np.pad(self.children(), [(0, 0), (radius, radius)])
        child_windows = np.lib.stride_tricks.sliding_window_view(
            children, 2 * radius + 1, axis=1
        )
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int32)
        matched_queries = [query_idx[:0]]
        matched_nodes = [node_idx[:0]]
        while len(query_idx):
            distances = hamming_distance(
                queries[query_idx], self.fingerprints[node_idx]
            )
            is_match = distances <= radius
            matched_queries.append(query_idx[is_match])
            matched_nodes.append(node_idx[is_match])
            candidates = child_windows[node_idx, distances]
            row_idx, edge_idx = candidates.nonzero()
            query_idx = query_idx[row_idx]
            node_idx = candidates[row_idx, edge_idx]
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
