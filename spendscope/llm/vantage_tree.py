"""A vantage-point tree (Yianilos, 1993) for batched cosine similarity search.

The metric is the chord distance between unit vectors, ``sqrt(2 - 2 cos)``. It satisfies the
triangle inequality and ranks neighbours in the same order as cosine similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64
# These exceed the rounding error of cosines and derived chord distances, so ties are never pruned.
COSINE_TOLERANCE = 1e-12
CHORD_TOLERANCE = 1e-5


class TopKNeighbors:
    """The running top ``k`` candidates per query, by descending cosine and then ascending ID."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.ids = np.zeros((num_queries, k), np.int64)
        self.scores = np.full((num_queries, k), -np.inf)
        self.comparisons = 0

    def radius(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the distance to its current k-th nearest neighbour."""
        return _chord_distance(self.scores[query_indices, -1])

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.ids.shape[1]
        affected_queries = np.unique(query_indices)
        query_indices = np.concatenate([affected_queries.repeat(k), query_indices])
        ids = np.concatenate([self.ids[affected_queries].ravel(), ids])
        scores = np.concatenate([self.scores[affected_queries].ravel(), scores])
        order = np.lexsort([ids, -scores, query_indices])
        top_k = order[
            query_indices[order].searchsorted(affected_queries)[:, None] + np.arange(k)
        ]
        self.ids[affected_queries], self.scores[affected_queries] = (
            ids[top_k],
            scores[top_k],
        )


class VantageTree(NamedTuple):
    """A complete binary tree in heap order, with each leaf's vectors stored contiguously.

    Node ``n`` partitions its vectors at distance ``radii[n]`` from vector ``vantages[n]``. The
    nearer half belongs to node ``2n + 1`` and the farther half to node ``2n + 2``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> VantageTree:
        vectors = _rescale_vectors(vectors)
        unit_vectors = vectors / _norms(vectors)[:, None]
        num_splits = 2 ** ((len(ids) - 1) // max(leaf_size, 2)).bit_length() - 1
        order = np.arange(len(ids))
        spans = _node_slices(len(ids), num_splits)
        vantages = np.zeros(num_splits, np.int64)
        radii = np.zeros(num_splits)
        for node, span in enumerate(spans[:num_splits]):
            members = order[span]
            # Use the vector farthest from the parent's vantage point: boundary points split well.
            vantages[node] = members[-1]
            distances = _chord_distance(
                unit_vectors[members] @ unit_vectors[members[-1]]
            )
            by_distance = distances.argsort(kind="stable")
            order[span] = members[by_distance]
            radii[node] = distances[by_distance[len(members) // 2]]
        return cls(ids[order], vectors[order], order.argsort()[vantages], radii)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, pruning_factor: float
    ) -> TopKNeighbors:
        """Find the ``k`` nearest neighbours of each query, excluding the query's own ID.

        A subtree is pruned if ``pruning_factor`` times its triangle-inequality lower bound exceeds
        the distance to the query's current k-th neighbour. Each query scans its own leaf first to
        get an initial search radius for pruning.
        """
        queries = _rescale_vectors(queries)
        query_norms = _norms(queries)
        norms = _norms(self.vectors)
        unit_queries = queries / query_norms[:, None]
        unit_vectors = self.vectors / norms[:, None]
        num_splits = len(self.radii)
        spans = _node_slices(len(self.ids), len(self.radii))
        nearest = TopKNeighbors(len(queries), k)

        def scan_leaf(leaf: int, active: np.ndarray) -> None:
            span = spans[leaf]
            approx_scores = unit_queries[active] @ unit_vectors[span].T
            nearest.comparisons += approx_scores.size
            is_candidate = (
                approx_scores >= nearest.scores[active, -1:] - COSINE_TOLERANCE
            )
            rows, columns = (
                is_candidate & (query_ids[active, None] != self.ids[span])
            ).nonzero()
            query_idx = active[rows]
            vector_idx = columns + span.start
            dots = _rowwise_dot_products(queries, query_idx, self.vectors, vector_idx)
            nearest.offer(
                query_idx,
                self.ids[vector_idx],
                dots / (query_norms[query_idx] * norms[vector_idx]),
            )

        query_nodes = np.zeros(len(queries), np.int64)
        for _ in range(num_splits.bit_length()):
            distances = _chord_distance(
                (unit_queries * unit_vectors[self.vantages[query_nodes]]).sum(axis=1)
            )
            query_nodes = 2 * query_nodes + 1 + (distances >= self.radii[query_nodes])
        for leaf in np.unique(query_nodes):
            scan_leaf(leaf, np.flatnonzero(query_nodes == leaf))

        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, active, lower_bounds = stack.pop()
            should_visit = pruning_factor * (
                lower_bounds - CHORD_TOLERANCE
            ) <= nearest.radius(active)
            should_visit &= query_nodes[active] != node
            active, lower_bounds = active[should_visit], lower_bounds[should_visit]
            if len(active) and node >= num_splits:
                scan_leaf(node, active)
            elif len(active):
                margins = (
                    _chord_distance(
                        unit_queries[active] @ unit_vectors[self.vantages[node]]
                    )
                    - self.radii[node]
                )
                stack.append((2 * node + 2, active, np.maximum(lower_bounds, -margins)))
                stack.append((2 * node + 1, active, np.maximum(lower_bounds, margins)))
        return nearest


def _node_slices(size: int, num_splits: int) -> list[slice]:
    """Return the slice of vectors covered by each node, in heap order."""
    spans = [slice(0, size)]
    for node in range(num_splits):
        start, stop = spans[node].start, spans[node].stop
        spans += [slice(start, (start + stop) // 2), slice((start + stop) // 2, stop)]
    return spans


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, preserving cosines while avoiding overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rowwise_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute dot products of row pairs. Unlike with matmul, identical pairs round identically."""
    chunk_size = max(1, 2**18 // left.shape[1])
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, len(left_idx) + 1, chunk_size)
    )
    return np.concatenate(
        [
            (left[left_idx[chunk]] * right[right_idx[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
