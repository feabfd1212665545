"""Train gradient-boosted trees with log loss on several subsets of a dataset at once.

Spark ML makes one pass per tree level for each model, and creates and caches new objects for every
row in every round. Here, each partition bins its rows into arrays once. Each pass aggregates
histograms for all subsets, and splits are chosen from the merged histograms. The algorithm follows
``GBTClassifier``, and the result converts to a standard Spark ML model.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.churn.passes import (
    sum_arrays,
    cache_uncompressed,
    cache_partition_arrays,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DEPTH = 6
STEP_SIZE = 0.3
MIN_GAIN = 1e-12

# Enough bins for a tree to split between any two day counts within a year.
DAY_LEVEL_BINS = 384

# Approximate sample size for finding split points, as in Spark ML. Trees train on all rows.
SPLIT_POINT_ROWS = DAY_LEVEL_BINS**2

# Rounds between updates of the cached margins. Newer trees are reapplied on every pass.
CACHE_INTERVAL = 10

# Bin counts take about 60 kB per partition and subset, regardless of the row count.
PARTITIONS_PER_COUNT_TASK = 64

LABEL_SIGNS = (-1, 1)

# One subset's rows in one partition: bin indices by feature, labels as -1/+1, margins, and row
# counts by label, feature and bin.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Node:
    """A decision tree node. ``sums`` holds the count, sum and sum of squares of its targets."""

    depth: int = 0
    sums: np.ndarray | None = None
    is_open: bool = True
    feature: int = -1
    last_left_bin: int = -1
    threshold: float = 0.0
    gain: float = -1.0
    children: tuple[Node, ...] = ()

    @property
    def prediction(self) -> float:
        return float(self.sums[1] / self.sums[0])

    def nodes(self) -> list[Node]:
        """Return this node and its descendants in preorder."""
        return [self, *chain.from_iterable(child.nodes() for child in self.children)]

    def route(
        self, bins: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[Node, np.ndarray]]:
        """Yield each leaf, left to right, with the indices of the rows that reach it."""
        if not self.children:
            yield self, rows
            return
        left_mask = bins[self.feature].take(rows) <= self.last_left_bin
        for child, mask in zip(self.children, (left_mask, ~left_mask)):
            yield from child.route(bins, rows.compress(mask))


def boost(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    subsets: Sequence[Column],
    seed: int,
    rounds: int,
) -> list[list[Node]]:
    """Train ``rounds`` trees per subset. Each subset filter must match at least one row."""
    if rounds < 1:
        raise ValueError(f"Boosting needs at least one round, not {rounds}")
    width = len(features)
    sizes = tuple(rows.agg(*map(F.count_if, subsets)).first())

    def build_blocks(matrix: np.ndarray) -> list[Block]:
        blocks = []
        for subset_idx, thresholds in enumerate(split_points):
            values = _select_subset(matrix, width, subset_idx).T
            bins = np.array(list(map(np.searchsorted, thresholds, values)), np.uint16)
            signs = 2 * values[width].astype(np.int8) - 1
            blocks.append((bins, signs, np.zeros(len(signs)), _count_bins(bins, signs)))
        return blocks

    previous_rdd = blocks = cache_partition_arrays(rows, [*features, label, *subsets])
    try:
        split_points = _find_all_split_points(previous_rdd, width, sizes, seed)
        blocks = cache_uncompressed(previous_rdd.map(build_blocks))
        ensembles, cached_rounds = (
            _boost_from_bin_counts(blocks, split_points, rounds),
            0,
        )
        for round_idx in range(len(ensembles[0]), rounds):
            if round_idx - cached_rounds >= CACHE_INTERVAL:
                previous_rdd.unpersist()
                latest_trees = [trees[cached_rounds:] for trees in ensembles]
                updated_rdd = blocks.map(
                    partial(_update_margins, latest_trees, cached_rounds)
                )
                previous_rdd, blocks, cached_rounds = (
                    blocks,
                    cache_uncompressed(updated_rdd),
                    round_idx,
                )
            latest_trees = [trees[cached_rounds:] for trees in ensembles]
            current_rdd = blocks.map(
                partial(_update_margins, latest_trees, cached_rounds)
            )
            for trees, tree in zip(
                ensembles,
                _grow_trees(current_rdd, split_points, is_first=not round_idx),
            ):
                trees.append(tree)
        return ensembles
    finally:
        previous_rdd.unpersist()
        blocks.unpersist()


def tree_weight(position: int) -> float:
    """Return 1.0 for the first tree, which fits the labels, and ``STEP_SIZE`` for later trees."""
    return STEP_SIZE if position else 1.0


def variance(sums: np.ndarray) -> np.ndarray:
    count, total, sum_squares = sums
    return (sum_squares - total * total / count) / count


def _select_subset(matrix: np.ndarray, width: int, subset_idx: int) -> np.ndarray:
    return matrix[matrix[:, width + 1 + subset_idx] == 1]


def _find_all_split_points(
    matrix_rdd: RDD, width: int, sizes: Sequence[int], seed: int
) -> list[list[np.ndarray]]:
    """Return candidate split thresholds, indexed by subset and feature."""

    def sample_partition(
        partition_idx: int, matrices: Iterable[np.ndarray]
    ) -> Iterator[tuple]:
        rng = np.random.default_rng([seed % 2**64, partition_idx])
        for matrix in matrices:
            for subset_idx, size in enumerate(sizes):
                subset_rows = _select_subset(matrix, width, subset_idx)
                sample = subset_rows[
                    rng.random(len(subset_rows)) < SPLIT_POINT_ROWS / size
                ]
                yield from (
                    ((subset_idx, feature), sample[:, feature])
                    for feature in range(width)
                )

    samples = matrix_rdd.mapPartitionsWithIndex(sample_partition).groupByKey(
        matrix_rdd.getNumPartitions()
    )
    split_points = samples.mapValues(_find_split_points).collectAsMap()
    return [
        [split_points[i, feature] for feature in range(width)]
        for i in range(len(sizes))
    ]


def _find_split_points(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Return midpoints between distinct values, using equal-frequency binning if too many."""
    values, counts = np.unique(np.concatenate(list(parts)), return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < DAY_LEVEL_BINS:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    target_count = stride = cumulative_counts[-1] / DAY_LEVEL_BINS
    split_indices = []
    for i, (current_count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            split_indices.append(i)
            target_count += stride
    return midpoints[split_indices]


def _count_bins(bins: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Count rows by label, feature and bin."""
    count = partial(np.bincount, minlength=DAY_LEVEL_BINS)
    return np.array(
        [list(map(count, bins[:, signs == sign])) for sign in LABEL_SIGNS], np.uint32
    )


def _boost_from_bin_counts(
    blocks: RDD, split_points: list[list[np.ndarray]], rounds: int
) -> list[list[Node]]:
    """Train each subset's initial trees, stopping when a split separates rows with the same label.

    Until then, rows with the same label share a margin, so a pass needs only bin counts and its
    cost is independent of the row count. If one feature leaks the label, this covers all rounds.
    """
    ensembles = [[] for _ in split_points]
    margins = np.zeros((len(split_points), len(LABEL_SIGNS)))
    total_bins = len(split_points) * len(split_points[0]) * DAY_LEVEL_BINS
    counts_rdd = cache_uncompressed(
        blocks.map(lambda partition: np.array([counts for *_, counts in partition]))
    )
    num_tasks = math.ceil(blocks.getNumPartitions() / PARTITIONS_PER_COUNT_TASK)
    coalesced_rdd = cache_uncompressed(counts_rdd.coalesce(num_tasks))
    try:
        total_counts = sum_arrays(
            counts_rdd.map(lambda counts: counts.astype(float)),
            len(LABEL_SIGNS) * total_bins,
        )
        for round_idx in range(rounds):
            roots = [Node() for _ in split_points]
            build_histogram = partial(
                _histogram_from_bin_counts,
                margins=margins.copy(),
                is_first=not round_idx,
            )
            histograms = sum_arrays(coalesced_rdd.map(build_histogram), 3 * total_bins)
            for root, histogram, thresholds in zip(roots, histograms, split_points):
                _split_node(root, histogram, thresholds)
            predictions = list(map(_label_predictions, roots, total_counts))
            if None in predictions:
                break
            margins += np.array(predictions) * tree_weight(round_idx)
            for trees, root in zip(ensembles, roots):
                trees.append(root)
        return ensembles
    finally:
        coalesced_rdd.unpersist()
        counts_rdd.unpersist()


def _label_predictions(root: Node, tallies: np.ndarray) -> list[float] | None:
    """Return per-label predictions, or ``None`` if a child is open or a label spans both sides."""
    if not root.children:
        return [root.prediction for _ in LABEL_SIGNS]
    child_counts = np.split(tallies[:, root.feature], [root.last_left_bin + 1], axis=1)
    in_left, in_right = (counts.any(axis=1) for counts in child_counts)
    left, right = root.children
    if left.is_open or right.is_open or (in_left & in_right).any():
        return None
    return np.where(in_left, left.prediction, right.prediction).tolist()


def _update_margins(
    latest: list[list[Node]], first: int, blocks: list[Block]
) -> list[Block]:
    """Update each subset's margins with its latest trees, which start at index ``first``."""
    updated_blocks = []
    for trees, (bins, signs, margins, bin_counts) in zip(latest, blocks):
        margins = margins.copy()
        for tree_idx, tree in enumerate(trees, first):
            for leaf, row_indices in tree.route(bins, np.arange(len(signs))):
                margins[row_indices] += leaf.prediction * tree_weight(tree_idx)
        updated_blocks.append((bins, signs, margins, bin_counts))
    return updated_blocks


def _grow_trees(
    blocks: RDD, split_points: list[list[np.ndarray]], is_first: bool
) -> list[Node]:
    """Grow the next tree for every subset, using one pass per tree level."""
    roots = [Node() for _ in split_points]
    while open_nodes := [
        (node, thresholds)
        for root, thresholds in zip(roots, split_points)
        for node in root.nodes()
        if node.is_open
    ]:
        size = 3 * len(open_nodes) * len(split_points[0]) * DAY_LEVEL_BINS
        histograms = sum_arrays(
            blocks.map(partial(_build_histograms, roots, is_first)), size
        )
        for (node, thresholds), histogram in zip(open_nodes, histograms):
            _split_node(node, histogram, thresholds)
    return roots


def _build_histograms(
    roots: list[Node], is_first: bool, blocks: list[Block]
) -> np.ndarray:
    """Compute each open node's target count, sum and sum of squares by feature and bin.

    When rows with the same label share a margin, they also share a target, so the root histogram
    is derived directly from the bin counts.
    """
    histograms = []
    for root, (bins, signs, margins, bin_counts) in zip(roots, blocks):
        if (
            root.is_open
            and (label_margins := _shared_margins(signs, margins)) is not None
        ):
            histograms.append(
                _histogram_from_bin_counts(bin_counts, label_margins, is_first)
            )
            continue
        for leaf, row_indices in root.route(bins, np.arange(len(signs))):
            if not leaf.is_open:
                continue
            targets = _compute_targets(
                signs[row_indices], margins[row_indices], is_first
            )
            weights = (None, targets, targets * targets)
            histogram = np.empty((len(weights), len(bins), DAY_LEVEL_BINS))
            for feature, bin_ids in enumerate(
                bins if leaf is root else bins.take(row_indices, axis=1)
            ):
                bin_ids = bin_ids.astype(np.intp)
                histogram[:, feature] = [
                    np.bincount(bin_ids, w, DAY_LEVEL_BINS) for w in weights
                ]
            histograms.append(histogram)
    return np.array(histograms)


def _histogram_from_bin_counts(
    tallies: np.ndarray, margins: np.ndarray, is_first: bool
) -> np.ndarray:
    """Compute a root histogram from per-label bin counts and margins.

    Both arrays may have a leading subset axis.
    """
    targets = _compute_targets(np.array(LABEL_SIGNS), margins, is_first)[
        ..., None, None
    ]
    return np.stack(
        [(tallies * targets**power).sum(axis=-3) for power in range(3)], axis=-3
    )


def _shared_margins(signs: np.ndarray, margins: np.ndarray) -> np.ndarray | None:
    """Return the margin for each label, or ``None`` if margins vary within a label."""
    margins_by_label = [margins.compress(signs == sign) for sign in LABEL_SIGNS]
    if any((values != values[:1]).any() for values in margins_by_label):
        return None
    return np.array([values[0] if len(values) else 0.0 for values in margins_by_label])


def _compute_targets(
    signs: np.ndarray, margins: np.ndarray, is_first: bool
) -> np.ndarray:
    """Return the labels for the first tree and the negative log loss gradient for later trees."""
    labels = signs.astype(float)
    return labels if is_first else 4 * labels / (1 + np.exp(2 * labels * margins))


def _split_node(
    node: Node, histogram: np.ndarray, thresholds: list[np.ndarray]
) -> None:
    """Close a node and apply the best split if its variance reduction is at least ``MIN_GAIN``."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    if node.sums is None:
        node.sums = left[:, 0, -1].copy()
    node.is_open = False
    with np.errstate(divide="ignore", invalid="ignore"):
        left_impurity, right_impurity = (
            sums[0] / node.sums[0] * variance(sums) for sums in (left, right)
        )
        gains = np.where(
            left[0] * right[0] > 0,
            variance(node.sums) - left_impurity - right_impurity,
            -np.inf,
        )
    feature, split_bin = divmod(int(gains.argmax()), DAY_LEVEL_BINS)
    if gains[feature, split_bin] < MIN_GAIN:
        return
    node.feature, node.last_left_bin = feature, split_bin
    node.threshold, node.gain = float(thresholds[feature][split_bin]), float(
        gains[feature, split_bin]
    )
    # Gain cannot exceed the variance, so a child with variance below MIN_GAIN needs no extra pass.
    depth = node.depth + 1
    node.children = tuple(
        Node(
            depth, sums.copy(), is_open=depth < MAX_DEPTH and variance(sums) >= MIN_GAIN
        )
        for sums in (left[:, feature, split_bin], right[:, feature, split_bin])
    )
