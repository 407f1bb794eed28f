"""Array-based regression trees, grown from histograms of residuals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A regression tree stored as parallel arrays with one entry per node, root first.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold``, and to ``left + 1`` otherwise.
    A leaf points to itself. ``value`` is what the tree would predict if that node were a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def descend(
        self, matrix: np.ndarray, start: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield each row's current node, level by level, from ``start`` (the root by default) down to its leaf."""
        flat = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        nodes = np.zeros(len(matrix), np.int64) if start is None else start
        while True:
            yield nodes
            next_nodes = self.left[nodes] + (
                flat[row_offsets + self.feature[nodes]] > self.threshold[nodes]
            )
            if np.array_equal(next_nodes, nodes):
                return
            nodes = next_nodes

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        *_, leaves = self.descend(matrix)
        return self.value[leaves]

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.left == np.arange(len(self.left)))


class GrowingTree(NamedTuple):
    """A partially grown tree. ``buds`` holds the leaves that can still be split; the tree is complete when it is empty.

    Its thresholds are global bin indices, numbered consecutively across all features. Its values are provisional.
    """

    tree: Tree
    buds: np.ndarray
    level: int

    @classmethod
    def seed(cls) -> GrowingTree:
        root = np.zeros(1, np.int64)
        return cls(Tree(root, np.full(1, np.inf), root, np.zeros(1)), root, 0)

    def grown(
        self,
        histogram: np.ndarray,
        constraints: SplitConstraints,
        weight: float,
        feature_rank: int = 0,
    ) -> GrowingTree:
        """Return the tree grown by one level, splitting each candidate leaf where squared error is reduced most.

        Args:
            histogram: Row counts and residual sums, each indexed by candidate leaf and bin.
            feature_rank: The root is split on the feature with this gain rank, so that trees started together differ.
        """
        if not len(self.buds):
            return self
        cumulative = histogram.cumsum(axis=2)
        totals = cumulative[:, :, constraints.n_bins[0] - 1, None].copy()
        cumulative -= totals * constraints.feature_of_cell
        gains = _compute_split_gains(*cumulative, *totals, constraints.min_leaf_rows)
        if not self.level:
            gains *= constraints.feature_of_cell == constraints.ranked_feature(
                gains[0], feature_rank
            )
        (split_indices,) = np.nonzero(gains.max(axis=1) > 0)
        best_bins = gains.argmax(axis=1)[split_indices]
        left_stats = cumulative[:, split_indices, best_bins]
        n_rows, sums = np.stack(
            [left_stats, totals[:, split_indices, 0] - left_stats], axis=2
        ).reshape(2, -1)

        children = len(self.tree.left) + np.arange(len(n_rows))
        new_nodes = (
            np.zeros_like(children),
            np.full(len(children), np.inf),
            children,
            np.rint(weight * (sums / n_rows)),
        )
        tree = Tree(*map(np.concatenate, zip(self.tree, new_nodes)))
        parents = self.buds[split_indices]
        tree.feature[parents], tree.threshold[parents] = (
            constraints.feature_of_cell[best_bins],
            best_bins,
        )
        tree.left[parents] = children[::2]
        can_split = (n_rows >= 2 * constraints.min_leaf_rows) & (
            self.level + 1 < constraints.depth
        )
        return GrowingTree(tree, children[can_split], self.level + 1)


class SplitConstraints:
    """Constraints on tree splits: the number of bins per feature, the maximum depth and the minimum leaf size."""

    def __init__(self, n_bins: Sequence[int], depth: int, min_leaf_rows: int) -> None:
        self.n_bins = n_bins
        self.depth = depth
        self.min_leaf_rows = min_leaf_rows
        self.feature_of_cell = np.repeat(np.arange(len(n_bins)), n_bins)
        self.first_cells = np.cumsum(n_bins) - n_bins

    def ranked_feature(self, gains: np.ndarray, rank: int) -> int:
        """Return the feature whose best gain has this rank, modulo the number of features with a positive gain."""
        best_gains = np.maximum.reduceat(gains, self.first_cells)
        return np.argsort(-best_gains, kind="stable")[
            rank % max(1, np.count_nonzero(best_gains))
        ]


def apply_leaf_values(
    trees: Sequence[Tree], values: Sequence[np.ndarray]
) -> list[Tree]:
    """Return the trees with their provisional values replaced by those from :func:`compute_node_values`."""
    return [
        tree._replace(value=node_values)
        for tree, node_values in zip(trees, values, strict=True)
    ]


def compute_node_values(
    trees: Sequence[Tree], leaf_stats: Sequence[np.ndarray], weight: float
) -> list[np.ndarray]:
    """For each tree in order, compute each node's mean residual after all earlier trees, scaled by ``weight``.

    Args:
        leaf_stats: For each tree, row counts and residual sums by leaf: first for the whole leaf, then for the rows
            it shares with each leaf of each earlier tree. The residuals are net of those trees' provisional values.
    """
    node_values, corrections = [], np.zeros(1)
    for tree, (n_shared, sums) in zip(trees, leaf_stats):
        totals = np.zeros((len(tree.left), 2))
        leaves = tree.leaves()
        totals[leaves] = np.column_stack(
            [n_shared[:, 0], sums[:, 0] - (n_shared * corrections).sum(axis=1)]
        )
        (parents,) = np.nonzero(np.isfinite(tree.threshold))
        while totals[0, 0] < n_shared[:, 0].sum():
            totals[parents] = (
                totals[tree.left[parents]] + totals[tree.left[parents] + 1]
            )
        node_values.append(np.rint(weight * (totals[:, 1] / totals[:, 0])))
        corrections = np.r_[corrections, (node_values[-1] - tree.value)[leaves]]
    return node_values


def _compute_split_gains(
    n_left: np.ndarray,
    sum_left: np.ndarray,
    n_total: np.ndarray,
    sum_total: np.ndarray,
    min_leaf_rows: int,
) -> np.ndarray:
    """Return the squared error reduction of a split after each bin, up to a per-node factor; 0 if a child is too small."""
    size_product = n_left * (n_total - n_left)
    is_valid = (
        size_product >= np.maximum(min_leaf_rows * (n_total - min_leaf_rows), 1)
    ) & (n_total >= 2 * min_leaf_rows)
    return (
        np.square(sum_left - n_left * (sum_total / n_total))
        * is_valid
        / np.maximum(size_product, 1)
    )
