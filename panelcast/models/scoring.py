"""Vectorized scoring of a batch of rows with a tree ensemble.

Traversing each tree row by row costs several lookups per level, so rows are packed into bitmasks of 64-bit words.
A model has only a few hundred distinct *split conditions* (``feature > threshold``) per feature. Each is evaluated
once for all rows, and a node then routes 64 rows to its children in two bitwise operations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from panelcast.models.trees import Tree

# A path through this many levels fits in one byte. Deeper levels fall back to ordinary traversal.
PATH_LEVELS = 8
# Approximate number of bitmask words per batch of trees, small enough to fit in the CPU cache.
WORDS_PER_STEP = 1 << 17
# With at least this many trees, it is worth deduplicating rows with identical split outcomes before scoring.
MIN_TREES_TO_MERGE = 400


class TreeScorer(NamedTuple):
    """One or more trees, padded to complete binary trees. A node's *path* has one bit per level, set for a right branch.

    Attributes:
        thresholds: The distinct split thresholds of each feature. Split IDs are consecutive across all features.
        questions: For each level and path, the ID of the split that each tree evaluates there.
        ends: The node at the end of each path, per tree.
        goes_deeper: Whether any of those end nodes is an internal node.
    """

    trees: Sequence[Tree]
    thresholds: list[np.ndarray]
    questions: list[np.ndarray]
    ends: np.ndarray
    goes_deeper: bool

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> TreeScorer:
        all_nodes = Tree(*map(np.concatenate, zip(*trees)))
        sizes = [len(tree.left) for tree in trees]
        thresholds = []
        split_ids = np.empty(sum(sizes), np.int32)
        for feature in range(all_nodes.feature.max() + 1):
            unique_thresholds, inverse = np.unique(
                all_nodes.threshold[all_nodes.feature == feature], return_inverse=True
            )
            split_ids[all_nodes.feature == feature] = inverse + sum(
                map(len, thresholds)
            )
            thresholds.append(unique_thresholds)

        roots = (np.cumsum(sizes) - sizes)[:, None]
        nodes, splits_by_level = np.zeros_like(roots), []
        while (
            is_internal := (left := all_nodes.left[roots + nodes]) != nodes
        ).any() and len(splits_by_level) < PATH_LEVELS:
            splits_by_level.append(split_ids[roots + nodes].T.copy())
            nodes = np.hstack([left, left + is_internal])
        return cls(trees, thresholds, splits_by_level, nodes, bool(is_internal.any()))

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the sum of the trees' predictions for each row, accumulated in tree order."""
        return self.total(matrix, [tree.value for tree in self.trees])

    def total(
        self, matrix: np.ndarray, node_values: Sequence[np.ndarray]
    ) -> np.ndarray:
        """For each row, sum the scalar or vector in ``node_values`` at its leaf across all trees."""
        unique_rows, inverse = self._merged(matrix)
        totals = np.zeros((len(unique_rows), *node_values[0].shape[1:]))
        for leaf_values in self._at_leaves(unique_rows, node_values):
            totals += leaf_values
        return totals[inverse]

    def addends(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's predictions for all rows."""
        return self._at_leaves(matrix, [tree.value for tree in self.trees])

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of each row, one array per tree."""
        return self._at_leaves(
            matrix, [np.arange(len(tree.left)) for tree in self.trees]
        )

    def _at_leaves(
        self, matrix: np.ndarray, node_values: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the ``node_values`` entry at each row's leaf, one array per tree."""
        split_masks = self._answers(matrix)
        trees_per_batch = max(
            1, WORDS_PER_STEP // (split_masks.shape[1] * self.ends.shape[1])
        )
        for start in range(0, len(self.trees), trees_per_batch):
            for i, paths in enumerate(
                self._paths(split_masks, slice(start, start + trees_per_batch))[
                    :, : len(matrix)
                ],
                start,
            ):
                if self.goes_deeper:
                    yield node_values[i][
                        list(self.trees[i].descend(matrix, self.ends[i].take(paths)))[
                            -1
                        ]
                    ]
                else:
                    yield node_values[i].take(self.ends[i], axis=0).take(
                        paths, axis=0, mode="clip"
                    )

    def _merged(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate rows with identical split outcomes, returning the unique rows and the inverse index."""
        if len(self.trees) < MIN_TREES_TO_MERGE:
            return matrix, np.arange(len(matrix))
        inverse = np.zeros(len(matrix), np.int64)
        for column, thresholds in zip(matrix.T, self.thresholds):
            # NaN sorts last, but exceeds no threshold.
            n_exceeded = np.searchsorted(thresholds, column) * ~np.isnan(column)
            inverse, unique_keys = pd.factorize(
                inverse * (len(thresholds) + 1) + n_exceeded
            )
        unique_indices = np.empty(len(unique_keys), np.intp)
        unique_indices[inverse] = np.arange(len(matrix))
        return matrix[unique_indices], inverse

    def _answers(self, matrix: np.ndarray) -> np.ndarray:
        """Return, for each split condition, a bitmask of the rows that take the right branch."""
        columns = np.zeros((matrix.shape[1], 64 * max(1, math.ceil(len(matrix) / 64))))
        columns[:, : len(matrix)] = matrix.T
        feature_masks = [
            np.packbits(column > thresholds[:, None], axis=1)
            for column, thresholds in zip(columns, self.thresholds)
        ]
        return np.vstack(feature_masks).view(np.uint64)

    def _paths(self, split_masks: np.ndarray, tree_slice: slice) -> np.ndarray:
        """Return the path of each row through each tree in ``tree_slice``."""
        shape = (len(self.ends[tree_slice]), split_masks.shape[1])
        # Paths are the leading axis, so each operation runs over contiguous memory.
        node_masks, right_masks = (
            np.empty((size, *shape), np.uint64)
            for size in (self.ends.shape[1], len(self.questions))
        )
        node_masks[0] = np.iinfo(np.uint64).max
        for level, split_ids in enumerate(self.questions):
            left = node_masks[: len(split_ids)]
            right = node_masks[len(split_ids) : 2 * len(split_ids)]
            split_masks.take(split_ids[:, tree_slice], axis=0, out=right, mode="clip")
            right &= left
            np.bitwise_or.reduce(right, axis=0, out=right_masks[level])
            if level + 1 < len(right_masks):
                left ^= right
        # Each word holds the paths of eight rows.
        paths = np.zeros((shape[0], 8 * shape[1]), np.uint64)
        for level_bits in np.unpackbits(right_masks.view(np.uint8), axis=2).view(
            np.uint64
        )[::-1]:
            paths += paths
            paths |= level_bits
        return paths.view(np.uint8)
