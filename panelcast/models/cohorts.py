"""Track the node assignments of a block's rows and build histograms for all trees in a wave at once.

A *cohort* is a group of rows assigned to the same node in every tree of a wave. Trees grown together split similarly,
so most rows belong to a few large cohorts. Each large cohort is aggregated once and the result is reused by every tree;
only small cohorts are aggregated per tree. Recent waves have so few cohorts that many rows share a cohort in all of
them. Such a *bundle* is aggregated once for all those waves. All three paths produce identical integer sums.

A row's *weight* is a complex number, so one scatter-add accumulates both its residuals (real) and count (imaginary).
A *cell* is a histogram column: a feature's bin index plus that feature's offset.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from operator import mul
from typing import NamedTuple

import numpy as np
import pandas as pd

from panelcast.models.trees import Tree

# Small enough for each step's arrays to fit in the CPU cache.
ROWS_PER_CHUNK = 8192
# A cohort is large if it has at least one row per this many histogram cells. This also bounds per-cohort sum memory.
CELLS_PER_ROW = 8
# A row's split directions for a wave are packed into one byte, one bit per tree.
_TURNS = 8


class LevelSplits(NamedTuple):
    """The split data needed to route rows down one level. Uses compact dtypes because it stays in the lineage."""

    feature: np.ndarray
    last_left_cell: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, tree: Tree) -> LevelSplits:
        cells = np.minimum(tree.threshold, np.iinfo(np.uint16).max).astype(np.uint16)
        return cls(
            tree.feature.astype(np.uint16),
            cells,
            tree.left.astype(np.min_scalar_type(len(tree.left))),
        )


class TreeHistogram(NamedTuple):
    """A tree's histogram ``table``, with each node's table row index (``lines``) and provisional value."""

    table: np.ndarray
    lines: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, nodes: np.ndarray, width: int, values: np.ndarray) -> TreeHistogram:
        return cls(
            np.zeros((len(nodes) + 1, width), complex),
            build_index_map(nodes, len(values)),
            values,
        )

    def has_line(self) -> np.ndarray:
        """Return a mask of the nodes that have a dedicated table row."""
        return self.lines < len(self.table) - 1

    def extended(
        self, requested_nodes: np.ndarray, reached_nodes: np.ndarray
    ) -> TreeHistogram:
        """Return a copy with additional table rows for the ``requested_nodes`` that are in ``reached_nodes``."""
        is_needed = self.has_line()
        is_needed[reached_nodes] = True
        expanded = TreeHistogram.empty(
            requested_nodes[is_needed[requested_nodes]],
            self.table.shape[1],
            self.values,
        )
        expanded.table[
            expanded.lines[requested_nodes[self.has_line()[requested_nodes]]]
        ] = self.table[:-1]
        return expanded


class Bundles(NamedTuple):
    """Each bundle's per-cell ``sums`` and its cohort ID in one wave."""

    sums: np.ndarray
    cohorts: np.ndarray


class Cohorts(NamedTuple):
    """Each row's cohort ID (``of_row``), each cohort's ``nodes`` per tree, and the cohorts' row counts (``sizes``).

    Rows in ``bundles`` are counted in ``sizes`` but omitted from ``of_row``.
    """

    of_row: np.ndarray
    nodes: list[np.ndarray]
    sizes: np.ndarray
    bundles: Bundles | None = None

    @classmethod
    def at_roots(cls, n_rows: int, n_trees: int) -> Cohorts:
        return cls(
            np.zeros(n_rows, np.uint8),
            [np.zeros(1, np.uint8)] * n_trees,
            np.array([n_rows]),
        )

    def explained(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's prediction summed over the trees, given each tree's node ``values``."""
        return _take_unchecked(
            sum(map(_take_unchecked, values, self.nodes)), self.of_row
        )

    def deduct(self, values: Sequence[np.ndarray], weights: np.ndarray) -> None:
        """Subtract the predictions given by the node ``values`` from the row weights and bundle sums, in place."""
        cohort_predictions = sum(map(_take_unchecked, values, self.nodes))
        for chunk in _iter_chunk_slices(len(weights)):
            weights[chunk].real -= (
                _take_unchecked(cohort_predictions, self.of_row[chunk])
                * weights[chunk].imag
            )
        if self.bundles:
            self.bundles.sums.real -= (
                cohort_predictions[self.bundles.cohorts, None] * self.bundles.sums.imag
            )

    def add_by_leaf(
        self, histograms: Sequence[TreeHistogram], weights: np.ndarray, cap: float
    ) -> None:
        """Accumulate rows by leaf for fully grown trees: in the first cell, and in their leaf's cell for each earlier tree."""
        if cap == math.inf:
            cohort_sums = np.zeros(len(self.sizes), complex)
            np.add.at(cohort_sums, self.of_row.astype(np.intp), weights)
            cohort_ids = np.arange(len(cohort_sums))
            weights = cohort_sums
        else:
            cohort_ids, weights = self.of_row, weights.copy()
        columns = [np.zeros_like(cohort_ids)]
        for histogram, nodes in zip(histograms, self.nodes):
            _accumulate_rows(histogram, nodes, cohort_ids, columns, weights, cap)
            columns.append(
                _take_unchecked(
                    histogram.lines[nodes] + histogram.table.shape[1], cohort_ids
                )
            )

    def add_by_cell(
        self,
        histograms: Sequence[TreeHistogram],
        columns: np.ndarray,
        weights: np.ndarray,
        cap: float,
    ) -> None:
        """Accumulate rows into the histograms of growing trees, by node and by their cell in each of the ``columns``."""
        is_large = _is_large_group(self.sizes, histograms[0].table.shape[1])
        # Clipped residuals do not change uniformly from tree to tree, so their sums cannot be reused.
        if cap == math.inf and is_large.any():
            self._add_large(np.flatnonzero(is_large), histograms, columns, weights)
            remaining_rows = np.flatnonzero(_take_unchecked(~is_large, self.of_row))
            cohort_ids = self.of_row[remaining_rows]
            columns = columns.take(remaining_rows, axis=1)
            weights = weights[remaining_rows]
        else:
            cohort_ids, weights = self.of_row, weights.copy()
        for histogram, nodes in zip(histograms, self.nodes):
            _accumulate_rows(histogram, nodes, cohort_ids, columns, weights, cap)

    def _add_large(
        self,
        large_cohorts: np.ndarray,
        histograms: Sequence[TreeHistogram],
        columns: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        index_map = build_index_map(large_cohorts, len(self.sizes))
        cohort_sums = _sum_by_cell(
            index_map, self.of_row, columns, weights, histograms[0].table.shape[1]
        )
        if self.bundles:
            for index, sums in zip(
                index_map[self.bundles.cohorts].tolist(), self.bundles.sums
            ):
                cohort_sums[index] += sums
        # Use float views, with each count aligned to its residual, so every operation runs over contiguous memory.
        tables = [histogram.table.view(float) for histogram in histograms]
        counts = np.zeros(2 * cohort_sums.shape[1])
        for sums, *cohort_nodes in zip(
            cohort_sums.view(float),
            *(nodes[large_cohorts].tolist() for nodes in self.nodes),
        ):
            counts[::2] = sums[1::2]
            for histogram, table, node in zip(histograms, tables, cohort_nodes):
                node_sums = table[histogram.lines[node]]
                node_sums += sums
                sums -= histogram.values[node] * counts

    def limits(
        self,
        splits: Sequence[LevelSplits],
        feature_offsets: np.ndarray,
        bin_type: np.dtype,
    ) -> np.ndarray:
        """Return the split thresholds (the highest bin not routed right), indexed by feature, cohort and tree."""
        max_bin = np.iinfo(bin_type).max
        cohort_ids = np.arange(len(self.sizes))
        thresholds = np.full(
            (len(feature_offsets), len(cohort_ids), _TURNS), max_bin, bin_type
        )
        for tree_index, (split, nodes) in enumerate(zip(splits, self.nodes)):
            last_left_bins = np.minimum(
                split.last_left_cell - feature_offsets[split.feature], max_bin
            )
            thresholds[split.feature[nodes], cohort_ids, tree_index] = last_left_bins[
                nodes
            ]
        return thresholds

    def divided(self, splits: Sequence[LevelSplits], directions: np.ndarray) -> Cohorts:
        """Return the next level's cohorts, given each row's ``directions``: one bit per tree, set if it goes right."""
        keys = self.of_row.astype(np.uint32) << _TURNS
        keys |= directions
        cohort_ids, unique_keys, sizes = _factorize(keys, len(self.sizes) << _TURNS)
        nodes = [
            split.left[parents[unique_keys >> _TURNS]]
            + (unique_keys >> tree_index & 1).astype(bool)
            for tree_index, (split, parents) in enumerate(zip(splits, self.nodes))
        ]
        return Cohorts(cohort_ids, nodes, sizes)


def count_bundleable_waves(waves: Sequence[Cohorts], n_rows: int) -> int:
    """Count the most recent waves that have few enough cohorts for most rows to be expected to fall into bundles."""
    return sum(
        n_keys <= n_rows**2
        for n_keys in accumulate((len(wave.sizes) for wave in reversed(waves)), mul)
    )


def bundle_rows(
    waves: Sequence[Cohorts], columns: np.ndarray, weights: np.ndarray, width: int
) -> tuple[list[Cohorts], np.ndarray, np.ndarray]:
    """Return the waves with their shared bundles attached, plus the ``columns`` and ``weights`` of unbundled rows."""
    keys = np.zeros(len(weights), np.int64)
    n_keys = math.prod(len(wave.sizes) for wave in waves)
    for chunk in _iter_chunk_slices(len(keys)):
        for wave in waves:
            keys[chunk] = keys[chunk] * len(wave.sizes) + wave.of_row[chunk]
    group_ids, unique_keys, sizes = _factorize(keys, n_keys)
    is_large = _is_large_group(sizes, width)
    large_groups = np.flatnonzero(is_large)
    unbundled_rows = np.flatnonzero(_take_unchecked(~is_large, group_ids))
    sums = _sum_by_cell(
        build_index_map(large_groups, len(sizes)), group_ids, columns, weights, width
    )[: len(large_groups)]
    cohort_ids = np.unravel_index(
        unique_keys[large_groups], [len(wave.sizes) for wave in waves]
    )
    waves = [
        wave._replace(of_row=wave.of_row[unbundled_rows], bundles=Bundles(sums, ids))
        for wave, ids in zip(waves, cohort_ids)
    ]
    return waves, columns.take(unbundled_rows, axis=1), weights[unbundled_rows]


def advance_cohorts(
    waves: Sequence[Cohorts],
    splits: Sequence[Sequence[LevelSplits]],
    bins: np.ndarray,
    n_bins: Sequence[int],
) -> list[Cohorts]:
    """Return each wave's cohorts after its trees have grown by one level. ``bins`` has shape (features, rows)."""
    thresholds = [
        wave.limits(wave_splits, np.cumsum(n_bins) - n_bins, bins.dtype)
        for wave, wave_splits in zip(waves, splits)
    ]
    repeat_lookup = (
        np.arange(max(n_bins), dtype=bins.dtype).repeat(_TURNS).reshape(-1, _TURNS)
    )
    split_features = [
        np.flatnonzero((t < np.iinfo(t.dtype).max).any(axis=(1, 2))).tolist()
        for t in thresholds
    ]
    directions = np.empty((len(waves), bins.shape[1]), np.uint8)
    for chunk in _iter_chunk_slices(bins.shape[1]):
        repeated_bins = repeat_lookup.take(bins[:, chunk], axis=0, mode="clip")
        for wave, features, wave_thresholds, wave_directions in zip(
            waves, split_features, thresholds, directions
        ):
            cohort_ids = wave.of_row[chunk].astype(np.intp)
            goes_right = np.zeros(repeated_bins.shape[1:], bool)
            for feature in features:
                goes_right |= repeated_bins[feature] > wave_thresholds[feature].take(
                    cohort_ids, axis=0, mode="clip"
                )
            wave_directions[chunk] = np.packbits(goes_right, bitorder="little")
    return [
        wave.divided(wave_splits, wave_directions)
        for wave, wave_splits, wave_directions in zip(waves, splits, directions)
    ]


def build_index_map(selected_ids: np.ndarray, n_ids: int) -> np.ndarray:
    """Map ``selected_ids`` to consecutive indices, and all other IDs below ``n_ids`` to one trailing overflow index."""
    index_map = np.full(n_ids, len(selected_ids))
    index_map[selected_ids] = np.arange(len(selected_ids))
    return index_map


def _factorize(
    keys: np.ndarray, n_keys: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode ``keys``, all below ``n_keys``, as dense codes. Return the codes, the unique keys and their counts."""
    if n_keys > len(keys):
        codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 16 + 1)
        return (
            codes.astype(np.min_scalar_type(len(unique_keys))),
            unique_keys,
            np.bincount(codes),
        )
    counts = np.bincount(keys := keys.astype(np.intp, copy=False))
    unique_keys = np.flatnonzero(counts > 0)
    return (
        _take_unchecked(
            build_index_map(unique_keys, n_keys).astype(
                np.min_scalar_type(len(unique_keys))
            ),
            keys,
        ),
        unique_keys,
        counts[unique_keys],
    )


def _is_large_group(sizes: np.ndarray, width: int) -> np.ndarray:
    return sizes * CELLS_PER_ROW >= width


def _sum_by_cell(
    index_map: np.ndarray,
    group_ids: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    width: int,
) -> np.ndarray:
    """Sum the weights by group and cell. ``index_map`` gives each group's row in the output table."""
    table = np.zeros((index_map.max() + 1, width), complex)
    row_offsets = index_map * width
    for chunk in _iter_chunk_slices(len(weights)):
        _scatter_add(
            table,
            _take_unchecked(row_offsets, group_ids[chunk]),
            columns[:, chunk],
            weights[chunk],
        )
    return table


def _accumulate_rows(
    histogram: TreeHistogram,
    nodes: np.ndarray,
    cohort_ids: np.ndarray,
    columns: Sequence[np.ndarray],
    weights: np.ndarray,
    cap: float,
) -> None:
    """Add rows to one tree's histogram at their cohort's node, then subtract its predictions from ``weights`` in place."""
    row_offsets = histogram.lines[nodes] * histogram.table.shape[1]
    values = histogram.values[nodes]
    for chunk in _iter_chunk_slices(len(weights)):
        chunk_cohorts = cohort_ids[chunk].astype(np.intp)
        chunk_weights = weights[chunk]
        _scatter_add(
            histogram.table,
            _take_unchecked(row_offsets, chunk_cohorts),
            [column[chunk] for column in columns],
            _clip_weights(chunk_weights, cap),
        )
        chunk_weights.real -= (
            _take_unchecked(values, chunk_cohorts) * chunk_weights.imag
        )


def _clip_weights(weights: np.ndarray, cap: float) -> np.ndarray:
    if cap == math.inf:
        return weights
    clipped = weights.copy()
    bound = cap * weights.imag
    np.maximum(np.minimum(weights.real, bound), -bound, out=clipped.real)
    return clipped


def _scatter_add(
    table: np.ndarray,
    row_offsets: np.ndarray,
    columns: Sequence[np.ndarray],
    weights: np.ndarray,
) -> None:
    for column in columns:
        np.add.at(table.ravel(), row_offsets + column, weights)


def _iter_chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + ROWS_PER_CHUNK)
        for start in range(0, n_rows, ROWS_PER_CHUNK)
    )


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values`` at indices known to be in range; clipping is faster than bounds checking."""
    return values.take(places, mode="clip")
