"""Tests that cohort-based histograms match row-by-row aggregation for each tree. Rows and trees are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from panelcast.models import blocks
from panelcast.models.trees import GrowingTree, Tree
from tests.test_boosting import make_training_df


def make_stump(feature: int, last_left_cell: int) -> GrowingTree:
    thresholds = np.array([last_left_cell, np.inf, np.inf])
    values = np.array([0.0, -3, 1 + last_left_cell % 7])
    return GrowingTree(
        Tree(np.array([feature, 0, 0]), thresholds, np.array([1, 1, 2]), values),
        np.array([1, 2]),
        1,
    )


def make_binned_blocks(
    spark, n_bins: int, growing_trees: list[GrowingTree], *wave_sizes: list[int]
):
    """Return the histogram cell indices, targets and blocks for rows with three features skewed toward low bins."""
    rng = np.random.default_rng(0)
    bins = np.floor(n_bins * rng.random((20_000, 3)) ** 3)
    target = rng.integers(-50, 50, 20_000).astype(float)
    split_points = [np.arange(n_bins - 1) + 0.5] * 3
    row_blocks = blocks.deal(
        make_training_df(spark, bins, target),
        split_points,
        1.0,
        1,
        [],
        growing_trees,
        *wave_sizes,
    ).collect()
    return bins.astype(int) + n_bins * np.arange(3), target, row_blocks


def test_rows_are_aggregated_about_once_per_wave(spark, monkeypatch):
    wave = [make_stump(i % 3, i % 3 * 64 + 5 * i) for i in range(8)]
    cells, _, row_blocks = make_binned_blocks(spark, 64, wave)
    monkeypatch.setattr(np, "add", add_spy := Mock(wraps=np.add))
    blocks.compute_histograms(row_blocks, wave, 0, np.inf)
    assert (
        0
        < sum(len(call.args[1]) for call in add_spy.at.call_args_list)
        < 1.5 * cells.size
    )


@pytest.mark.parametrize("n_bins", [256, 300])
def test_per_tree_histograms_are_correct_for_large_and_small_cohorts(spark, n_bins):
    growing_trees = [make_stump(i % 3, i % 3 * n_bins + 23 * i) for i in range(11)]
    cells, target, row_blocks = make_binned_blocks(spark, n_bins, growing_trees, [3, 8])
    for error_cap in (np.inf, 20):
        residuals = target.copy()
        for growing_tree, histogram in zip(
            growing_trees,
            blocks.compute_histograms(row_blocks, growing_trees, 0, error_cap),
            strict=True,
        ):
            expected = np.zeros((2, 2, 3 * n_bins))
            leaves = list(growing_tree.tree.descend(cells))[-1]
            np.add.at(expected[0], (leaves[:, None] - 1, cells), 1)
            np.add.at(
                expected[1],
                (leaves[:, None] - 1, cells),
                residuals.clip(-error_cap, error_cap)[:, None],
            )
            assert np.array_equal(blocks.SparseHistogram.total([histogram]), expected)
            residuals -= growing_tree.tree.value[leaves]


def test_shallow_waves_are_aggregated_together_with_correct_per_tree_histograms(
    spark, monkeypatch
):
    growing_trees = [make_stump(i % 3, i % 3 * 64 + 5 * i) for i in range(8)]
    cells, residuals, row_blocks = make_binned_blocks(
        spark, 64, growing_trees, [2, 2, 2, 2]
    )
    with monkeypatch.context() as patched:
        patched.setattr(np, "add", add_spy := Mock(wraps=np.add))
        histograms = blocks.compute_histograms(row_blocks, growing_trees, 0, np.inf)
    assert (
        0
        < sum(len(call.args[1]) for call in add_spy.at.call_args_list)
        < 2 * cells.size
    )
    for growing_tree, histogram in zip(growing_trees, histograms, strict=True):
        expected = np.zeros((2, 2, 3 * 64))
        leaves = list(growing_tree.tree.descend(cells))[-1]
        np.add.at(expected[0], (leaves[:, None] - 1, cells), 1)
        np.add.at(expected[1], (leaves[:, None] - 1, cells), residuals[:, None])
        assert np.array_equal(blocks.SparseHistogram.total([histogram]), expected)
        residuals -= growing_tree.tree.value[leaves]
