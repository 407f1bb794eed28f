"""Tests comparing bitwise tree scoring with row-by-row traversal, using synthetic trees."""

from __future__ import annotations

from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from panelcast.models import explain, scoring
from panelcast.models.boosted import FEATURES
from panelcast.models.scoring import TreeScorer
from panelcast.models.trees import Tree


def generate_tree(rng: np.random.Generator, depth: int) -> Tree:
    """Generate an unbalanced tree of exactly this depth that never splits on the second or last feature."""
    nodes, level = [[0, np.inf, 0, rng.normal()]], [0]
    for _ in range(depth):
        first_child = len(nodes)
        for parent in [level[0], *(node for node in level[1:] if rng.random() < 0.7)]:
            nodes[parent][:3] = (
                rng.choice([0, 2, 3, 4, 5]),
                rng.integers(-4, 4) / 2,
                len(nodes),
            )
            nodes += [[0, np.inf, len(nodes) + side, rng.normal()] for side in (0, 1)]
        level = range(first_child, len(nodes))
    return Tree(*map(np.array, zip(*nodes)))


def generate_feature_rows(rng: np.random.Generator, n_rows: int) -> np.ndarray:
    """Generate a feature matrix in which many values equal a split threshold and some are NaN or infinite."""
    return rng.choice(
        [*np.arange(-10, 10) / 4, np.nan, np.inf, -np.inf], (n_rows, len(FEATURES))
    )


def get_decision_path(tree: Tree, row: np.ndarray) -> list[int]:
    nodes = [0]
    while tree.left[node := nodes[-1]] != node:
        nodes.append(
            tree.left[node] + int(row[tree.feature[node]] > tree.threshold[node])
        )
    return nodes


@pytest.mark.parametrize("depths", [[0], [1, 0, 3], [8] * 7, [2, 11, 8, 9]], ids=str)
@pytest.mark.parametrize("n_rows", [0, 1, 64, 333])
def test_leaf_assignments_match_row_by_row_traversal(monkeypatch, depths, n_rows):
    monkeypatch.setattr(scoring, "WORDS_PER_STEP", 1000)
    rng = np.random.default_rng(n_rows)
    trees = [generate_tree(rng, depth) for depth in depths]
    matrix = generate_feature_rows(rng, n_rows)
    scorer = TreeScorer.of(trees)
    expected = [[get_decision_path(tree, row)[-1] for row in matrix] for tree in trees]
    assert [leaves.tolist() for leaves in scorer.leaves(matrix)] == expected
    assert scorer.goes_deeper == (max(depths) > 8)
    assert (
        scorer.predict(matrix).tolist()
        == sum(tree.value[leaves] for tree, leaves in zip(trees, expected)).tolist()
    )


@pytest.mark.parametrize("depth", [0, 6])
def test_leaf_contributions_sum_splits_along_decision_path(depth):
    rng = np.random.default_rng(depth)
    tree = generate_tree(rng, depth)
    contributions = explain._compute_node_contributions(tree)
    for path in (
        get_decision_path(tree, row) for row in generate_feature_rows(rng, 100)
    ):
        deltas = [
            (FEATURES[tree.feature[parent]], tree.value[child] - tree.value[parent])
            for parent, child in pairwise(path)
        ]
        expected = [
            sum(delta for feature, delta in deltas if feature in group)
            for group in explain.EFFECT_FEATURES.values()
        ]
        assert contributions[path[-1]] == pytest.approx(expected)


def test_split_decisions_for_all_levels_are_unpacked_in_one_call(monkeypatch):
    rng = np.random.default_rng(0)
    trees = [generate_tree(rng, 8) for _ in range(5)]
    matrix = generate_feature_rows(rng, 500)
    monkeypatch.setattr(np, "unpackbits", unpack_spy := Mock(wraps=np.unpackbits))
    assert (
        TreeScorer.of(trees).predict(matrix).tolist()
        == sum(tree.predict(matrix) for tree in trees).tolist()
    )
    assert unpack_spy.call_count == 1


@pytest.mark.parametrize("n_rows", [0, 200])
def test_large_model_deduplicates_rows_with_identical_split_decisions(
    monkeypatch, n_rows
):
    rng = np.random.default_rng(0)
    trees = [generate_tree(rng, 3) for _ in range(500)]
    rows = generate_feature_rows(rng, n_rows)
    nan_as_inf_rows = np.where(np.isnan(rows), np.inf, rows)
    matrix = np.vstack([rows, rows - 0.01, rows, nan_as_inf_rows])
    batch_sizes = []
    original_method = TreeScorer._answers
    monkeypatch.setattr(
        TreeScorer,
        "_answers",
        lambda self, batch: batch_sizes.append(len(batch))
        or original_method(self, batch),
    )
    assert (
        TreeScorer.of(trees).predict(matrix).tolist()
        == sum(tree.predict(matrix) for tree in trees).tolist()
    )
    assert sum(batch_sizes) <= 2 * n_rows


@pytest.mark.parametrize(
    "depths", [[0, 8, 3], [10, 2], [2] * 500], ids=["shallow", "deep", "many"]
)
def test_total_contributions_match_row_by_row_traversal(depths):
    rng = np.random.default_rng(0)
    trees = [generate_tree(rng, depth) for depth in depths]
    matrix = generate_feature_rows(rng, 20).repeat(2, axis=0)
    contributions = [explain._compute_node_contributions(tree) for tree in trees]
    expected = sum(
        by_node[[get_decision_path(tree, row)[-1] for row in matrix]]
        for tree, by_node in zip(trees, contributions)
    )
    assert (
        TreeScorer.of(trees).total(matrix, contributions).tolist() == expected.tolist()
    )
