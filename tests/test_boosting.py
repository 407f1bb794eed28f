"""Tests that the boosting solver matches a brute-force reference and is independent of partitioning."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast.config import TreeSettings
from panelcast.errors import InputError
from panelcast.models import blocks, boosted, boosting
from panelcast.models.codes import encode_panel
from panelcast.operators.features import build_latest_state
from tests.samples import make_panel


def make_training_df(spark, features, target):
    return spark.createDataFrame(
        pa.table({"features": list(features), "target": target})
    )


def generate_interaction_data():
    rng = np.random.default_rng(0)
    features = rng.integers(-10, 10, (300, 3)) / 4
    return features, features[:, 0] * features[:, 1] + rng.normal(size=300)


def trees_to_lists(trees):
    return [[column.tolist() for column in tree] for tree in trees]


def reference_tree_predictions(features, residuals, depth, min_leaf_rows):
    """Return the fitted values of a greedy least-squares tree, using exhaustive split search."""
    fitted = np.full(len(residuals), residuals.mean())
    left_masks = [
        column <= value for column in features.T for value in np.unique(column)
    ]
    left_masks = [
        left for left in left_masks if min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]
    if depth and left_masks:
        left = min(
            left_masks,
            key=lambda left: sum(
                residuals[side].var() * side.sum() for side in (left, ~left)
            ),
        )
        for side in (left, ~left):
            fitted[side] = reference_tree_predictions(
                features[side], residuals[side], depth - 1, min_leaf_rows
            )
    return fitted


def test_boosting_matches_exhaustive_split_search(spark):
    features, target = generate_interaction_data()
    settings = TreeSettings(
        trees=6, learning_rate=0.3, depth=4, min_leaf_rows=7, wave_weight=0
    )
    expected = np.zeros(300)
    for weight in [1] + [settings.learning_rate] * 5:
        expected += weight * reference_tree_predictions(
            features, target - expected, settings.depth, settings.min_leaf_rows
        )
    fit = boosting.fit_boosting(make_training_df(spark, features, target), settings)
    assert fit.n_rows == 300
    np.testing.assert_allclose(
        sum(tree.predict(features) for tree in fit.finished), expected, atol=1e-8
    )
    with pytest.raises(InputError, match="no rows"):
        boosting.fit_boosting(
            make_training_df(spark, features, target).limit(0), settings
        )


def test_error_cap_matches_exhaustive_search_on_clipped_residuals(spark):
    features, target = generate_interaction_data()
    settings = TreeSettings(
        trees=4,
        learning_rate=0.3,
        depth=2,
        min_leaf_rows=7,
        wave_weight=0,
        error_cap=1.5,
    )
    expected = reference_tree_predictions(
        features, target, settings.depth, settings.min_leaf_rows
    )
    for _ in range(3):
        clipped = (target - expected).clip(-settings.error_cap, settings.error_cap)
        expected += settings.learning_rate * reference_tree_predictions(
            features, clipped, settings.depth, settings.min_leaf_rows
        )
    trees = boosting.fit_boosting(
        make_training_df(spark, features, target), settings
    ).finished
    np.testing.assert_allclose(
        sum(tree.predict(features) for tree in trees), expected, atol=1e-8
    )


def test_waves_with_error_cap_reduce_huber_loss_independently_of_block_count(spark):
    features, target = generate_interaction_data()
    train_df = make_training_df(spark, features, target)
    settings = TreeSettings(trees=24, depth=2, error_cap=1)
    trees, multi_block_trees = (
        boosting.fit_boosting(
            train_df, settings, boosting.ExecutionConfig(n_blocks)
        ).finished
        for n_blocks in (1, 3)
    )
    errors = np.abs(
        target - np.cumsum([tree.predict(features) for tree in trees], axis=0)
    )
    assert (
        np.diff(np.where(errors < 1, errors**2 / 2, errors - 1 / 2).sum(axis=1)) < 0
    ).all()
    assert trees_to_lists(trees) == trees_to_lists(multi_block_trees)


def reference_wave_predictions(features, target, settings):
    """Return each tree's fitted values when trees are grown in waves, using exhaustive search on unbinned rows."""
    learning_rate = settings.learning_rate
    min_leaf_rows = settings.min_leaf_rows

    def find_best_split(mask, residuals, column):
        """Return the squared error and the left and right masks of the best split of the masked rows."""
        splits = [
            (mask & (column <= value), mask & (column > value))
            for value in np.unique(column)
        ]
        splits = [sides for sides in splits if min(map(np.sum, sides)) >= min_leaf_rows]
        errors = [
            sum(residuals[side].var() * side.sum() for side in sides)
            for sides in splits
        ]
        return (min(errors), splits[np.argmin(errors)]) if splits else (np.inf, ())

    fitted = [
        reference_tree_predictions(features, target, settings.depth, min_leaf_rows)
    ]
    waves = []
    while len(fitted) < settings.trees:
        n_started = len(fitted) + sum(map(len, waves))
        if wave_size := min(
            settings.trees_per_wave - n_started % settings.trees_per_wave,
            settings.trees - n_started,
        ):
            root_mask = np.ones(len(target), bool)
            waves.append(
                [
                    {"level": 0, "leaves": [root_mask], "values": 0 * target}
                    for _ in range(wave_size)
                ]
            )
        residuals, completed_wave = target - sum(fitted), (
            waves[0] if waves[0][0]["level"] == settings.depth else []
        )
        for wave in waves:
            for rank, tree in enumerate(wave):
                tree_residuals, residuals, leaves = (
                    residuals,
                    residuals - tree["values"],
                    [],
                )
                for mask in tree["leaves"]:
                    ranked = sorted(
                        (
                            find_best_split(mask, tree_residuals, column)
                            for column in features.T
                        ),
                        key=lambda pair: pair[0],
                    )
                    _, sides = (
                        (0, ())
                        if wave is completed_wave
                        else ranked[0 if tree["level"] else rank % len(ranked)]
                    )
                    leaves += sides or [mask]
                    for side in sides:
                        tree["values"][side] = (
                            learning_rate * tree_residuals[side].mean()
                        )
                tree.update(level=tree["level"] + 1, leaves=leaves)
        for tree in waves.pop(0) if completed_wave else []:
            fitted.append(
                sum(
                    learning_rate * (target - sum(fitted))[mask].mean() * mask
                    for mask in tree["leaves"]
                )
            )
    return fitted


def test_waves_match_exhaustive_search_and_each_tree_reduces_error(spark):
    features, target = generate_interaction_data()
    settings = TreeSettings(trees=22, learning_rate=0.1, depth=3, min_leaf_rows=7)
    fitted = [
        tree.predict(features)
        for tree in boosting.fit_boosting(
            make_training_df(spark, features, target), settings
        ).finished
    ]
    np.testing.assert_allclose(
        fitted, reference_wave_predictions(features, target, settings), atol=1e-8
    )
    assert (
        np.diff(np.square(target - np.cumsum(fitted, axis=0)).sum(axis=1)) < 0
    ).all()


def test_fit_uses_fewer_passes_than_trees_with_accuracy_close_to_sequential_boosting(
    spark, monkeypatch
):
    features, target = generate_interaction_data()
    passes = []
    next_sums = blocks.SpreadBlocks.next_sums
    monkeypatch.setattr(
        blocks.SpreadBlocks,
        "next_sums",
        lambda *args: passes.append(1) or next_sums(*args),
    )
    settings = TreeSettings(trees=120, depth=4)
    trees = boosting.fit_boosting(
        make_training_df(spark, features, target), settings
    ).finished
    assert len(trees) == 120 and len(passes) <= 120 / 8 + 2 * (settings.depth + 1)

    reference = np.zeros(len(target))
    for weight in [1] + [settings.learning_rate] * 119:
        reference += weight * reference_tree_predictions(
            features, target - reference, settings.depth, settings.min_leaf_rows
        )
    assert np.std(
        target - sum(tree.predict(features) for tree in trees)
    ) < 1.1 * np.std(target - reference)


def test_shorter_fit_is_prefix_and_resumed_fit_matches_full_fit(spark):
    train_df = make_training_df(spark, *generate_interaction_data())
    settings = TreeSettings(trees=40, depth=3)
    all_trees = trees_to_lists(boosting.fit_boosting(train_df, settings).finished)
    assert (
        trees_to_lists(
            boosting.fit_boosting(train_df, replace(settings, trees=11)).finished
        )
        == all_trees[:11]
    )
    paused = boosting.fit_boosting(
        train_df, settings, boosting.ExecutionConfig(pause_at=10)
    )
    assert len(paused.finished) == 16 and len(paused.saplings) == 24
    assert (
        trees_to_lists(
            boosting.fit_boosting(
                train_df,
                settings,
                boosting.ExecutionConfig(parallelism=3, start=paused),
            ).finished
        )
        == all_trees
    )


def test_executor_side_aggregation_gives_same_trees(spark, monkeypatch):
    train_df = make_training_df(spark, *generate_interaction_data())
    settings = TreeSettings(trees=9, depth=2)
    direct_fit = boosting.fit_boosting(train_df, settings)
    monkeypatch.setattr(blocks, "BLOCKS_PER_SUM", 2)
    multistage_fit = boosting.fit_boosting(
        train_df, settings, boosting.ExecutionConfig(parallelism=5)
    )
    assert multistage_fit.n_blocks == 5 and trees_to_lists(
        multistage_fit.finished
    ) == trees_to_lists(direct_fit.finished)


def test_evicted_blocks_are_recomputed(spark, monkeypatch):
    def evict_cached_blocks(_):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)

    train_df = make_training_df(spark, *generate_interaction_data())
    settings = TreeSettings(trees=32, depth=2)
    monkeypatch.setattr(blocks, "PASSES_PER_CHECKPOINT", 4)
    recovered_fit = boosting.fit_boosting(
        train_df, settings, boosting.ExecutionConfig(on_progress=evict_cached_blocks)
    )
    assert trees_to_lists(recovered_fit.finished) == trees_to_lists(
        boosting.fit_boosting(train_df, settings).finished
    )


def test_outlier_does_not_reduce_bin_resolution(spark):
    values = np.r_[np.zeros(5000), np.linspace(0.3, 3, 5000), 1e12]
    (split_points,) = boosting.compute_split_points(
        make_training_df(spark, values[:, None], values), TreeSettings()
    )
    assert (
        len(split_points) < 256
        and np.count_nonzero((split_points > 0.3) & (split_points < 3)) > 200
    )
    assert 0 < split_points[0] < 0.3 and split_points[-1] > 3


def test_block_assignment_is_independent_of_row_order(spark):
    def collect_block_residuals(values: np.ndarray) -> list[list[float]]:
        blocks_rdd = blocks.deal(
            make_training_df(spark, values[:, None], values),
            [np.array([150.0])],
            unit=1.0,
            n_blocks=3,
        )
        return [sorted(block.residuals) for block in blocks_rdd.collect()]

    values = np.arange(300.0)
    block_residuals = collect_block_residuals(values)
    assert block_residuals == collect_block_residuals(values[::-1])
    assert (
        sorted(sum(block_residuals, [])) == values.tolist()
        and min(map(len, block_residuals)) > 50
    )


@pytest.mark.parametrize("n_rows", [1, 300], ids=["empty blocks", "filled blocks"])
def test_small_fit_uses_default_parallelism(spark, monkeypatch, n_rows):
    original_cls = boosting.SpreadBlocks
    partition_counts = []
    monkeypatch.setattr(
        boosting,
        "SpreadBlocks",
        lambda rdd: partition_counts.append(rdd.getNumPartitions())
        or original_cls(rdd),
    )
    values = 1.0 + np.arange(n_rows) % 2
    trees = boosting.fit_boosting(
        make_training_df(spark, values[:, None], values), TreeSettings(trees=2, depth=2)
    ).finished
    assert partition_counts == [spark.sparkContext.defaultParallelism]
    np.testing.assert_allclose(
        sum(tree.predict(values[:, None]) for tree in trees), values
    )


def test_forecasts_are_bitwise_identical_across_partitionings(spark, monkeypatch):
    amounts = np.random.default_rng(0).lognormal(size=(13_000, 8)).round(2)
    panel, _ = encode_panel(
        make_panel(spark, {f"KC {i}": row for i, row in enumerate(amounts.tolist())})
    )
    monkeypatch.setattr(blocks, "PASSES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)

    def run_forecast(n_tasks: int) -> pa.Table:
        monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 5 * len(amounts) // n_tasks)
        repartitioned = panel.with_series(
            panel.series.repartition(n_tasks + 1, F.hash("branch", lit(n_tasks)))
        )
        trees = boosted.fit_trees(
            boosted.build_training_matrix(repartitioned),
            boosted.INCLUSIVE_MEAN,
            TreeSettings(trees=4, depth=4),
        )
        forecast_df = boosted.forecast_with_trees(
            trees, build_latest_state(repartitioned), 2
        ).select("branch", "step", "forecast")
        return forecast_df.toArrow().sort_by(
            [("branch", "ascending"), ("step", "ascending")]
        )

    assert run_forecast(1) == run_forecast(2) == run_forecast(4)
