"""Tests for histogram aggregation and data transfer during a pass over the training rows."""

from __future__ import annotations

import pickle
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import TaskContext

from panelcast.config import TreeSettings
from panelcast.models import blocks, boosting
from panelcast.models.trees import GrowingTree, Tree
from tests.plans import measure_shuffle_write
from tests.test_boosting import (
    trees_to_lists,
    make_training_df,
    generate_interaction_data,
)


def test_histograms_are_reduced_on_executors_and_only_results_are_collected(spark):
    values = np.arange(10.0)
    blocks_rdd = blocks.deal(
        make_training_df(spark, values[:, None], values),
        [np.array([3.5])],
        unit=1.0,
        n_blocks=3,
    )
    with blocks.SpreadBlocks(blocks_rdd) as distributed_blocks:
        actual = distributed_blocks.next_sums(
            [],
            [GrowingTree.seed()],
            0,
            np.inf,
            lambda _, histograms: (
                TaskContext.get() is not None,
                histograms[0].tolist(),
            ),
        )
    assert actual == {0: (True, [[[4, 6]], [[6, 39]]])}


def test_smaller_blocks_keep_histogram_count_bounded_and_give_same_trees(
    spark, monkeypatch
):
    training_df = make_training_df(spark, *generate_interaction_data())
    settings = TreeSettings(trees=9, depth=2)
    large_block_fit = boosting.fit_boosting(training_df, settings)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 16)
    small_block_fit = boosting.fit_boosting(training_df, settings)
    assert small_block_fit.n_blocks == spark.sparkContext.defaultParallelism
    assert trees_to_lists(small_block_fit.finished) == trees_to_lists(
        large_block_fit.finished
    )


def test_rows_with_equal_bins_and_targets_are_deduplicated_and_weighted(spark):
    values = np.arange(1_000.0)
    training_df = make_training_df(
        spark, values[:, None], np.where(values < 990, 2.0, 9.0)
    )
    local_blocks = blocks.deal(
        training_df,
        [np.array([599.5])],
        unit=1.0,
        n_blocks=3,
        saplings=[GrowingTree.seed()],
    ).collect()
    assert sum(len(block.residuals) for block in local_blocks) == 3
    for cap, expected in ((np.inf, [1_200, 870]), (5, [1_200, 830])):
        histograms = blocks.compute_histograms(
            local_blocks, [GrowingTree.seed()], 0, cap
        )
        assert blocks.SparseHistogram.total(histograms).tolist() == [
            [[600, 400]],
            [expected],
        ]


def test_root_histogram_is_computed_once_with_small_features_bundled(
    spark, monkeypatch
):
    features, target = generate_interaction_data()
    bin_edges, target = [
        np.array([-1.0, 1.0]),
        np.linspace(-2, 2, 9),
        np.array([0.0]),
    ], np.rint(target)
    new_trees = [GrowingTree.seed()] * 8
    local_blocks = blocks.deal(
        make_training_df(spark, features, target),
        bin_edges,
        unit=1.0,
        n_blocks=1,
        saplings=new_trees,
    ).collect()
    with monkeypatch.context() as patcher:
        patcher.setattr(np, "add", add_spy := Mock(wraps=np.add))
        histograms = blocks.compute_histograms(local_blocks, new_trees, 0, np.inf)
    assert add_spy.at.call_count == 2
    bins = [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
    expected = [
        [
            np.hstack(
                [np.bincount(feature_bins, weights) for feature_bins in bins]
            ).tolist()
        ]
        for weights in (None, target)
    ]
    assert [
        blocks.SparseHistogram.total([histogram]).tolist() for histogram in histograms
    ] == [expected] * 8


def test_resumed_fit_does_not_traverse_each_saved_tree(spark):
    class NonTraversableTree(Tree):
        descend = None

    features, target = generate_interaction_data()
    stump = Tree(
        np.zeros(3, int),
        np.array([0.1, np.inf, np.inf]),
        np.array([1, 1, 2]),
        np.array([0.0, -2.0, 3.0]),
    )
    (block,) = blocks.deal(
        make_training_df(spark, features, target),
        [np.zeros(1)] * 3,
        1.0,
        1,
        [NonTraversableTree(*stump)],
    ).collect()
    assert sorted(block.residuals.repeat(block.copies)) == sorted(
        np.rint(target) - stump.predict(features)
    )


def test_rows_and_histograms_serialize_compactly_and_losslessly(spark):
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 7))
    target = rng.integers(0, 1 << 16, 20_000).astype(float)
    blocks_rdd = blocks.deal(
        make_training_df(spark, features, target),
        [np.linspace(0, 1, 31)] * 7,
        unit=1.0,
        n_blocks=2,
    )
    _, n_bytes = measure_shuffle_write(spark, blocks_rdd.count)
    assert 0 < n_bytes < 9 * len(target)
    assert sorted(
        np.hstack([block.residuals for block in blocks_rdd.collect()])
    ) == sorted(target)

    dense = (target + 1j * rng.integers(1, 300, len(target))).reshape(100, -1)
    assert (
        len(pickle.dumps(sparse := blocks.SparseHistogram.of(dense))) < 5 * dense.size
    )
    assert np.array_equal(
        blocks.SparseHistogram.total([sparse, blocks.SparseHistogram.of(0 * dense)]),
        [dense.imag, dense.real],
    )


def test_candidates_share_one_partitioning_and_match_standalone_fits(
    spark, monkeypatch
):
    training_df = make_training_df(spark, *generate_interaction_data())
    candidates = [
        TreeSettings(trees=3, depth=1),
        TreeSettings(trees=3, depth=2, learning_rate=0.1),
    ]
    expected = [
        trees_to_lists(boosting.fit_boosting(training_df, settings).finished)
        for settings in candidates
    ]
    monkeypatch.setattr(boosting, "deal", partition_spy := Mock(wraps=boosting.deal))
    assert [
        trees_to_lists(fit.finished)
        for fit in boosting.fit_boosting_candidates(training_df, candidates)
    ] == expected
    assert partition_spy.call_count == 1
    with pytest.raises(ValueError, match="same bins"):
        boosting.fit_boosting_candidates(
            training_df, [TreeSettings(), TreeSettings(bins=16)]
        )


def test_blocks_are_cached_deserialized_and_can_spill_to_disk(spark):
    jsc, storage_levels = spark.sparkContext._jsc, []
    existing_rdd_ids = set(jsc.getPersistentRDDs())

    def record_storage_levels(_):
        storage_levels.extend(
            rdd.getStorageLevel()
            for rdd_id, rdd in jsc.getPersistentRDDs().items()
            if rdd_id not in existing_rdd_ids
        )

    training_df = make_training_df(spark, *generate_interaction_data())
    boosting.fit_boosting(
        training_df,
        TreeSettings(trees=1, depth=1),
        boosting.ExecutionConfig(on_progress=record_storage_levels),
    )
    assert [(level.deserialized(), level.useDisk()) for level in storage_levels] == [
        (True, True)
    ]
