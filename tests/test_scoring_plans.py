"""Tests for how often, and in what format, rows are transferred between Spark and the model during scoring."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from panelcast.config import TreeSettings
from panelcast.models import boosted
from panelcast.models.codes import encode_panel
from panelcast.models.trees import Tree
from panelcast.operators.features import build_latest_state
from panelcast.operators.panel import Panel
from tests.plans import get_query_plan
from tests.samples import make_panel

SINGLE_TREE_SETTINGS = TreeSettings(trees=1, depth=2)


@pytest.fixture(scope="module")
def panel(spark) -> Panel:
    amounts = np.random.default_rng(0).lognormal(size=(40, 8)).round(2)
    return make_panel(
        spark, {f"KC {i}": row for i, row in enumerate(amounts.tolist())}
    ).checkpointed()


def test_features_are_passed_to_model_as_scalar_columns(spark):
    stump = Tree(
        np.array([6, 0, 0]),
        np.array([7.5, np.inf, np.inf]),
        np.array([1, 1, 2]),
        np.array([0.0, -2.0, 3.0]),
    )
    features_df = spark.range(4).selectExpr(
        *(f"id + {i} AS {name}" for i, name in enumerate(boosted.FEATURES))
    )
    model = boosted.BoostedTrees((stump,), 4, date(2025, 1, 1), 1)
    scored_df = boosted.predict(
        model, boosted.feature_array(boosted.INCLUSIVE_MEAN), features_df
    )
    assert "array(" not in get_query_plan(scored_df)
    assert [row.prediction for row in scored_df.collect()] == [-2, -2, 3, 3]


def test_forecast_partition_count_rounds_up_to_multiple_of_cores(spark, panel):
    n_cores = spark.sparkContext.defaultParallelism
    leaf = Tree(*map(np.array, ([0], [np.inf], [0], [2.0])))
    state_df = build_latest_state(encode_panel(panel)[0]).repartition(n_cores + 1)
    paths_df = boosted.forecast_paths(
        boosted.BoostedTrees((leaf,), 4, date(2025, 1, 1), 1), state_df, 2
    )
    assert paths_df.rdd.getNumPartitions() == 2 * n_cores
    assert [row.forecasts for row in paths_df.collect()] == [[2, 2]] * 40
