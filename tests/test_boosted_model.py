"""Tests for the global boosted model: persistence, forecasting, feature importance and holdout evaluation."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform, when

from panelcast.config import TreeSettings
from panelcast.functions.amounts import MONEY_TYPE
from panelcast.models import boosted, evaluation
from panelcast.models.boosted import INCLUSIVE_MEAN, TRAILING_MEAN, SavedModel
from panelcast.models.codes import encode_panel
from panelcast.models.explain import EFFECT_FEATURES
from tests.samples import make_panel, collect_sorted_rows

FEW_TREES_SETTINGS = TreeSettings(trees=3, depth=6)
SINGLE_TREE_SETTINGS = TreeSettings(trees=1, depth=3, min_leaf_rows=1)


@pytest.fixture(scope="module")
def encoded(medium_panel):
    return encode_panel(medium_panel)[0]


def test_reloaded_model_gives_same_predictions(spark, tmp_path):
    series = {
        f"KC {size}": [size * (month % 4) for month in range(26)] for size in range(9)
    }
    panel, codes = encode_panel(make_panel(spark, series))
    train_df, test_df = boosted.split_by_time(panel)
    trees = boosted.fit_trees(train_df, INCLUSIVE_MEAN, TreeSettings(trees=2, depth=3))
    reloaded = SavedModel.save(trees, codes, str(tmp_path))
    features = boosted.feature_array(INCLUSIVE_MEAN)
    before_df, after_df = (
        boosted.predict(ensemble, features, test_df)
        for ensemble in (trees, reloaded.trees)
    )
    assert collect_sorted_rows(before_df) == collect_sorted_rows(after_df)
    assert collect_sorted_rows(reloaded.codes.table) == collect_sorted_rows(codes.table)


def test_target_leakage_understates_error(encoded):
    errors = dict(
        evaluation.compare_leakage_variants(encoded, FEW_TREES_SETTINGS)
        .select("variant", "mae")
        .collect()
    )
    assert errors["as_reported"] < errors["leak_free"] < errors["baseline"]
    assert errors["as_reported"] < errors["as_forecasting"]


def test_outlier_series_does_not_degrade_other_predictions(encoded):
    is_outlier = (col("branch_enc") == 50) & (col("product") == "POSPAY MERCHANT")
    scaled = transform(
        "history", lambda amount: ((amount + 1) * 10_000).cast(MONEY_TYPE)
    )
    series_df = encoded.series.withColumn(
        "history", when(is_outlier, scaled).otherwise(col("history"))
    )
    train_df, test_df = boosted.split_by_time(encoded.with_series(series_df))
    trees = boosted.fit_trees(train_df, TRAILING_MEAN, FEW_TREES_SETTINGS)
    scored_df = boosted.predict(trees, boosted.feature_array(TRAILING_MEAN), test_df)
    inlier_metrics = evaluation.summarize_errors(scored_df.where(~is_outlier)).first()
    assert inlier_metrics.mae < 0.8 * inlier_metrics.baseline_mae
    assert scored_df.where(is_outlier).agg(F.min("prediction")).first()[0] > 5_000


def test_backtest_beats_naive_forecast(encoded):
    results = evaluation.backtest(encoded, FEW_TREES_SETTINGS).toPandas()
    assert len(results) == 3 * 3 * encoded.series.count()
    assert (results.forecast - results.revenue).abs().mean() < (
        results.naive - results.revenue
    ).abs().mean()


def test_backtest_does_not_leak_future_data(spark):
    def run_backtest(future: list[int]) -> list[tuple]:
        panel = make_panel(
            spark,
            {
                f"KC {size}": [size, 2, 3 * size, 1, size, 5, size, *future]
                for size in range(4)
            },
        )
        origins = [date(2024, 5, 1), date(2024, 7, 1), date(2024, 9, 1)]
        return collect_sorted_rows(
            evaluation.backtest(
                encode_panel(panel)[0], SINGLE_TREE_SETTINGS, origins
            ).drop("revenue")
        )

    baseline = run_backtest([1, 1])
    assert {(row[0], row[3]) for row in baseline} == {
        (date(2024, 7, 1), 1),
        (date(2024, 7, 1), 2),
    }
    assert run_backtest([500, -500]) == baseline


def test_tuning_selects_lowest_validation_error(encoded):
    candidates = evaluation.tune_hyperparameters(
        encoded, TreeSettings(trees=2)
    ).collect()
    (chosen,) = (row for row in candidates if row.chosen)
    assert (
        len(candidates) == 4
        and chosen.mae == min(row.mae for row in candidates) < chosen.baseline_mae
    )
    assert (chosen.n_fit, chosen.n_validation) == (
        18 * encoded.series.count(),
        3 * encoded.series.count(),
    )


def test_unused_features_have_zero_importance(encoded):
    train_df, test_df = boosted.split_by_time(encoded)
    stump = boosted.fit_trees(train_df, INCLUSIVE_MEAN, TreeSettings(trees=1, depth=1))
    importance_df = evaluation.compute_permutation_importance(
        stump, test_df, INCLUSIVE_MEAN
    )
    importances = dict(importance_df.select("feature", "importance").collect())
    assert importances.pop("rolling_mean_3") > 0.1
    assert importances == dict.fromkeys(boosted.FEATURES[:-1], 0)
