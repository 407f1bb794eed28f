"""Forecast evaluation. All splits are time-based, so no model is trained on the months it is tested on."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    element_at,
    explode,
    first,
    grouping,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from panelcast.config import ALL, DEFAULT_TREES, HOLDOUT_START, SERIES_KEY, TreeSettings
from panelcast.functions.amounts import zero_amount
from panelcast.functions.months import shift_month
from panelcast.models.boosted import (
    FEATURES,
    INCLUSIVE_MEAN,
    TRAILING_MEAN,
    BoostedTrees,
    feature_array,
    fit_candidate_models,
    fit_trees,
    forecast_with_trees,
    predict,
    split_by_time,
)
from panelcast.models.scoring import TreeScorer
from panelcast.operators.features import (
    MIN_FORECAST_MONTHS,
    lagged_revenue,
    build_lag_features,
    build_latest_state,
)
from panelcast.operators.panel import Panel
from panelcast.sources.tables import create_empty_df, ensure_min_partitions
from panelcast.workspace import run_concurrently

BACKTEST_ORIGINS = (date(2025, 12, 1), date(2026, 3, 1), date(2026, 6, 1))
VALIDATION_START = date(2025, 10, 1)

_ROWS_PER_SHUFFLE_GROUP = 20_000
_BACKTEST_SCHEMA = "origin date, branch string, product string, step int, date date, revenue double, naive double, forecast double"


def prediction_error(prediction_col: str) -> Column:
    """Return the signed error: prediction minus actual revenue."""
    return col(prediction_col).cast("double") - col("revenue").cast("double")


def mean_absolute_error(prediction_col: str) -> Column:
    """Return an aggregate expression for the mean absolute error of a prediction column."""
    return avg(F.abs(prediction_error(prediction_col)))


def summarize_errors(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    prediction_col: str = "prediction",
    baseline_col: str = "lag_1",
) -> DataFrame:
    """Compute ``n_test``, ``mae`` and ``baseline_mae`` for scored rows, overall or per group."""
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_test"),
        mean_absolute_error(prediction_col).alias("mae"),
        mean_absolute_error(baseline_col).alias("baseline_mae"),
    )


def compute_mean_absolute_change(features_df: DataFrame) -> float:
    """Compute the mean absolute month-over-month change, independent of row order. Requires at least one row."""
    total, n_rows = features_df.agg(
        F.sum(F.abs(col("revenue") - col("lag_1"))), count("*")
    ).first()
    return float(total) / n_rows


def compute_baseline_errors(panel: Panel, cutoff: date = HOLDOUT_START) -> DataFrame:
    """Compute the holdout errors of three naive baselines, per product and overall."""
    methods = {
        "last_month": col("lag_1"),
        "trailing_mean": col(TRAILING_MEAN),
        "last_year": coalesce(lagged_revenue(12), zero_amount()),
    }
    test_df = (
        build_lag_features(panel)
        .filter(col("index") >= panel.months.count_before(cutoff))
        .withColumns(methods)
    )

    def sum_errors(method: str) -> Column:
        error = prediction_error(method)
        return struct(
            lit(method).alias("method"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )

    by_product = test_df.groupBy("product").agg(
        count("*").alias("n"), array(*map(sum_errors, methods)).alias("sums")
    )
    return (
        by_product.select("product", "n", inline("sums"))
        .groupingSets([["method", "product"], ["method"]], "method", "product")
        .agg(
            when(grouping("product") == 0, "product").otherwise("total").alias("level"),
            F.sum("n").alias("n_rows"),
            (F.sum("absolute") / F.sum("n")).alias("mae"),
            sqrt(F.sum("squared") / F.sum("n")).alias("rmse"),
        )
        .select(
            "method",
            "level",
            coalesce("product", lit(ALL)).alias("product"),
            "n_rows",
            "mae",
            "rmse",
        )
    )


def compare_leakage_variants(
    encoded_panel: Panel,
    settings: TreeSettings = DEFAULT_TREES,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Compare the holdout error with and without target leakage in the rolling mean.

    Variants: as_reported is trained and scored with the inclusive mean; as_forecasting is the same
    model scored with the trailing mean, as it is at forecast time; leak_free uses the trailing mean
    throughout; baseline repeats the previous month's revenue.
    """
    train_df, test_df = split_by_time(encoded_panel, cutoff)
    leaky_model, leak_free_model, n_train = run_concurrently(
        train_df.sparkSession,
        partial(fit_trees, train_df, INCLUSIVE_MEAN, settings),
        partial(fit_trees, train_df, TRAILING_MEAN, settings),
        train_df.count,
    )
    variants = {
        "as_reported": (leaky_model, INCLUSIVE_MEAN),
        "as_forecasting": (leaky_model, TRAILING_MEAN),
        "leak_free": (leak_free_model, TRAILING_MEAN),
    }
    scored_df = test_df.withColumn("baseline", col("lag_1"))
    for name, (model, mean_col) in variants.items():
        scored_df = predict(
            model, feature_array(mean_col), scored_df
        ).withColumnRenamed("prediction", name)
    variant_names = [*variants, "baseline"]
    errors_df = scored_df.agg(
        lit(n_train).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        mean_absolute_error("baseline").alias("baseline_mae"),
        *(mean_absolute_error(name).alias(name) for name in variant_names),
    )
    by_variant = errors_df.unpivot(
        ["n_train", "n_test", "baseline_mae"], variant_names, "variant", "mae"
    )
    return by_variant.select("variant", "n_train", "n_test", "mae", "baseline_mae")


def compute_learning_curve(
    model: BoostedTrees,
    train_df: DataFrame,
    test_df: DataFrame,
    mean_col: str = INCLUSIVE_MEAN,
) -> DataFrame:
    """Compute the errors after each boosting iteration (``n_trees``), to show how many trees are worth training.

    ``train_rmse`` and ``test_mae`` use ``mean_col``, the rolling mean used in training; ``forecasting_mae``
    uses the trailing mean. ``n_train``, ``n_test`` and ``baseline_mae`` are the same in every row.
    """
    n_train, (n_test, baseline_mae) = run_concurrently(
        train_df.sparkSession,
        train_df.count,
        test_df.agg(count("*"), mean_absolute_error("lag_1")).first,
    )
    loss_dfs = [
        _compute_staged_losses(model, train_df, mean_col, power=2).withColumnRenamed(
            "loss", "train"
        ),
        _compute_staged_losses(model, test_df, mean_col, power=1).withColumnRenamed(
            "loss", "test"
        ),
        _compute_staged_losses(
            model, test_df, TRAILING_MEAN, power=1
        ).withColumnRenamed("loss", "forecasting"),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), loss_dfs
    )
    return combined_df.groupBy("n_trees").agg(
        lit(n_train).cast("bigint").alias("n_train"),
        lit(n_test).cast("bigint").alias("n_test"),
        sqrt(F.sum("train") / n_train).alias("train_rmse"),
        (F.sum("test") / n_test).alias("test_mae"),
        (F.sum("forecasting") / n_test).alias("forecasting_mae"),
        lit(baseline_mae).alias("baseline_mae"),
    )


def _compute_staged_losses(
    model: BoostedTrees, df: DataFrame, mean_col: str, power: int
) -> DataFrame:
    """Compute ``loss``, the sum of ``abs(error) ** power``, for each Arrow batch and value of ``n_trees``."""
    scorer = TreeScorer.of(model.members)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            residuals = batch["revenue"].to_numpy().copy()
            losses = np.empty(len(scorer.trees))
            for tree_index, tree_prediction in enumerate(scorer.addends(matrix)):
                residuals -= tree_prediction
                losses[tree_index] = (np.abs(residuals) ** power).sum()
            yield pa.record_batch(
                {"n_trees": np.arange(len(losses), dtype=np.int32) + 1, "loss": losses}
            )

    examples_df = df.select(
        feature_array(mean_col).alias("features"), col("revenue").cast("double")
    )
    return examples_df.mapInArrow(score_batches, "n_trees int, loss double")


def backtest(
    encoded_panel: Panel,
    settings: TreeSettings = DEFAULT_TREES,
    origins: Sequence[date] = BACKTEST_ORIGINS,
    horizon: int = 3,
) -> DataFrame:
    """Run a rolling-origin backtest: train and forecast as of each origin, and pair forecasts with actuals.

    ``naive`` carries the origin's revenue forward. Origins with too little history are skipped.
    """
    months = encoded_panel.months
    spark = encoded_panel.series.sparkSession

    def backtest_origin(origin: date) -> DataFrame:
        origin_index = months.index_of(origin)
        actuals = F.slice("history", origin_index + 1, horizon + 1).cast(
            "array<double>"
        )
        train_panel = encoded_panel.with_series(
            encoded_panel.series.withColumn("outcome", actuals)
        ).up_to(origin)
        model = fit_trees(build_lag_features(train_panel), TRAILING_MEAN, settings)
        forecasts_df = forecast_with_trees(
            model,
            build_latest_state(train_panel),
            min(horizon, months.length - 1 - origin_index),
        )
        return forecasts_df.select(
            lit(origin).alias("origin"),
            *SERIES_KEY,
            "step",
            "date",
            col("outcome")[col("step")].alias("revenue"),
            col("outcome")[0].alias("naive"),
            "forecast",
        )

    valid_origins = [
        origin
        for origin in origins
        if MIN_FORECAST_MONTHS <= months.index_of(origin) + 1 < months.length
    ]
    result_dfs = run_concurrently(
        spark, *(partial(backtest_origin, origin) for origin in valid_origins)
    )
    return reduce(
        DataFrame.unionByName, result_dfs, create_empty_df(spark, _BACKTEST_SCHEMA)
    )


def tune_hyperparameters(
    encoded_panel: Panel,
    settings: TreeSettings = DEFAULT_TREES,
    depths: Sequence[int] = (4, 8),
    learning_rates: Sequence[float] = (0.05, 0.1),
    validation_start: date = VALIDATION_START,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Grid-search depth and learning rate, validating on the last training months, and flag the best as ``chosen``."""
    train_df, validation_df = split_by_time(
        encoded_panel.up_to(shift_month(cutoff, -1)), validation_start
    )
    candidates = [
        replace(settings, depth=depth, learning_rate=rate)
        for depth in depths
        for rate in learning_rates
    ]
    models = fit_candidate_models(train_df, TRAILING_MEAN, candidates)
    results = []
    for index, (candidate, model) in enumerate(zip(candidates, models)):
        prediction_col = f"candidate_{index}"
        validation_df = predict(
            model, feature_array(TRAILING_MEAN), validation_df
        ).withColumnRenamed("prediction", prediction_col)
        results.append(
            struct(
                mean_absolute_error(prediction_col).alias("mae"),
                lit(candidate.depth).alias("max_depth"),
                lit(candidate.learning_rate).alias("learning_rate"),
            )
        )
    scores_df = validation_df.agg(
        count("*").alias("n_validation"),
        mean_absolute_error("lag_1").alias("baseline_mae"),
        array(*results).alias("results"),
    )
    return scores_df.select(
        "*", posexplode(sort_array("results")).alias("rank", "result")
    ).select(
        "result.max_depth",
        "result.learning_rate",
        lit(models[0].n_rows).cast("bigint").alias("n_fit"),
        "n_validation",
        "result.mae",
        "baseline_mae",
        (col("rank") == 0).alias("chosen"),
    )


def compute_permutation_importance(
    model: BoostedTrees, test_df: DataFrame, mean_col: str, seed: int = 0
) -> DataFrame:
    """Compute the increase in test error when each feature's values are permuted across rows.

    Rows are bucketed and ordered by a hash, and each takes the value of the next row in its bucket,
    wrapping around at the end. This gives a random permutation of all rows with a single shuffle,
    and is deterministic across task retries.
    """
    n_buckets = max(1, math.ceil(test_df.count() / _ROWS_PER_SHUFFLE_GROUP))
    row_hash = xxhash64(*SERIES_KEY, "date", lit(seed))
    bucket_window = Window.partitionBy(pmod("draw", lit(n_buckets))).orderBy("draw")
    first_in_bucket = first("own").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    hashed_df = test_df.select(
        col("revenue").cast("double"),
        row_hash.alias("draw"),
        feature_array(mean_col).alias("own"),
    )
    permuted_df = ensure_min_partitions(
        hashed_df.withColumn(
            "dealt", coalesce(lead("own").over(bucket_window), first_in_bucket)
        ),
        "draw",
    )

    position = col("position")
    permuted_features = array(
        *(
            when(position == index + 1, col("dealt")[index]).otherwise(
                col("own")[index]
            )
            for index in range(len(FEATURES))
        )
    )
    trials_df = (
        predict(model, col("own"), permuted_df)
        .withColumnRenamed("prediction", "undisturbed")
        .withColumn("position", explode(sequence(lit(1), lit(len(FEATURES)))))
    )
    error_increase = F.abs(prediction_error("prediction")) - F.abs(
        prediction_error("undisturbed")
    )
    by_feature = (
        predict(model, permuted_features, trials_df)
        .groupBy(position)
        .agg(
            count("*").alias("n_test"),
            mean_absolute_error("undisturbed").alias("mae"),
            avg(error_increase).alias("importance"),
        )
    )
    return by_feature.select(
        element_at(lit(list(FEATURES)), position).alias("feature"), "*"
    )
