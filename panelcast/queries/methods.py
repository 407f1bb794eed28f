"""Alternative forecasting methods, used as baselines and for series that the global model fits poorly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import HORIZON, LEAK_FREE_TREES, PANEL_KEY, TreeSettings
from panelcast.models import grouped, intervals, irregular, reconciliation, smoothing
from panelcast.models.evaluation import summarize_errors
from panelcast.operators import offices, revenue, sparsity
from panelcast.plans.outputs import Outputs
from panelcast.queries.inputs import load_encoded_panel, load_panel
from panelcast.sources.tables import read_exports
from panelcast.workspace import checkpointed


def recursive_mean_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast with a recursive three-month moving average, as a baseline and fallback."""
    return smoothing.forecast_moving_average(load_panel(spark, data_dir), horizon)


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with simple exponential smoothing, using the best-fitting smoothing factor for each series."""
    return smoothing.forecast_simple_smoothing(load_panel(spark, data_dir))


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast expected monthly revenue for sparse series from the size of and interval between non-zero values."""
    return smoothing.forecast_intermittent(
        sparsity.profile_sparsity(load_panel(spark, data_dir))
    )


def seasonal_smoothing_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each series from its smoothed level, trend and annual seasonality."""
    return smoothing.forecast_seasonal(load_panel(spark, data_dir), horizon)


def _evaluate_group_models(
    group: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    holdout_df = grouped.predict_holdout_per_group(
        load_panel(spark, data_dir).checkpointed(), group
    )
    scored_df = checkpointed(
        holdout_df.select(*PANEL_KEY, "revenue", "prediction", "fitted", "lag_1")
    )
    Outputs(spark, output_dir).report(
        f"errors_per_{group}", summarize_errors(scored_df, [group])
    )
    return scored_df.drop("lag_1")


def per_product_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the holdout set with one regression per product and write a report of each model's errors."""
    return _evaluate_group_models("product", spark, data_dir, output_dir)


def per_branch_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the holdout set with one regression per branch and write a report of each model's errors."""
    return _evaluate_group_models("branch", spark, data_dir, output_dir)


def hybrid_forecast(
    spark: SparkSession, data_dir: str, settings: TreeSettings = LEAK_FREE_TREES
) -> DataFrame:
    """Forecast sparse series with smoothing, empty series as zero, and the rest with the global tree model."""
    return irregular.forecast_hybrid(load_encoded_panel(spark, data_dir), settings)


def sparse_occurrence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a sparse series has revenue in each holdout month."""
    return irregular.predict_occurrence_probabilities(load_panel(spark, data_dir))


def spike_robust_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = LEAK_FREE_TREES
) -> DataFrame:
    """Predict the holdout set with a tree model trained on spike-capped data."""
    return irregular.predict_with_capped_spikes(
        load_encoded_panel(spark, data_dir), settings
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-month-ahead predictions with 80% prediction intervals."""
    return intervals.compute_prediction_intervals(
        load_panel(spark, data_dir).checkpointed()
    )


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast new series from the early history of other series."""
    return irregular.forecast_cold_start(load_panel(spark, data_dir))


def reconciled_office_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Return hierarchically reconciled forecasts for branches, parent offices, regions and the total."""
    branch_panel = offices.build_branch_panel(
        revenue.extract_booked_cells(read_exports(spark, data_dir))
    )
    return reconciliation.reconcile(
        reconciliation.compute_base_forecasts(branch_panel, horizon)
    )
