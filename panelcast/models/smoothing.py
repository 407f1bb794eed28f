"""Univariate forecasts, computed from each series' own history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, explode, lit

from panelcast.config import HORIZON, SERIES_KEY
from panelcast.functions.series import to_double_array, bind_once, integers
from panelcast.functions.smoothing import (
    MIN_SEASONAL_MONTHS,
    fit_level,
    fit_occurrences,
    fit_seasons,
    seasonal_value,
)
from panelcast.models.recursion import (
    FORECAST_COLUMNS,
    predict_trailing_mean,
    forecast_recursively,
)
from panelcast.operators import sparsity
from panelcast.operators.features import build_latest_state
from panelcast.operators.filtering import filter_without_pushdown
from panelcast.operators.panel import Panel


def expand_forecast_horizon(panel: Panel, horizon: int) -> DataFrame:
    """Expand each series to one row per ``step`` and ``date`` for the ``horizon`` months after the panel ends."""
    steps_df = panel.series.withColumn("step", explode(integers(1, horizon + 1)))
    return steps_df.withColumn("date", add_months(lit(panel.months.last), col("step")))


def forecast_moving_average(panel: Panel, horizon: int = HORIZON) -> DataFrame:
    """Forecast each month as the mean of the previous three, including earlier forecasts."""
    return forecast_recursively(
        build_latest_state(panel), predict_trailing_mean, horizon
    ).select(*FORECAST_COLUMNS, "step")


def forecast_simple_smoothing(panel: Panel) -> DataFrame:
    """Apply simple exponential smoothing with each series' best ``alpha``. The forecast is flat for all later months."""
    fitted_df = panel.series.withColumn(
        "fit", bind_once(to_double_array(col("history")), fit_level)
    )
    next_month = lit(panel.months.month(panel.months.length))
    forecast = col("fit.level").alias("forecast")
    return fitted_df.select(
        *SERIES_KEY, next_month.alias("date"), "fit.alpha", "fit.sse", forecast
    )


def forecast_intermittent(profile_df: DataFrame) -> DataFrame:
    """Forecast sparse series with Croston's method: smoothed size divided by smoothed interval between active months."""
    sparse_df = filter_without_pushdown(
        profile_df, col("pattern").isin(*sparsity.SPARSE_PATTERNS)
    )
    size = col("fit.size")
    interval = col("fit.interval")
    return sparse_df.withColumn(
        "fit", bind_once(to_double_array(col("history")), fit_occurrences)
    ).select(
        *SERIES_KEY,
        size.alias("smoothed_size"),
        interval.alias("smoothed_interval"),
        (size / interval).alias("forecast"),
    )


def forecast_seasonal(panel: Panel, horizon: int = HORIZON) -> DataFrame:
    """Extrapolate each series' smoothed level, trend and yearly seasonality. Empty with under two years of history."""
    series_df = panel.series.filter(lit(panel.months.length >= MIN_SEASONAL_MONTHS))
    fitted_panel = panel.with_series(
        series_df.select(
            *SERIES_KEY,
            bind_once(to_double_array(col("history")), fit_seasons).alias("fit"),
        )
    )
    forecasts_df = expand_forecast_horizon(fitted_panel, horizon).withColumn(
        "forecast", seasonal_value(col("fit"), col("step"))
    )
    return forecasts_df.select(*FORECAST_COLUMNS, "step")
