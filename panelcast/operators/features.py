"""Lag, rolling and calendar features of the panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, month, year

from panelcast.config import PANEL_KEY, SERIES_KEY
from panelcast.functions.amounts import exact_mean, zero_amount
from panelcast.operators.panel import Panel

LAG_COLUMNS = ("lag_1", "lag_2", "lag_3")
FEATURE_TABLE_COLUMNS = (
    *PANEL_KEY,
    "revenue",
    *LAG_COLUMNS,
    "rolling_mean_3",
    "month",
    "year",
)

# A series is forecast only if each of its last three months has a full set of lags.
MIN_FORECAST_MONTHS = 2 * len(LAG_COLUMNS)


def lagged_revenue(lag: int) -> Column:
    """Return the revenue ``lag`` months before a :meth:`Panel.by_month` row, or null if that precedes the panel."""
    return get("history", col("index") - lag)


def trailing_mean() -> Column:
    """Return the mean of the three lags, a rolling mean that excludes the current month."""
    return exact_mean(*map(col, LAG_COLUMNS))


def select_series_with_features(panel: Panel) -> DataFrame:
    """Return the ``branch`` and ``product`` of the series that have rows in the feature table."""
    return panel.series.filter(lit(panel.months.length > len(LAG_COLUMNS))).select(
        *SERIES_KEY
    )


def build_lag_features(panel: Panel) -> DataFrame:
    """Return the series columns and all features for every month that has three preceding months.

    ``rolling_mean_3`` includes the current month's revenue; ``trailing_mean_3`` does not.
    """
    lag_features = {
        name: lagged_revenue(lag) for lag, name in enumerate(LAG_COLUMNS, start=1)
    }
    derived_features = {
        "rolling_mean_3": exact_mean(col("revenue"), col("lag_1"), col("lag_2")),
        "trailing_mean_3": trailing_mean(),
        "month": month("date"),
        "year": year("date"),
    }
    return (
        panel.by_month(skip=len(LAG_COLUMNS))
        .withColumns(lag_features)
        .withColumns(derived_features)
    )


def build_feature_table(panel: Panel) -> DataFrame:
    """Return revenue with three lags, a rolling mean and calendar fields, dropping each series' first three months."""
    return build_lag_features(panel).select(*FEATURE_TABLE_COLUMNS)


def build_latest_state(
    panel: Panel, min_months: int = MIN_FORECAST_MONTHS
) -> DataFrame:
    """Return each series' features for the first month after the panel, or no rows if the panel is too short."""
    months = panel.months
    next_month = months.month(months.length)
    passthrough_cols = [
        name for name in panel.series.columns if name not in (*SERIES_KEY, "history")
    ]
    return (
        panel.series.filter(lit(months.length >= min_months))
        .select(
            *SERIES_KEY,
            *passthrough_cols,
            lit(months.last).alias("last_date"),
            lit(next_month).alias("next_date"),
            lit(next_month.month).alias("month"),
            *(
                coalesce(get("history", months.length - lag), zero_amount()).alias(name)
                for lag, name in enumerate(LAG_COLUMNS, start=1)
            ),
        )
        .withColumn("trailing_mean_3", trailing_mean())
    )
