"""Recursive forecasting: predict a month, feed the prediction back as the newest lag, and repeat.

All series are forecast together. Each step adds a projection over one row per series, so no shuffle
is needed for any horizon.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    lit,
    month,
    posexplode_outer,
    struct,
    when,
)

from panelcast.config import HORIZON
from panelcast.functions.amounts import exact_mean
from panelcast.operators.features import LAG_COLUMNS
from panelcast.workspace import checkpointed

FORECAST_COLUMNS = ("date", "branch", "product", "forecast")

# The query plan grows with every step, so checkpoint at this interval to truncate the lineage.
STEPS_PER_PLAN = 12

# Adds a ``prediction`` column to a DataFrame with ``month``, the lag columns and ``trailing_mean_3``.
Predictor = Callable[[DataFrame], DataFrame]


def predict_trailing_mean(rows: DataFrame) -> DataFrame:
    """Predict the mean of the previous three months. This baseline needs no trained model."""
    return rows.withColumn("prediction", col("trailing_mean_3"))


def forecast_recursively(
    state_df: DataFrame, predict: Predictor, horizon: int = HORIZON
) -> DataFrame:
    """Forecast ``horizon`` months from each series' latest state.

    Returns the output of :func:`explode_forecasts`, which is empty if ``horizon`` is zero or less.
    """
    state_columns = ["state", "last_date", "first_mean"]
    # Column names for the last three actuals, oldest first, followed by the forecasts so far.
    value_columns = [f"value_{index}" for index in range(len(LAG_COLUMNS))]
    actuals = {
        name: col(lag).cast("double")
        for lag, name in zip(reversed(LAG_COLUMNS), value_columns)
    }
    df = state_df.withColumns(
        {
            "state": struct(*state_df.columns),
            "first_mean": col("trailing_mean_3"),
            **actuals,
        }
    )
    passthrough_columns = state_df.drop(
        "last_date", "next_date", "month", *LAG_COLUMNS, "trailing_mean_3"
    ).columns
    for step in range(1, horizon + 1):
        features = _features(
            lit(step),
            [col(name) for name in reversed(value_columns[-len(LAG_COLUMNS) :])],
        )
        forecast_column = f"value_{len(value_columns)}"
        df = predict(df.withColumns(features)).select(
            *state_columns,
            *passthrough_columns,
            *value_columns,
            col("prediction").alias(forecast_column),
        )
        value_columns.append(forecast_column)
        if step % STEPS_PER_PLAN == 0 and step < horizon:
            df = checkpointed(df)
    return explode_forecasts(
        df.select(
            "state.*",
            array(*value_columns[len(LAG_COLUMNS) :])
            .cast("array<double>")
            .alias("forecasts"),
        )
    )


def explode_forecasts(state_df: DataFrame) -> DataFrame:
    """Explode the ``forecasts`` array on each series' latest state into one row per month.

    Returns the state's own columns and, per month, ``step``, ``date``, the features used for the
    prediction, and the ``forecast``, which is neither clipped nor rounded.
    """
    passthrough_columns = state_df.drop(
        "next_date", "month", *LAG_COLUMNS, "trailing_mean_3", "forecasts"
    ).columns
    values = concat(array(*reversed(LAG_COLUMNS)).cast("array<double>"), "forecasts")
    step, offset = col("step"), col("offset")
    lags = [col("path")[offset - lag] for lag in range(1, len(LAG_COLUMNS) + 1)]
    return (
        state_df.select(
            *passthrough_columns,
            col("trailing_mean_3").alias("first_mean"),
            values.alias("path"),
        )
        .select("*", posexplode_outer("path").alias("offset", "forecast"))
        .filter(offset >= len(LAG_COLUMNS))
        .withColumn("step", offset - len(LAG_COLUMNS) + 1)
        .withColumns({**_features(step, lags), "date": add_months("last_date", step)})
        .drop("path", "offset", "first_mean")
    )


def _features(step: Column, lags: list[Column]) -> dict[str, Column]:
    return {
        **dict(zip(LAG_COLUMNS, lags)),
        "month": month(add_months("last_date", step)),
        # Step 1 reuses the initial mean, which was computed from exact amounts rather than doubles.
        "trailing_mean_3": when(step > 1, exact_mean(*lags)).otherwise(
            col("first_mean")
        ),
    }
