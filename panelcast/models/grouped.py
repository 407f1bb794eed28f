"""Fit a separate ridge regression for each product or branch.

A group's rows are never collected into a single task. A regular aggregation reduces them to the
sufficient statistics for least squares, and each group is solved from those few values.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    cos,
    count_if,
    greatest,
    least,
    lit,
    pandas_udf,
    sin,
    try_divide,
    zeroifnull,
)

from panelcast.config import HOLDOUT_START
from panelcast.functions.amounts import cast_decimals_to_double
from panelcast.operators.features import LAG_COLUMNS, build_lag_features
from panelcast.operators.joins import LookupTable
from panelcast.operators.panel import Panel

# The regressors and the prior coefficients that small groups shrink towards: the simple mean of
# the three lags. Sorting the lags lets a model downweight a spike whichever lag it appears in.
PRIOR_COEFFICIENTS = {
    "lowest": 1 / 3,
    "middle": 1 / 3,
    "highest": 1 / 3,
    "latest": 0.0,
    "season_sine": 0.0,
    "season_cosine": 0.0,
}

# Strength of the prior, as an equivalent number of average rows.
PRIOR_ROWS = 10

# The training target is clipped to this multiple of the row's largest absolute lag.
TARGET_LIMIT = 2


def add_regressors(panel: Panel) -> DataFrame:
    """Build the lag features as doubles and add the regressors. No regressor uses the current month's revenue."""
    lag_1, lag_2, lag_3 = map(col, LAG_COLUMNS)
    median_lag = greatest(least(lag_1, lag_2), least(greatest(lag_1, lag_2), lag_3))
    angle = col("month") * (2 * math.pi / 12)
    return cast_decimals_to_double(build_lag_features(panel)).withColumns(
        {
            "lowest": least(*LAG_COLUMNS),
            "middle": median_lag,
            "highest": greatest(*LAG_COLUMNS),
            "latest": lag_1,
            "season_sine": median_lag * sin(angle),
            "season_cosine": median_lag * cos(angle),
        }
    )


def fit_per_group(train_df: DataFrame, group_col: str) -> DataFrame:
    """Fit ridge ``coefficients`` for each group that has a training row with nonzero revenue."""
    # Errors scale with a series' level, so weight each row by the inverse of its largest absolute lag.
    # Clip the target relative to that level so that a single spike cannot distort a small group's fit.
    level = greatest(-col("lowest"), "highest")
    weight = zeroifnull(try_divide(lit(1.0), level))
    target = greatest(least("revenue", TARGET_LIMIT * level), -TARGET_LIMIT * level)
    terms = [*PRIOR_COEFFICIENTS, "target"]
    sums = [
        F.sum(col("weight") * col(terms[row]) * col(terms[column]))
        for row, column in zip(*np.triu_indices(len(terms)))
    ]
    stats_df = (
        train_df.withColumns({"weight": weight, "target": target})
        .groupBy(group_col)
        .agg(
            array(*sums).alias("sums"),
            count_if(col("weight") > 0).alias("n_rows"),
            bool_or(col("revenue") != 0).alias("has_revenue"),
        )
    )
    solve_udf = pandas_udf(_solve_ridge, "array<double>")
    return stats_df.where("has_revenue").select(
        group_col, solve_udf("sums", "n_rows").alias("coefficients")
    )


def _solve_ridge(sums: pd.Series, n_rows: pd.Series) -> pd.Series:
    """Solve the ridge systems for a batch of groups; ``sums`` holds the upper triangle of each moment matrix."""
    n_features = len(PRIOR_COEFFICIENTS)
    prior = np.array(list(PRIOR_COEFFICIENTS.values()))
    moments = np.zeros((len(sums), n_features + 1, n_features + 1))
    rows, columns = np.triu_indices(n_features + 1)
    moments[:, rows, columns] = moments[:, columns, rows] = np.stack(sums.to_numpy())
    gram = moments[:, :n_features, :n_features]
    rhs = moments[:, :n_features, n_features]

    penalty = (
        PRIOR_ROWS
        * np.trace(gram, axis1=1, axis2=2)
        / (n_features * np.maximum(n_rows.to_numpy(), 1))
    )
    penalty = np.where(penalty > 0, penalty, 1.0)[:, None]
    coefficients = np.linalg.solve(
        gram + penalty[:, :, None] * np.eye(n_features),
        (rhs + penalty * prior)[:, :, None],
    )
    return pd.Series(list(coefficients[:, :, 0]))


def predict_per_group(
    panel: Panel, group_col: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Fit one model per ``group_col`` (branch or product) before ``cutoff``, and predict every month with lag features.

    Adds ``prediction``, ``fitted`` and ``held_out``. Groups without a model fall back to the previous month's revenue.
    """
    is_holdout = col("index") >= panel.months.count_before(cutoff)
    models_df = fit_per_group(add_regressors(panel).where(~is_holdout), group_col)
    # Products are low-cardinality hot keys, so join them as a lookup table; branches are numerous and small.
    models_df = LookupTable.of(models_df).frame if group_col == "product" else models_df

    coefficients = col("coefficients")
    linear_prediction = sum(
        (
            coefficients[index] * col(name)
            for index, name in enumerate(PRIOR_COEFFICIENTS)
        ),
        lit(0.0),
    )
    return add_regressors(
        panel.with_series(panel.series.join(models_df, group_col, "left"))
    ).withColumns(
        {
            "prediction": coalesce(linear_prediction, "lag_1"),
            "fitted": coefficients.isNotNull(),
            "held_out": is_holdout,
        }
    )


def predict_holdout_per_group(
    panel: Panel, group_col: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return only the holdout rows of :func:`predict_per_group`."""
    return predict_per_group(panel, group_col, cutoff).where("held_out")
