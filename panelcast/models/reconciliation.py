"""Hierarchical forecast reconciliation, so that forecasts add up from branches to the total.

Each node first gets an independent base forecast. The reconciled forecasts are the coherent forecasts
that minimize the precision-weighted squared difference from those. On a tree, this least-squares problem
is solved exactly by a bottom-up and a top-down pass (Hay et al., 2010), using an aggregation and a join per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from panelcast.config import HORIZON
from panelcast.functions.series import to_double_array, bind_once
from panelcast.functions.smoothing import (
    MIN_SEASONAL_MONTHS,
    SEASON_LENGTH,
    fit_level,
    fit_seasons,
    seasonal_value,
)
from panelcast.models.smoothing import expand_forecast_horizon
from panelcast.operators.offices import (
    BRANCH_DEPTH,
    HIERARCHY_COLUMNS,
    level_name,
    aggregate_node_months,
)
from panelcast.operators.panel import Panel, build_histories
from panelcast.workspace import checkpointed

# Avoids division by zero in the weights when a node's history is fitted perfectly.
_MIN_VARIANCE = 1e-12


def compute_base_forecasts(branch_panel: Panel, horizon: int = HORIZON) -> DataFrame:
    """Compute each node's ``base_forecast`` from its own history, and the ``variance`` of its one-step errors.

    Simple and seasonal smoothing are combined by inverse-variance weighting of their in-sample errors.
    """
    months = branch_panel.months
    node_key = ["depth", *HIERARCHY_COLUMNS]
    ancestors_df = build_histories(
        aggregate_node_months(branch_panel).filter(col("depth") < BRANCH_DEPTH),
        node_key,
        months,
    )
    nodes_df = branch_panel.series.withColumn("depth", lit(BRANCH_DEPTH)).unionByName(
        ancestors_df
    )

    values = to_double_array(col("history"))
    simple = col("simple")
    seasonal = col("seasonal")
    fit_columns = [bind_once(values, fit_level).alias("simple")]
    variance = simple["sse"] / max(months.length - 1, 1) + _MIN_VARIANCE
    forecast = simple["level"]
    if months.length >= MIN_SEASONAL_MONTHS:
        fit_columns.append(bind_once(values, fit_seasons).alias("seasonal"))
        seasonal_variance = (
            seasonal["sse"] / (months.length - SEASON_LENGTH) + _MIN_VARIANCE
        )
        seasonal_weight = variance / (variance + seasonal_variance)
        forecast = forecast + seasonal_weight * (
            seasonal_value(seasonal, col("step")) - forecast
        )
        variance = least(variance, seasonal_variance)
    fitted_panel = branch_panel.with_series(
        nodes_df.select(*node_key, *fit_columns)
    ).checkpointed()
    return expand_forecast_horizon(fitted_panel, horizon).select(
        *node_key, "date", forecast.alias("base_forecast"), variance.alias("variance")
    )


def reconcile(base_df: DataFrame) -> DataFrame:
    """Add a ``forecast`` to the output of :func:`compute_base_forecasts` so each node equals the sum of its children."""

    def filter_by_depth(depth: int) -> DataFrame:
        return base_df.filter(col("depth") == depth)

    # Bottom-up pass: estimate each node from its own base forecast and those of its descendants.
    levels = {
        BRANCH_DEPTH: filter_by_depth(BRANCH_DEPTH).withColumn(
            "estimate", col("base_forecast")
        )
    }
    for depth in reversed(range(BRANCH_DEPTH)):
        join_key = [*HIERARCHY_COLUMNS[:depth], "date"]
        child_totals_df = (
            levels[depth + 1]
            .groupBy(*join_key)
            .agg(
                F.sum("estimate").alias("children"),
                F.sum("variance").alias("children_variance"),
            )
        )
        base_weight: Column = col("children_variance") / (
            col("variance") + col("children_variance")
        )
        weighted_columns = {
            "estimate": col("children")
            + base_weight * (col("base_forecast") - col("children")),
            "variance": base_weight * col("variance"),
        }
        levels[depth] = checkpointed(
            filter_by_depth(depth)
            .join(child_totals_df, join_key)
            .withColumns(weighted_columns)
        )

    # Top-down pass: distribute the difference between a node and its children's sum in proportion to their variance.
    reconciled_levels = [levels[0].withColumn("forecast", col("estimate"))]
    for depth in range(BRANCH_DEPTH):
        join_key = [*HIERARCHY_COLUMNS[:depth], "date"]
        scaled_gap = (col("forecast") - col("children")) / col("children_variance")
        children_df = levels[depth + 1].join(
            reconciled_levels[-1].select(*join_key, scaled_gap.alias("gap")), join_key
        )
        reconciled_levels.append(
            children_df.withColumn(
                "forecast", col("estimate") + col("gap") * col("variance")
            )
        )

    columns = [
        level_name(col("depth")).alias("level"),
        *HIERARCHY_COLUMNS,
        "date",
        "base_forecast",
        "forecast",
    ]
    return reduce(
        DataFrame.unionByName,
        (level_df.select(*columns) for level_df in reconciled_levels),
    )
