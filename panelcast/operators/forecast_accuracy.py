"""Evaluate issued forecasts against actual revenue.

Actuals are looked up by index in each series' history array, so the join is against one row per
series rather than one per month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelcast.config import SERIES_KEY
from panelcast.functions.amounts import safe_divide, zero_amount
from panelcast.functions.months import month_diff
from panelcast.functions.series import exact_sum, slice_months, total
from panelcast.operators.panel import Panel
from panelcast.operators.sketches import estimate_error_bands, add_error_bands


def _filter_to_panel_range(forecasts_df: DataFrame, panel: Panel) -> DataFrame:
    return forecasts_df.filter(
        col("date").between(panel.months.first, panel.months.last)
    )


def _revenue_at_month(panel: Panel, month_col: str) -> Column:
    return coalesce(
        get("history", panel.months.index_at(col(month_col))), zero_amount()
    )


def score_forecast_entries(valid_df: DataFrame, panel: Panel) -> DataFrame:
    """Return the entries in the panel's date range with ``step`` >= 1, along with their ``actual`` and ``error``.

    ``naive_error`` is the error of a baseline that carries the origin month's revenue forward.
    """
    in_range_df = _filter_to_panel_range(valid_df, panel).withColumn(
        "step", month_diff(col("origin_month"), col("date"))
    )
    joined_df = in_range_df.filter(col("step") >= 1).join(
        panel.series, list(SERIES_KEY)
    )
    actual = _revenue_at_month(panel, "date")
    return joined_df.select(
        *in_range_df.columns,
        actual.alias("actual"),
        (col("forecast") - actual.cast("double")).alias("error"),
        (_revenue_at_month(panel, "origin_month") - actual)
        .cast("double")
        .alias("naive_error"),
    )


def compute_accuracy_by_step(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics per run, product and forecast step (months ahead)."""
    return scored_df.groupBy("run_id", "product", "step").agg(
        count("*").alias("n_rows"),
        avg(F.abs("error")).alias("mae"),
        avg("error").alias("bias"),
        safe_divide(F.sum(F.abs("error")), F.sum(F.abs("actual"))).alias("wape"),
        avg(F.abs("naive_error")).alias("naive_mae"),
    )


def get_open_forecasts(
    current_df: DataFrame, valid_df: DataFrame, panel: Panel
) -> DataFrame:
    """Return the current forecasts for months after the panel, with error bands estimated from past errors."""
    step = month_diff(col("origin_month"), col("date"))
    future_df = current_df.filter(col("date") > panel.months.last).select(
        "date", *SERIES_KEY, "forecast", "run_id", step.alias("step")
    )
    return add_error_bands(
        future_df, estimate_error_bands(score_forecast_entries(valid_df, panel))
    )


def build_scorecard(
    current_df: DataFrame, panel: Panel, signal_limit: float = 4.5
) -> DataFrame:
    """Return each series' MAE, its ratio to the mean absolute monthly change, and a tracking signal to flag bias."""
    forecasts_df = (
        _filter_to_panel_range(current_df, panel)
        .select(
            *SERIES_KEY,
            struct(panel.months.index_at(col("date")).alias("index"), "forecast").alias(
                "pair"
            ),
        )
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list("pair")).alias("pairs"))
    )
    history = col("history")
    pairs = col("pairs")
    errors = col("errors")
    n_changes = greatest(pairs[0]["index"] - 1, lit(0))
    abs_changes = transform(
        F.slice(history, 2, n_changes),
        lambda amount, index: F.abs(amount - history[index]),
    )
    signal = col("tracking_signal")
    verdict = (
        when(signal > signal_limit, "too_high")
        .when(signal < -signal_limit, "too_low")
        .otherwise("ok")
    )
    return (
        forecasts_df.join(panel.series, list(SERIES_KEY))
        .withColumn(
            "errors",
            transform(
                pairs,
                lambda pair: pair["forecast"] - history[pair["index"]].cast("double"),
            ),
        )
        .withColumn(
            "absolute_total", total(transform(errors, lambda error: F.abs(error)))
        )
        .withColumn("mae", col("absolute_total") / size(errors))
        .select(
            *SERIES_KEY,
            size(errors).alias("n_months"),
            "mae",
            safe_divide(
                col("mae"), safe_divide(exact_sum(abs_changes), n_changes)
            ).alias("scaled_error"),
            (size(errors) * safe_divide(total(errors), col("absolute_total"))).alias(
                "tracking_signal"
            ),
        )
        .withColumn("verdict", verdict)
    )


def compute_year_outlook(current_df: DataFrame, panel: Panel) -> DataFrame:
    """Return each series' year-to-date actuals plus the forecasts for the rest of the year."""
    last_month = panel.months.last
    remaining_df = (
        current_df.filter(
            (col("date") > last_month) & (col("date") < date(last_month.year + 1, 1, 1))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("forecast").alias("forecast_rest"),
            count("*").cast("int").alias("n_forecast"),
        )
    )

    def sum_year_revenue(year: int) -> Column:
        return exact_sum(
            slice_months(col("history"), panel.months.year_span(year))
        ).cast("double")

    outlook = col("actual_to_date") + col("forecast_rest")
    prior_revenue = col("prior_year")
    return (
        panel.series.select(
            *SERIES_KEY,
            sum_year_revenue(last_month.year).alias("actual_to_date"),
            sum_year_revenue(last_month.year - 1).alias("prior_year"),
        )
        .join(remaining_df, list(SERIES_KEY), "left")
        .fillna(0, ["forecast_rest", "n_forecast"])
        .select(
            *SERIES_KEY,
            "actual_to_date",
            "forecast_rest",
            (12 - last_month.month - col("n_forecast")).alias("months_uncovered"),
            outlook.alias("outlook"),
            prior_revenue,
            when(prior_revenue > 0, outlook / prior_revenue - 1).alias("growth"),
        )
    )
