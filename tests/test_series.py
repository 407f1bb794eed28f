"""Boundary-case tests for per-series statistics and forecasts."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr

from panelcast.functions.months import shift_month
from panelcast.models import smoothing
from panelcast.models.recursion import forecast_recursively
from panelcast.operators import outliers, sparsity, trends
from panelcast.operators.features import build_latest_state
from tests.samples import make_panel, collect_sorted_rows


def test_large_outlier_does_not_mask_smaller_outlier(spark):
    panel = make_panel(
        spark,
        {
            "spiky": [1, 1.2] * 10 + [1_000, 20, 0, -5],
            "flat": [0.1] * 24,
            "empty": [0] * 24,
        },
    )
    capped_df = outliers.cap_outliers(panel).filter(
        "capped_revenue != revenue or dropped_in is not null"
    )
    assert [
        tuple(map(float, row))
        for row in collect_sorted_rows(
            capped_df.select("revenue", "capped_revenue", "dropped_in")
        )
    ] == [
        (20, 1.2, 2),
        (1_000, 1.2, 1),
    ]


def test_spike_must_exceed_five_times_median(spark):
    panel = make_panel(
        spark,
        {
            "at the limit": [0.1, 0.1, 0.1, 0.2, 0.2, 0.75],
            "above": [0.1, 0.1, 0.1, 0.2, 0.2, 0.750001],
            "too few": [0.1, 0.1, 0.1, 0.1, 0, 50],
        },
    )
    assert collect_sorted_rows(
        outliers.detect_spikes(panel).select("branch", "typical", "extreme")
    ) == [("above", 0.15, False)]


def test_level_shift_ties_resolve_to_earliest_change_point(spark):
    panel = make_panel(
        spark,
        {
            "doubles": [0.1] * 7 + [0.2] * 11,
            "nearly": [0.1] * 7 + [0.199999] * 11,
            "symmetric": [0.1] * 6 + [0.7] * 6 + [0.1] * 6,
            "unsteady": [0] * 4 + [1] * 5 + [9] * 9,
        },
    )
    assert collect_sorted_rows(
        outliers.detect_level_shifts(panel).select("branch", "shift_date", "direction")
    ) == [
        ("doubles", date(2024, 8, 1), "up"),
        ("symmetric", date(2024, 7, 1), "up"),
    ]


def test_demand_pattern_classification_at_thresholds(spark):
    series = {
        "smooth": [0.1, -0.1] * 13 + [0] * 7,
        "intermittent": [0.1] * 25 + [0] * 8,
        "erratic": [0] * 31 + [0.3, 1.7],
        "lumpy": [0.3] + [0] * 31 + [1.7],
        "empty": [0] * 33,
    }
    profiles = {
        row.branch: row
        for row in sparsity.profile_sparsity(make_panel(spark, series)).collect()
    }
    assert {name: row.pattern for name, row in profiles.items()} == {
        name: name for name in series
    }
    assert (
        profiles["smooth"].cv2,
        profiles["lumpy"].longest_zero_run,
        profiles["empty"].cv2,
    ) == (0, 31, None)


def test_constant_series_has_null_autocorrelation_and_lowest_alpha(spark):
    panel = make_panel(spark, {"flat": [0.1] * 7})
    assert collect_sorted_rows(trends.compute_autocorrelations(panel)) == [
        ("P", lag, 7 - lag, None) for lag in range(1, 7)
    ]
    assert collect_sorted_rows(
        smoothing.forecast_simple_smoothing(panel).select("alpha", "sse", "forecast")
    ) == [(0.1, 0, 0.1)]


def test_seasonal_forecast_repeats_annual_pattern(spark):
    annual_pattern = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 0, -8]
    panel = make_panel(spark, {"seasonal": (annual_pattern * 3)[:29]})
    forecasts = collect_sorted_rows(
        smoothing.forecast_seasonal(panel, horizon=15).select("step", "forecast")
    )
    assert [forecast for _, forecast in forecasts] == pytest.approx(
        (annual_pattern * 2)[5:20], abs=1e-9
    )
    assert smoothing.forecast_seasonal(panel.up_to(date(2025, 11, 1))).isEmpty()


@pytest.mark.parametrize("horizon", [-1, 0, 2, 14])
def test_recursive_forecast_matches_reference_loop(spark, horizon):
    # Unequal weights catch swapped lags, and the month term catches an incorrect date.
    formula = "0.5D * lag_1 + 0.25D * lag_2 - 0.125D * lag_3 - trailing_mean_3 + month"
    panel = make_panel(spark, {"KC": [9, 9, 9, 0, 12, -30]})
    state_df = build_latest_state(panel)
    forecasts_df = forecast_recursively(
        state_df, lambda df: df.withColumn("prediction", expr(formula)), horizon
    )

    values = [0, 12, -30]
    months = [shift_month(panel.months.last, step + 1) for step in range(horizon)]
    for month in months:
        values.append(
            0.5 * values[-1]
            + 0.25 * values[-2]
            - 0.125 * values[-3]
            - sum(values[-3:]) / 3
            + month.month
        )
    assert collect_sorted_rows(forecasts_df.select("date", "forecast")) == list(
        zip(months, map(pytest.approx, values[3:]))
    )


def test_offsetting_amounts_average_to_exactly_zero(spark):
    panel = make_panel(spark, {"KC": [1, 1, 1, 0.1, 0.2, -0.3]})
    assert smoothing.forecast_moving_average(panel, horizon=1).first().forecast == 0
    assert build_latest_state(panel.up_to(date(2024, 5, 1))).isEmpty()
