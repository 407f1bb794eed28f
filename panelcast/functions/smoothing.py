"""Exponential smoothing of a single time series, implemented as folds over an array of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    coalesce,
    lit,
    struct,
    transform,
)

from panelcast.functions.series import nonzero_indexes, bind_once, total

SEASON_LENGTH = 12
MIN_SEASONAL_MONTHS = 2 * SEASON_LENGTH

CANDIDATE_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
TIE_TOLERANCE = 1e-9


def _smooth(estimate: Column, observed: Column, weight: Column | float) -> Column:
    return estimate + weight * (observed - estimate)


def fit_level(values: Column, weights: tuple[float, ...] = CANDIDATE_WEIGHTS) -> Column:
    """Fit simple exponential smoothing by grid search over ``weights``. Returns ``struct<alpha, sse, level>``.

    Ties in SSE, up to floating-point tolerance, are broken in favor of the lowest weight.
    """

    def fit_with_alpha(alpha: Column) -> Column:
        def update(state: Column, value: Column) -> Column:
            error = value - state["level"]
            return _level_state(
                alpha, state["sse"] + error * error, state["level"] + alpha * error
            )

        return aggregate(values, _level_state(alpha, lit(0.0), values[0]), update)

    def select_best_fit(fits: Column) -> Column:
        sse_threshold = array_min(fits["sse"]) * (1 + TIE_TOLERANCE)
        return array_min(F.filter(fits, lambda fit: fit["sse"] <= sse_threshold))

    return bind_once(transform(lit(list(weights)), fit_with_alpha), select_best_fit)


def _level_state(alpha: Column, sse: Column, level: Column) -> Column:
    return struct(alpha.alias("alpha"), sse.alias("sse"), level.alias("level"))


def fit_occurrences(values: Column, weight: float = 0.1) -> Column:
    """Fit Croston's method over nonzero months. Returns ``struct<size, interval>``, both null if there are none."""

    def make_state(index: Column, size: Column, interval: Column) -> Column:
        return struct(
            index.alias("index"), size.alias("size"), interval.alias("interval")
        )

    def update(state: Column, index: Column) -> Column:
        size = values[index]
        interval = (index - state["index"]).cast("double")
        return make_state(
            index,
            coalesce(_smooth(state["size"], size, weight), size),
            coalesce(_smooth(state["interval"], interval, weight), interval),
        )

    null_double = lit(None).cast("double")
    return aggregate(
        nonzero_indexes(values), make_state(lit(-1), null_double, null_double), update
    )


def fit_seasons(
    values: Column,
    level_weight: float = 0.3,
    trend_weight: float = 0.05,
    season_weight: float = 0.2,
) -> Column:
    """Fit additive Holt-Winters on at least two years of data. Returns ``struct<level, trend, seasons, sse>``.

    ``seasons`` is a queue of seasonal components, starting with the next month's. ``sse`` is the sum of
    squared one-step-ahead errors from the second year on.
    """

    def make_state(
        level: Column, trend: Column, seasons: Column, sse: Column
    ) -> Column:
        return struct(
            level.alias("level"),
            trend.alias("trend"),
            seasons.alias("seasons"),
            sse.alias("sse"),
        )

    def init_state(level: Column) -> Column:
        trend = (
            total(F.slice(values, SEASON_LENGTH + 1, SEASON_LENGTH)) / SEASON_LENGTH
            - level
        ) / SEASON_LENGTH
        return make_state(
            level, trend, transform(first_year, lambda value: value - level), lit(0.0)
        )

    def update(state: Column, value: Column) -> Column:
        season = state["seasons"][0]
        expected_level = state["level"] + state["trend"]
        level = _smooth(expected_level, value - season, level_weight)
        return make_state(
            level,
            _smooth(state["trend"], level - state["level"], trend_weight),
            array_append(
                F.slice(state["seasons"], 2, SEASON_LENGTH),
                _smooth(season, value - level, season_weight),
            ),
            state["sse"] + F.pow(value - season - expected_level, 2),
        )

    first_year = F.slice(values, 1, SEASON_LENGTH)
    return aggregate(
        F.slice(values, SEASON_LENGTH + 1, F.size(values)),
        bind_once(total(first_year) / SEASON_LENGTH, init_state),
        update,
    )


def seasonal_value(fit: Column, step: Column) -> Column:
    """Forecast ``step`` months ahead from a :func:`fit_seasons` result."""
    return (
        fit["level"] + step * fit["trend"] + fit["seasons"][(step - 1) % SEASON_LENGTH]
    )
