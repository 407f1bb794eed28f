"""Detect spikes and level shifts. Each series is evaluated within a single row, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    col,
    element_at,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from panelcast.config import PANEL_KEY, SERIES_KEY
from panelcast.functions.amounts import safe_divide
from panelcast.functions.series import (
    bind_once,
    to_micros,
    integers,
    sorted_positive_amounts,
    prefix_sums,
    scaled_variance,
    total,
    twice_median,
)
from panelcast.operators.filtering import filter_without_pushdown
from panelcast.operators.panel import Panel

# A spike exceeds SPIKE_FACTOR times the median positive revenue; it is extreme if it also exceeds EXTREME_REVENUE.
SPIKE_FACTOR = 5
EXTREME_REVENUE = 10
MIN_POSITIVE_MONTHS = 6


def twice_positive_median(history: Column) -> Column:
    """Return twice the median of the positive amounts, or null if there are fewer than ``MIN_POSITIVE_MONTHS``."""
    return bind_once(
        sorted_positive_amounts(history),
        lambda amounts: when(
            size(amounts) >= MIN_POSITIVE_MONTHS, twice_median(amounts)
        ),
    )


def detect_spikes(panel: Panel) -> DataFrame:
    """Return the months whose revenue exceeds ``SPIKE_FACTOR`` times ``typical``, the median positive revenue."""
    panel_with_median = panel.with_series(
        panel.series.withColumn("doubled", twice_positive_median(col("history")))
    )
    revenue = col("revenue")
    doubled_median = col("doubled")
    monthly_df = panel_with_median.by_month()
    return filter_without_pushdown(
        monthly_df, 2 * revenue > SPIKE_FACTOR * doubled_median
    ).select(
        *PANEL_KEY,
        revenue,
        (doubled_median.cast("double") / 2).alias("typical"),
        safe_divide(2 * revenue, doubled_median).alias("ratio"),
        (revenue > EXTREME_REVENUE).alias("extreme"),
    )


def cap_outliers(panel: Panel, n_sigma: int = 3) -> DataFrame:
    """Sigma-clip each series' positive months until convergence and cap the outliers.

    Iterating prevents a large spike from masking a smaller one. ``dropped_in`` is the 1-based iteration
    that dropped a month, and that month's ``capped_revenue`` is the largest retained revenue.
    """
    upper_bounds = col("ceilings")
    revenue = col("revenue")
    series_df = panel.series.withColumn(
        "ceilings",
        bind_once(
            sorted_positive_amounts(col("history")),
            lambda amounts: _sigma_clip_bounds(amounts, n_sigma),
        ),
    )
    final_bound = try_element_at(upper_bounds, lit(-1))
    n_iterations_retained = size(F.filter(upper_bounds, lambda bound: revenue <= bound))
    return (
        panel.with_series(series_df)
        .by_month()
        .select(
            *PANEL_KEY,
            revenue,
            least(revenue, final_bound).alias("capped_revenue"),
            when(revenue > final_bound, n_iterations_retained + 1).alias("dropped_in"),
        )
    )


def _sigma_clip_bounds(sorted_amounts: Column, n_sigma: int) -> Column:
    """Return the largest retained amount after each iteration that drops at least one value."""

    def count_inliers(values: Column) -> Column:
        n = size(values).cast("double")
        moments = struct(
            total(values).alias("total"), scaled_variance(values).alias("scatter")
        )

        # Test "value <= mean + n_sigma * sd", squared and cross-multiplied to keep all terms whole numbers.
        def is_inlier(value: Column, stats: Column) -> Column:
            excess = n * value - stats["total"]
            return (excess <= 0) | (
                excess * excess * (n - 1) <= n_sigma**2 * n * stats["scatter"]
            )

        return bind_once(
            moments,
            lambda stats: size(F.filter(values, lambda value: is_inlier(value, stats))),
        )

    # The inliers are always a prefix of the sorted amounts, so each iteration only needs to record a count.
    def compute_inlier_counts(values: Column) -> Column:
        def clip_once(counts: Column, _: Column) -> Column:
            n_inliers = element_at(counts, -1)
            has_converged = n_inliers.eqNullSafe(try_element_at(counts, lit(-2)))
            return when(has_converged, counts).otherwise(
                array_append(counts, count_inliers(F.slice(values, 1, n_inliers)))
            )

        # Every iteration but the last drops a value, so the array length bounds the number of iterations.
        return aggregate(values, array(size(values)).cast("array<int>"), clip_once)

    counts = bind_once(
        transform(sorted_amounts, lambda amount: to_micros(amount - sorted_amounts[0])),
        compute_inlier_counts,
    )
    clipped_counts = array_remove(array_distinct(counts), size(sorted_amounts))
    return transform(clipped_counts, lambda count: sorted_amounts[count - 1])


def detect_level_shifts(
    panel: Panel,
    min_segment_months: int = 6,
    min_factor: int = 2,
    min_positive_percent: int = 80,
) -> DataFrame:
    """Return the series whose best two-segment split has means that differ by a factor of at least ``min_factor``.

    Only series with positive revenue in at least ``min_positive_percent`` percent of months are considered.
    The best split minimizes the squared error around the two means; ties go to the earliest split.
    """
    n = panel.months.length
    sums = col("sums")
    split = col("cut")
    n_positive = size(F.filter("history", lambda amount: amount > 0))

    # Score a split by its negated reduction in squared error, up to a constant factor. The numerator is exact.
    def score_split(index: Column) -> Column:
        contrast = to_micros(sums[index] * n - sums[n] * index)
        return struct(
            (-contrast * contrast / (index * (n - index))).alias("error"),
            index.alias("cut"),
        )

    sum_before = sums[split]
    sum_after = sums[n] - sums[split]
    # The two means, each multiplied by both segment lengths.
    scaled_before = sum_before * (n - split)
    scaled_after = sum_after * split
    smaller = least(scaled_before, scaled_after)
    larger = greatest(scaled_before, scaled_after)
    best_split_df = (
        filter_without_pushdown(
            panel.series, n_positive * 100 >= min_positive_percent * n
        )
        .withColumn("sums", prefix_sums(col("history")))
        .withColumn(
            "cut",
            array_min(
                transform(
                    integers(min_segment_months, n - min_segment_months + 1),
                    score_split,
                )
            )["cut"],
        )
    )
    return filter_without_pushdown(
        best_split_df, (smaller > 0) & (larger >= min_factor * smaller)
    ).select(
        *SERIES_KEY,
        panel.months.date_at(split).alias("shift_date"),
        safe_divide(sum_before, split).alias("mean_before"),
        safe_divide(sum_after, n - split).alias("mean_after"),
        when(scaled_after > scaled_before, "up").otherwise("down").alias("direction"),
    )
