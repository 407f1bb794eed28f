"""Classify series by intermittency and variability, following Syntetos, Boylan and Croston (2005)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    col,
    get,
    size,
    transform,
    when,
    zip_with,
)

from panelcast.functions.amounts import safe_divide
from panelcast.functions.series import (
    nonzero_indexes,
    bind_once,
    to_micros,
    scaled_variance,
    total,
)
from panelcast.operators.panel import Panel

# Published thresholds for the mean interval between non-zero months (ADI) and for the squared
# coefficient of variation of their magnitudes (CV^2).
INTERVAL_LIMIT = 1.32
VARIATION_LIMIT = 0.49

REGULAR_PATTERNS = ("smooth", "erratic")
SPARSE_PATTERNS = ("intermittent", "lumpy")
EMPTY_PATTERN = "empty"


def profile_sparsity(panel: Panel) -> DataFrame:
    """Return the panel's series with their activity statistics and demand ``pattern``."""
    months = panel.months
    history = col("history")
    active_indexes = col("active")
    n_active = size(active_indexes)
    first_index = get(active_indexes, 0)
    zero_run_lengths = zip_with(
        array_prepend(active_indexes, -1),
        array_append(active_indexes, months.length),
        lambda start, end: end - start - 1,
    )
    magnitudes = transform(
        active_indexes, lambda index: to_micros(F.abs(history[index]))
    )
    statistics = {
        "n_active": n_active,
        "first_active": months.date_at(first_index),
        "last_active": months.date_at(get(active_indexes, n_active - 1)),
        "longest_zero_run": array_max(zero_run_lengths),
        "mean_interval": safe_divide(months.length - first_index, n_active),
        "cv2": bind_once(
            magnitudes,
            lambda micros: safe_divide(
                scaled_variance(micros), F.pow(total(micros), 2)
            ),
        ),
    }

    def classify_by_variation(low_cv_pattern: str, high_cv_pattern: str) -> Column:
        return when(col("cv2") < VARIATION_LIMIT, low_cv_pattern).otherwise(
            high_cv_pattern
        )

    pattern = (
        when(col("n_active") == 0, EMPTY_PATTERN)
        .when(
            col("mean_interval") < INTERVAL_LIMIT,
            classify_by_variation(*REGULAR_PATTERNS),
        )
        .otherwise(classify_by_variation(*SPARSE_PATTERNS))
    )
    stats_df = panel.series.withColumn("active", nonzero_indexes(history)).withColumns(
        statistics
    )
    return stats_df.drop("active").withColumn("pattern", pattern)
