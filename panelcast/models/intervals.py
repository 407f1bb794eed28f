"""One-month-ahead prediction intervals, calibrated on training residuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullifzero,
    percentile_approx,
    struct,
    zip_with,
)

from panelcast.config import HOLDOUT_START, PANEL_KEY
from panelcast.models.grouped import predict_per_group
from panelcast.operators.features import LAG_COLUMNS
from panelcast.operators.joins import LookupTable
from panelcast.operators.panel import Panel
from panelcast.operators.sketches import QUANTILE_ACCURACY

# Errors are skewed, so try several splits of the miscoverage rate between the lower and upper tails.
_LOWER_TAIL_SHARES = (0.1, 0.3, 0.5, 0.7, 0.9)


def compute_prediction_intervals(
    panel: Panel, coverage: float = 0.8, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return each holdout month's prediction and its prediction interval at the nominal ``coverage``.

    Errors are normalized by the series' recent level, so the same quantiles apply to small and large
    series. Intermittent series have a different error distribution from ``steady`` ones, so the
    quantiles are computed per product and number of nonzero lags.
    """
    n_active = sum((col(lag) != 0).cast("int") for lag in LAG_COLUMNS)
    # Scale by the median lag, which is robust to spikes. If it is zero, use the largest absolute lag, then no scaling.
    candidate_scales = (F.abs("middle"), greatest(-col("lowest"), "highest"))
    level = coalesce(*(nullifzero(scale) for scale in candidate_scales), lit(1.0))
    predictions_df = predict_per_group(panel, "product", cutoff).withColumns(
        {"n_active": n_active, "level": level}
    )

    prediction = col("prediction")
    lower_probs = [(1 - coverage) * share for share in _LOWER_TAIL_SHARES]
    relative_error = (col("revenue") - prediction) / col("level")
    lower_quantiles, upper_quantiles = (
        percentile_approx(
            relative_error, [prob + offset for prob in lower_probs], QUANTILE_ACCURACY
        )
        for offset in (0, coverage)
    )
    intervals = zip_with(
        lower_quantiles,
        upper_quantiles,
        lambda low, high: struct(high - low, low.alias("low"), high.alias("high")),
    )
    quantiles_df = (
        predictions_df.filter(~col("held_out"))
        .groupBy("product", "n_active")
        .agg(array_min(intervals).alias("narrowest"))
        .select("product", "n_active", "narrowest.low", "narrowest.high")
    )
    lower_offset = col("low") * col("level")
    upper_offset = col("high") * col("level")
    return (
        predictions_df.filter("held_out")
        .join(LookupTable.of(quantiles_df).frame, ["product", "n_active"], "left")
        .select(
            *PANEL_KEY,
            "revenue",
            prediction,
            (prediction + least(lower_offset, lit(0.0))).alias("lower_bound"),
            (prediction + greatest(upper_offset, lit(0.0))).alias("upper_bound"),
            (col("n_active") == len(LAG_COLUMNS)).alias("steady"),
        )
    )
