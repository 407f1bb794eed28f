"""Approximate quantiles and distinct counts from mergeable sketches, whose size does not grow with the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    percentile_approx,
    struct,
    year,
)

from panelcast.operators.joins import LookupTable

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
COUNT_SKETCH_BITS = 14


def _estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates_df = df.groupBy(*group_cols).agg(
        count("*").alias(count_col),
        percentile_approx(
            col(value_col).cast("double"), quantiles, QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    percentile_cols = {
        f"p{percentile}": col("estimates")[index]
        for index, percentile in enumerate(percentiles)
    }
    return estimates_df.withColumns(percentile_cols).drop("estimates")


def estimate_revenue_quantiles(monthly_df: DataFrame) -> DataFrame:
    """Estimate p10, p50, p90 and p99 of non-zero monthly revenue per product and year."""
    nonzero_df = monthly_df.filter(col("revenue") != 0)
    return _estimate_percentiles(
        nonzero_df,
        ["product", year("date").alias("year")],
        "revenue",
        (10, 50, 90, 99),
        "n_values",
    )


def estimate_error_bands(scored_df: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of signed forecast errors per product and forecast step."""
    return _estimate_percentiles(
        scored_df, ["product", "step"], "error", (10, 50, 90), "n_errors"
    )


def add_error_bands(forecasts_df: DataFrame, bands_df: DataFrame) -> DataFrame:
    """Add an empirical 80% prediction interval to forecasts that have a ``step`` column.

    A forecast beyond the longest scored step uses that step's band, reported as ``band_step``.
    If no band is available, the bounds are null.
    """
    product_bands_df = bands_df.groupBy("product").agg(
        collect_list(struct("step", "p10", "p90")).alias("bands")
    )
    nearest_band = array_max(
        F.filter("bands", lambda band: band["step"] <= col("step"))
    )
    joined_df = forecasts_df.join(
        LookupTable.of(product_bands_df).frame, "product", "left"
    ).withColumn("band", nearest_band)
    return joined_df.select(
        *forecasts_df.columns,
        col("band.step").alias("band_step"),
        (col("forecast") - col("band.p90")).alias("lower_bound"),
        (col("forecast") - col("band.p10")).alias("upper_bound"),
    )


def estimate_active_branches(revenue_df: DataFrame) -> DataFrame:
    """Estimate the number of branches with non-zero revenue per product, monthly and over the trailing twelve months.

    The trailing count merges twelve monthly sketches, so each row is read only once.
    """
    monthly_df = (
        revenue_df.filter(col("revenue") != 0)
        .groupBy("product", "date")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("branch", COUNT_SKETCH_BITS).alias("branches"),
        )
    )
    trailing_window = (
        Window.partitionBy("product")
        .orderBy(year("date") * 12 + month("date"))
        .rangeBetween(-11, 0)
    )
    return monthly_df.select(
        "product",
        "date",
        "n_rows",
        hll_sketch_estimate("branches").alias("branches_month"),
        hll_sketch_estimate(hll_union_agg("branches").over(trailing_window)).alias(
            "branches_year"
        ),
    )
