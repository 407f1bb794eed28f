"""Analytical queries over revenue history by office, product and series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.amounts import cast_decimals_to_double
from panelcast.models import peers, segments
from panelcast.operators import (
    coverage,
    leaders,
    offices,
    outliers,
    revenue,
    sketches,
    sparsity,
    trends,
)
from panelcast.operators.features import build_feature_table
from panelcast.queries.inputs import load_panel
from panelcast.sources.tables import read_exports


def office_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly revenue from branch to parent office, region and network total."""
    return cast_decimals_to_double(
        offices.roll_up_revenue(
            offices.build_branch_panel(
                revenue.extract_booked_cells(read_exports(spark, data_dir))
            )
        )
    )


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' monthly and year-to-date revenue with the same period of the prior year."""
    return cast_decimals_to_double(
        trends.compute_year_over_year(load_panel(spark, data_dir))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's monthly year-over-year change into series that started, stopped, grew or shrank."""
    return cast_decimals_to_double(
        trends.compute_revenue_bridge(load_panel(spark, data_dir))
    )


def top_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten branches by revenue for each product and year."""
    return cast_decimals_to_double(leaders.top_branches(load_panel(spark, data_dir)))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier all series by their share of recent revenue to show where forecast accuracy matters most."""
    return cast_decimals_to_double(
        leaders.compute_revenue_concentration(load_panel(spark, data_dir))
    )


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detrended seasonal indices for each product."""
    return trends.compute_seasonal_indices(load_panel(spark, data_dir))


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue autocorrelation per product at lags of one to twelve months."""
    return trends.compute_autocorrelations(load_panel(spark, data_dir))


def revenue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue drift between the training and holdout sets for each product."""
    return trends.compute_drift(build_feature_table(load_panel(spark, data_dir)))


def sparse_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sparsity and variability of each series."""
    return sparsity.profile_sparsity(load_panel(spark, data_dir)).drop("history")


def revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a series exceeds five times its typical monthly revenue."""
    return cast_decimals_to_double(outliers.detect_spikes(load_panel(spark, data_dir)))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with spikes capped at each series' highest non-spike monthly revenue."""
    return cast_decimals_to_double(outliers.cap_outliers(load_panel(spark, data_dir)))


def fill_missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with interpolated values in place of the zeros filled in for unreported months."""
    exports_df = read_exports(spark, data_dir)
    return cast_decimals_to_double(
        coverage.interpolate_gaps(
            revenue.master_panel(exports_df), revenue.extract_booked_cells(exports_df)
        )
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained revenue level shifts in steady series and report when they occurred."""
    return outliers.detect_level_shifts(load_panel(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly revenue quantiles per product and year, for setting outlier thresholds."""
    return sketches.estimate_revenue_quantiles(
        revenue.monthly_revenue(read_exports(spark, data_dir))
    )


def approx_active_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of branches with revenue for each product, per month and trailing year."""
    return sketches.estimate_active_branches(
        revenue.build_dated_revenue(read_exports(spark, data_dir))
    )


def branch_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster branches by product mix into five segments, each of which could share a model."""
    return cast_decimals_to_double(
        segments.segment_branches(
            segments.compute_product_mixes(load_panel(spark, data_dir))
        )
    )


def similar_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each branch's five nearest neighbours by product mix."""
    return peers.find_nearest_peers(
        segments.compute_product_mixes(load_panel(spark, data_dir))
    )
