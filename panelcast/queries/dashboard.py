"""Dashboard queries. History comes from the feature table, so the panel's first three months are excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.recursion import FORECAST_COLUMNS
from panelcast.operators import dashboard
from panelcast.operators.features import LAG_COLUMNS, build_feature_table
from panelcast.plans.outputs import FEATURES, FORECASTS, Outputs
from panelcast.queries.inputs import load_current_forecasts, load_panel
from panelcast.sources.csv_tables import write_csv
from panelcast.sources.tables import read_table
from panelcast.workspace import run_concurrently


def _load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.build_timeline(
        build_feature_table(load_panel(spark, data_dir)),
        load_current_forecasts(spark, data_dir),
    )


def actual_vs_forecast(
    spark: SparkSession,
    data_dir: str,
    branch: str | None = None,
    product: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return monthly actual and forecast totals for the given filters. Defaults to the whole network."""
    return dashboard.compute_monthly_totals(
        dashboard.filter_rows(
            _load_timeline(spark, data_dir), branch, product, start, end
        )
    )


def dashboard_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish history and current forecasts as CSV, then compute monthly totals per request from those files."""
    outputs = Outputs(spark, output_dir)
    forecasts_df = load_current_forecasts(spark, data_dir).select(*FORECAST_COLUMNS)
    with outputs.publishing(FEATURES, FORECASTS):
        run_concurrently(
            spark,
            lambda: write_csv(
                build_feature_table(load_panel(spark, data_dir)), outputs.path(FEATURES)
            ),
            lambda: write_csv(forecasts_df, outputs.path(FORECASTS)),
        )
    timeline_df = dashboard.build_timeline(
        outputs.published(FEATURES), outputs.published(FORECASTS)
    )
    return dashboard.compute_request_totals(
        timeline_df, read_table(spark, data_dir, "report_requests")
    ).drop("n_rows")


def dashboard_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first fifty history rows and forecast rows for each request."""
    return dashboard.build_request_previews(
        _load_timeline(spark, data_dir), read_table(spark, data_dir, "report_requests")
    )


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch and product filter options and the default date range."""
    panel = load_panel(spark, data_dir)
    # The history is dense, so its first month already contains every branch and product.
    history_df = build_feature_table(
        panel.up_to(panel.months.month(len(LAG_COLUMNS))).checkpointed()
    )
    return dashboard.build_filter_options(
        history_df, load_current_forecasts(spark, data_dir)
    )


def dashboard_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return monthly actual and forecast totals per branch, per product and overall."""
    return Outputs(spark, output_dir).store(
        "dashboard_totals",
        dashboard.compute_level_totals(_load_timeline(spark, data_dir)),
    )
