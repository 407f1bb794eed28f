"""Queries over previously issued forecasts: current values, revisions and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.recursion import FORECAST_COLUMNS
from panelcast.operators import forecast_accuracy, forecast_log, sketches
from panelcast.plans import forecast_store
from panelcast.plans.outputs import Outputs
from panelcast.queries.inputs import (
    load_current_forecasts,
    load_forecast_log,
    load_panel,
    load_scored_entries,
)
from panelcast.sources.tables import read_table


def load_forecast_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse forecast CSV lines into typed rows and quarantine the malformed ones."""
    parsed_df = forecast_store.load_lines(
        read_table(spark, data_dir, "forecast_lines"), Outputs(spark, output_dir)
    )
    return parsed_df.select("line_id", "status", *FORECAST_COLUMNS)


def current_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert completed runs into the stored forecast table and return it. Runs based on newer data take precedence."""
    current_df = forecast_store.apply_runs(
        *load_forecast_log(spark, data_dir), Outputs(spark, output_dir)
    )
    return current_df.select(*FORECAST_COLUMNS, "run_id")


def forecast_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run wrote exactly one row per series for every month of its horizon."""
    return forecast_log.run_audit(*load_forecast_log(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in forecast between consecutive runs for each series and month."""
    return forecast_log.revisions(
        forecast_log.valid_entries(*load_forecast_log(spark, data_dir))
    )


def forecast_accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize historical forecast errors by run, product and horizon step."""
    return forecast_accuracy.compute_accuracy_by_step(
        load_scored_entries(spark, data_dir)
    )


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate historical error quantiles by product and horizon step, for use as error bands on new forecasts."""
    return sketches.estimate_error_bands(load_scored_entries(spark, data_dir))


def open_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts for future months with 80% prediction intervals derived from historical errors."""
    log_dfs = load_forecast_log(spark, data_dir)
    current_df = forecast_log.current_forecasts(*log_dfs)
    valid_df = forecast_log.valid_entries(*log_dfs)
    return forecast_accuracy.get_open_forecasts(
        current_df, valid_df, load_panel(spark, data_dir)
    )


def series_forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' scale-free error and flag persistent over- or under-forecasting."""
    return forecast_accuracy.build_scorecard(
        load_current_forecasts(spark, data_dir), load_panel(spark, data_dir)
    )


def full_year_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each series' current year as year-to-date actuals plus forecasts for the remaining months."""
    return forecast_accuracy.compute_year_outlook(
        load_current_forecasts(spark, data_dir), load_panel(spark, data_dir)
    )
