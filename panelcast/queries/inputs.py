"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.codes import encode_panel
from panelcast.operators import forecast_accuracy, forecast_log, revenue
from panelcast.operators.panel import Panel
from panelcast.sources.tables import read_exports, read_table


def load_panel(spark: SparkSession, data_dir: str) -> Panel:
    return revenue.master_panel(read_exports(spark, data_dir))


def load_encoded_panel(spark: SparkSession, data_dir: str) -> Panel:
    encoded_panel, _ = encode_panel(load_panel(spark, data_dir))
    return encoded_panel


def load_forecast_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the forecast entries issued by previous runs and the metadata for those runs."""
    return read_table(spark, data_dir, "issued_forecasts"), read_table(
        spark, data_dir, "forecast_runs"
    )


def load_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_log.current_forecasts(*load_forecast_log(spark, data_dir))


def load_scored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = forecast_log.valid_entries(*load_forecast_log(spark, data_dir))
    return forecast_accuracy.score_forecast_entries(
        valid_df, load_panel(spark, data_dir)
    )
