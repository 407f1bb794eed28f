"""Build the dashboard timeline from externally generated CSV files. The input files are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from panelcast.errors import InputError
from panelcast.operators import dashboard
from panelcast.plans.outputs import Outputs
from panelcast.sources.forecast_lines import parse_forecast_lines
from panelcast.sources.text_files import TextFileSource
from panelcast.workspace import checkpointed

_HISTORY_SCHEMA = "date date, branch string, product string, revenue decimal(34, 12)"


def load_timeline_from_csv(
    history_path: str, forecast_path: str, outputs: Outputs
) -> DataFrame:
    """Load history and forecasts into one timeline. Each path is a CSV file or a directory, read recursively.

    Files can have any name. History files need a header with at least ``date``, ``branch``, ``product`` and ``revenue``,
    in any order. Forecast lines are ``date,branch,product,forecast`` and are validated individually; malformed lines are
    quarantined as ``forecast_file_lines``. All dates are truncated to the month.
    """
    history_files, forecast_files = (
        TextFileSource.at(outputs.spark, path) for path in (history_path, forecast_path)
    )
    if not history_files.n_files:
        raise InputError(f"there is no history in {history_path}")
    history_df = history_files.table(_HISTORY_SCHEMA)
    lines_df = checkpointed(parse_forecast_lines(forecast_files.lines()))
    is_valid = col("status") == "ok"
    outputs.quarantine(
        "forecast_file_lines",
        lines_df.filter(~is_valid).select("file_path", "line_text", "status"),
    )
    return dashboard.build_timeline(history_df, lines_df.filter(is_valid)).withColumn(
        "date", trunc("date", "month")
    )
