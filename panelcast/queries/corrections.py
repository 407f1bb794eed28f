"""Queries that apply resent reports to the stored tables and return the resulting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.amounts import cast_decimals_to_double
from panelcast.operators.features import FEATURE_TABLE_COLUMNS
from panelcast.operators.revenue import MONTHLY_KEY
from panelcast.plans.corrections import (
    CorrectableTable,
    StoredFeatures,
    StoredMonthlyRevenue,
)
from panelcast.plans.outputs import Outputs
from panelcast.sources.tables import read_exports, read_table


def _apply_corrections(
    stored: CorrectableTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    if not stored.table.exists():
        stored.load(read_exports(spark, data_dir))
    return stored.apply(read_table(spark, data_dir, "resent_rows"))


def apply_resent_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrected reports into the stored monthly revenue table and return the totals that changed."""
    changes_df = _apply_corrections(
        StoredMonthlyRevenue(Outputs(spark, output_dir)), spark, data_dir
    )
    revenue_changes_df = changes_df.filter(
        ~col("old_revenue").eqNullSafe(col("revenue"))
    )
    return cast_decimals_to_double(
        revenue_changes_df.select(
            *MONTHLY_KEY,
            "change_type",
            "old_revenue",
            col("revenue").alias("new_revenue"),
        )
    )


def refresh_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrected reports to the stored feature table and return the inserted and updated rows."""
    changes_df = _apply_corrections(
        StoredFeatures(Outputs(spark, output_dir)), spark, data_dir
    )
    return cast_decimals_to_double(
        changes_df.filter(col("change_type") != "delete").select(
            *FEATURE_TABLE_COLUMNS, "change_type"
        )
    )
