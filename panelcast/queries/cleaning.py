"""Queries for each step of the cleaning pipeline, from raw export rows to the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.amounts import cast_decimals_to_double
from panelcast.operators import products, revenue, screening, spellings
from panelcast.operators.validation import require_filled
from panelcast.plans import datasets, snapshots
from panelcast.plans.outputs import Outputs
from panelcast.queries.inputs import load_panel
from panelcast.sources.tables import read_exports, read_table
from panelcast.workspace import run_concurrently


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each populated revenue cell as a number, or flag it as missing or unparseable."""
    return cast_decimals_to_double(
        screening.extract_amount_cells(read_exports(spark, data_dir))
    )


def product_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product code to its first name in the naming year, falling back to its latest name."""
    return products.dictionary(
        products.collect_name_claims(
            screening.screen_exports(read_table(spark, data_dir, "export_rows"))
        )
    )


def standardize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled export row with its month and standardized product name."""
    standardized_df = require_filled(
        revenue.standardize_exports(read_exports(spark, data_dir)),
        "standardized rows",
        ["product"],
    )
    return standardized_df.select(
        "source_row", "date", "region", "kcu", "branch", "prod_num", "product"
    )


def quarantine_export_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that cannot be booked and return them with the rejection reason and invalid value."""
    rejected_df = screening.select_rejected_rows(
        screening.screen_exports(read_exports(spark, data_dir))
    )
    quarantined_df = Outputs(spark, output_dir).quarantine("export_rows", rejected_df)
    return quarantined_df.select("source_row", "source_file", "reason", "bad_value")


def dated_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the year columns of accepted rows into dated revenue rows, without aggregating."""
    revenue_df = require_filled(
        revenue.build_dated_revenue(read_exports(spark, data_dir)),
        "dated revenue",
        ["revenue"],
    )
    return cast_decimals_to_double(
        revenue_df.select("source_row", "date", "branch", "product", "revenue")
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported revenue by month, branch and product, without filling gaps."""
    return cast_decimals_to_double(
        revenue.monthly_revenue(read_exports(spark, data_dir))
    )


def master_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the zero-filled revenue panel for every branch, product and month. Rejected rows are quarantined."""
    panel = datasets.build_panel(
        read_exports(spark, data_dir), Outputs(spark, output_dir), strict=strict
    )
    return cast_decimals_to_double(datasets.validated_rows(panel))


def merged_branch_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with misspelled branch names merged into their canonical name, removing spurious gaps."""
    panel, clusters_df = run_concurrently(
        spark,
        lambda: load_panel(spark, data_dir),
        lambda: spellings.cluster_branch_names(
            read_table(spark, data_dir, "export_rows")
        ),
    )
    return cast_decimals_to_double(spellings.merge_spellings(panel, clusters_df))


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with three lag features, a rolling mean and calendar features."""
    return cast_decimals_to_double(
        datasets.validated_features(load_panel(spark, data_dir))
    )


def stage_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot and validate each cleaning stage, and return its row count, date range and total revenue."""
    return snapshots.snapshot_stages(
        read_exports(spark, data_dir), Outputs(spark, output_dir)
    )
