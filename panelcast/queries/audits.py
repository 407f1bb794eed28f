"""Data quality audits for input files and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.amounts import cast_decimals_to_double
from panelcast.operators import audits, closing, coverage, offices, revenue, spellings
from panelcast.plans import snapshots
from panelcast.sources import workbooks
from panelcast.sources.tables import read_exports, read_table, ensure_min_partitions


def discover_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which input files are monthly exports and the month each one covers."""
    return workbooks.classify_files(read_table(spark, data_dir, "workbook_files"))


def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each monthly workbook is readable and has the expected columns for its year."""
    return workbooks.header_audit(
        ensure_min_partitions(
            read_table(spark, data_dir, "workbook_files"), "file_path"
        )
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank cells per file and column."""
    return audits.count_nulls(read_exports(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series and month keys with multiple source rows, and report revenue that appears to be duplicated."""
    return cast_decimals_to_double(
        audits.find_duplicate_keys(
            revenue.build_dated_revenue(read_exports(spark, data_dir))
        )
    )


def product_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mappings from raw label to standardized product for each month."""
    return audits.list_label_mappings(
        revenue.standardize_exports(read_exports(spark, data_dir))
    )


def missing_branch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months in which a branch submitted no report."""
    return coverage.find_reporting_gaps(
        revenue.extract_booked_cells(read_exports(spark, data_dir))
    )


def restated_prior_year(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Find figures for ``year`` that the next year's files restate. The panel keeps the originally reported values."""
    return cast_decimals_to_double(
        audits.find_restatements(read_exports(spark, data_dir), year)
    )


def revenue_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booked, rejected and ignored control totals per file."""
    return cast_decimals_to_double(
        audits.compute_control_totals(read_exports(spark, data_dir))
    )


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's revenue arrived after month-end close."""
    return cast_decimals_to_double(
        closing.summarize_late_arrivals(
            revenue.build_dated_revenue(read_exports(spark, data_dir))
        )
    )


def month_close_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's revenue as of its close, imputing values for branches that had not yet reported."""
    return cast_decimals_to_double(
        closing.estimate_at_close(
            revenue.extract_booked_cells(read_exports(spark, data_dir))
        )
    )


def table_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, incomplete rows and duplicate keys per cleaning stage, without writing snapshots or raising."""
    return snapshots.audit_stages(read_exports(spark, data_dir))


def branch_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's current region and parent office, flagging names shared by multiple offices."""
    return offices.build_hierarchy(
        revenue.extract_booked_cells(read_exports(spark, data_dir))
    )


def branch_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of each branch name and assign a canonical name to each cluster."""
    return spellings.cluster_branch_names(read_table(spark, data_dir, "export_rows"))
