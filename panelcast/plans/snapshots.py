"""Run the cleaning pipeline stage by stage, snapshot each stage for inspection, and validate the snapshots."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast.config import DEFAULT_RULES, PANEL_KEY, BookingRules
from panelcast.functions.months import file_month
from panelcast.operators.features import FEATURE_TABLE_COLUMNS, build_feature_table
from panelcast.operators.layout import choose_task_count
from panelcast.operators.revenue import (
    book_revenue,
    build_panel,
    build_product_span_lookup,
    standardize,
)
from panelcast.operators.screening import screen_exports
from panelcast.operators.validation import Expectations, raise_if_broken, table_audit
from panelcast.plans.outputs import Outputs
from panelcast.sources.csv_tables import read_csv, write_csv
from panelcast.workspace import checkpointed, run_concurrently


def build_cleaning_stages(
    exports_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> dict[str, tuple[DataFrame, Expectations]]:
    """Return each stage's DataFrame and data quality expectations, keyed by stage name."""
    raw_df = exports_df.withColumn("date", file_month(col("source_file"))).filter(
        col("date").isNotNull()
    )
    screened_df = screen_exports(exports_df, rules)
    span_lookup = build_product_span_lookup(screened_df, rules)
    dated_revenue_df = book_revenue(screened_df, span_lookup, rules).select(
        "source_row", "source_file", *PANEL_KEY, "revenue"
    )
    panel = build_panel(screened_df, span_lookup, rules).checkpointed()
    return {
        "01_raw_data": (raw_df, Expectations(filled=["date"], not_empty=True)),
        "02_product_mapping": (
            standardize(exports_df, span_lookup, rules),
            Expectations(filled=["product"]),
        ),
        "03_revenue_assignment": (dated_revenue_df, Expectations(filled=["revenue"])),
        "04_master_data": (
            panel.rows(),
            Expectations(filled=[*PANEL_KEY, "revenue"], key=PANEL_KEY),
        ),
        "05_engineered_data": (
            build_feature_table(panel),
            Expectations(filled=FEATURE_TABLE_COLUMNS),
        ),
    }


def audit_stages(
    exports_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Audit every stage as a dry run, without writing snapshots."""
    audit_dfs = (
        table_audit(df, name, expected)
        for name, (df, expected) in build_cleaning_stages(exports_df, rules).items()
    )
    return reduce(DataFrame.unionByName, audit_dfs)


def snapshot(
    outputs: Outputs, stage: str, table: DataFrame, expected: Expectations
) -> DataFrame:
    """Overwrite a stage's gzipped CSV snapshot, read it back and return its audit. Raises if validation fails."""
    path = outputs.path(f"snapshots/{stage}")
    write_csv(table, path, compressed=True)
    snapshot_df = read_csv(outputs.spark, path, table.schema)
    if expected.key:
        # Partial aggregation cannot reduce keys that should be unique, and co-located rows compress well in the shuffle.
        snapshot_df = snapshot_df.repartition(
            choose_task_count(outputs.spark, table.count()),
            *(expected.key[:-1] or expected.key),
        )
    audit_df = checkpointed(table_audit(snapshot_df, stage, expected))
    raise_if_broken(audit_df.first(), expected)
    return audit_df


def snapshot_stages(
    exports_df: DataFrame, outputs: Outputs, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Snapshot all stages and return the row count, date range and total revenue of each."""
    stages = build_cleaning_stages(exports_df, rules)
    audit_dfs = run_concurrently(
        outputs.spark,
        *(partial(snapshot, outputs, name, *stage) for name, stage in stages.items()),
    )
    return reduce(DataFrame.unionByName, audit_dfs).select(
        col("table_name").alias("stage"),
        "n_rows",
        "first_date",
        "last_date",
        "total_revenue",
    )
