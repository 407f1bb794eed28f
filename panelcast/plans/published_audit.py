"""Reconcile previously published panel files against the current panel. The files are never modified.

Late-arriving and corrected reports change past months, and renaming a product moves its history to a new key.
Consumers of an older file need to know which of its rows are stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from panelcast.config import PANEL_KEY, SERIES_KEY
from panelcast.operators.joins import LookupTable
from panelcast.operators.layout import choose_task_count
from panelcast.operators.panel import Panel
from panelcast.sources.text_files import TextFileSource
from panelcast.workspace import checkpointed

# Half of the smallest amount that can be booked.
TOLERANCE = 5e-7

_PUBLISHED_SCHEMA = "branch string, product string, date date, revenue double"


def outdated_figures(path: str, panel: Panel) -> DataFrame:
    """Compare the CSV file at ``path``, or each file under it, with ``panel`` over that file's date range.

    Returns one row per mismatched ``file_path``, branch, product and date, with the ``published_revenue``, the
    panel's ``revenue`` and a ``status``: ``missing`` (key not in the file), ``obsolete`` (key not in the panel) or
    ``changed``. A null amount counts as changed. For duplicate keys in a file, the amount with the largest
    absolute difference is reported.
    """
    published_df = TextFileSource.at(panel.series.sparkSession, path).table(
        _PUBLISHED_SCHEMA
    )
    months = lit(
        [panel.months.month(index) for index in range(panel.months.length)]
    ).cast("array<date>")
    file_aggs = (
        F.min("date").alias("first"),
        F.max("date").alias("last"),
        count("*").alias("n_rows"),
    )
    file_stats_df = checkpointed(published_df.groupBy("file_path").agg(*file_aggs))
    num_partitions = choose_task_count(
        file_stats_df.sparkSession,
        file_stats_df.agg(zeroifnull(F.sum("n_rows"))).first()[0],
    )
    file_months_df = file_stats_df.withColumn("date", explode(months)).filter(
        col("date").between(col("first"), col("last"))
    )
    panel_by_file_df = LookupTable.of(
        file_months_df.select("date", "file_path")
    ).attach(panel.rows(), ["date"], spread_by="branch")

    key_cols = ["file_path", *PANEL_KEY]
    revenue = col("revenue")
    actual_df = published_df.select(
        *key_cols, revenue.alias("stated"), lit(True).alias("in_file")
    )
    expected_df = panel_by_file_df.dropna(subset="file_path").select(
        *key_cols, revenue.cast("double")
    )
    # Partition by series to co-locate its rows, which compresses several times better than shuffling on the full key.
    comparison_df = (
        actual_df.unionByName(expected_df, allowMissingColumns=True)
        .repartition(num_partitions, *SERIES_KEY)
        .groupBy(*key_cols)
        .agg(
            F.max("in_file").alias("in_file"),
            F.min("stated").alias("lowest"),
            F.max("stated").alias("highest"),
            F.max(revenue).alias("revenue"),
        )
    )
    min_published = col("lowest")
    max_published = col("highest")
    published_revenue = when(
        revenue - min_published > max_published - revenue, min_published
    ).otherwise(max_published)
    status = (
        when(col("in_file").isNull(), "missing")
        .when(revenue.isNull(), "obsolete")
        .when(
            published_revenue.isNull()
            | (F.abs(published_revenue - revenue) > TOLERANCE),
            "changed",
        )
    )
    status_df = comparison_df.select(
        *key_cols,
        status.alias("status"),
        published_revenue.alias("published_revenue"),
        revenue,
    )
    return status_df.dropna(subset="status")
