"""Detect and fill branch reporting gaps, which the panel cannot distinguish from zero-revenue months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from panelcast.config import PANEL_KEY
from panelcast.functions.months import month_diff
from panelcast.functions.series import integers
from panelcast.operators.panel import Panel
from panelcast.workspace import checkpointed


def collect_covered_months(dated_df: DataFrame) -> DataFrame:
    """Return one row per branch with ``covered``, the sorted months for which it has any row."""
    return dated_df.groupBy("branch").agg(
        sort_array(collect_set("date")).alias("covered")
    )


def find_reporting_gaps(dated_df: DataFrame) -> DataFrame:
    """Return each branch's missing month ranges between its first report and the latest report of any branch."""
    coverage_df = checkpointed(collect_covered_months(dated_df))
    (latest_month,) = coverage_df.agg(F.max(array_max("covered"))).first()
    reports_df = coverage_df.select(
        "*", posexplode("covered").alias("position", "reported")
    )
    next_reported = get("covered", col("position") + 1)
    start = add_months("reported", 1)
    end = coalesce(add_months(next_reported, -1), lit(latest_month))
    return reports_df.filter(start <= end).select(
        "branch",
        start.alias("gap_start"),
        end.alias("gap_end"),
        (month_diff(start, end) + 1).alias("n_months"),
        next_reported.isNull().alias("open_ended"),
    )


def interpolate_gaps(panel: Panel, dated_df: DataFrame) -> DataFrame:
    """Return the panel's rows with ``filled_revenue``, linearly interpolated across reporting gaps.

    Months before a branch's first report and after its last stay 0.
    """
    covered = col("covered")

    def find_nearest_reports(index: Column) -> Column:
        return struct(
            array_max(F.filter(covered, lambda month: month <= index)).alias("before"),
            array_min(F.filter(covered, lambda month: month >= index)).alias("after"),
        )

    nearest_reports_df = (
        collect_covered_months(dated_df)
        .withColumn("covered", transform(covered, panel.months.index_at))
        .select(
            "branch",
            transform(integers(0, panel.months.length), find_nearest_reports).alias(
                "reports"
            ),
        )
    )
    index, history = col("index"), col("history")
    before = col("reports")[index]["before"]
    after = col("reports")[index]["after"]
    is_imputed = coalesce(before < after, lit(False))
    weighted_sum = history[before] * (after - index) + history[after] * (index - before)
    filled = when(is_imputed, weighted_sum.cast("double") / (after - before)).otherwise(
        col("revenue").cast("double")
    )
    monthly_df = panel.with_series(
        panel.series.join(nearest_reports_df, "branch")
    ).by_month()
    return monthly_df.select(
        *PANEL_KEY,
        "revenue",
        filled.alias("filled_revenue"),
        is_imputed.alias("imputed"),
    )
