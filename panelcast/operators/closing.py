"""Month-end close reports: late-arriving data and revenue estimates as of the close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    when,
)

from panelcast.functions.amounts import sum_amounts, zero_amount

# A month's books close at the end of this day of the following month.
CLOSING_DAY = 10


def _select_due_rows(dated_df: DataFrame, closing_day: int) -> DataFrame:
    """Keep rows for their file's own month and add ``days_late``. Prior-year rows have no due date and are excluded."""
    close_date = date_add(add_months("date", 1), closing_day - 1)
    due_df = dated_df.filter(col("date") == col("file_month"))
    return due_df.withColumn(
        "days_late", datediff(col("loaded_at").cast("date"), close_date)
    )


def summarize_late_arrivals(
    dated_df: DataFrame, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Summarize the rows that arrived after the close, per month and product."""
    is_late = col("days_late") > 0
    return (
        _select_due_rows(dated_df, closing_day)
        .groupBy("date", "product")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_late).alias("n_late"),
            count_distinct(when(is_late, col("branch"))).alias("n_late_branches"),
            sum_amounts(when(~is_late, col("revenue"))).alias("revenue_at_close"),
            sum_amounts("revenue").alias("final_revenue"),
            greatest(F.max("days_late"), lit(0)).alias("max_days_late"),
        )
    )


def estimate_at_close(dated_df: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Estimate each month's final revenue as of the close, alongside the actual final revenue.

    A branch that reported the previous month but not this one counts as awaited, and its previous
    revenue is carried forward. The estimate uses only rows that had arrived by the close.
    """
    revenue = col("revenue")
    days_late = col("days_late")
    month_offset = col("ahead")
    days_between_closes = datediff(add_months("date", 2), add_months("date", 1))
    reports_df = (
        _select_due_rows(dated_df, closing_day)
        .groupBy("branch", "date")
        .agg(
            F.sum(when(days_late <= 0, revenue)).alias("by_close"),
            F.sum(when(days_late <= days_between_closes, revenue)).alias(
                "by_next_close"
            ),
            F.sum(revenue).alias("final"),
        )
    )
    # Emit each report twice: for its own month and as the fallback for the next month.
    branch_months_df = (
        reports_df.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("branch", add_months("date", month_offset).alias("date"))
        .agg(
            F.max(when(month_offset == 0, col("by_close"))).alias("received"),
            F.max(when(month_offset == 0, col("final"))).alias("final"),
            F.max(when(month_offset == 1, col("by_next_close"))).alias("previous"),
        )
    )
    imputed_revenue = when(col("received").isNull(), col("previous"))
    return (
        branch_months_df.groupBy("date")
        .agg(
            count("received").alias("n_reported"),
            count(imputed_revenue).alias("n_awaited"),
            sum_amounts("received").alias("revenue_at_close"),
            sum_amounts(coalesce("received", "previous", zero_amount())).alias(
                "estimate"
            ),
            F.sum("final").alias("final_revenue"),
        )
        .filter(col("final_revenue").isNotNull())
    )
