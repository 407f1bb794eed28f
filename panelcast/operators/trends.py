"""Revenue time series analysis: growth, seasonality, autocorrelation and drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    month,
    transform,
    when,
)

from panelcast.config import HOLDOUT_START, PANEL_KEY
from panelcast.functions.amounts import sum_amounts, safe_divide
from panelcast.functions.series import (
    bind_once,
    exact_sum,
    integers,
    prefix_sums,
    total,
)
from panelcast.operators.features import lagged_revenue
from panelcast.operators.panel import Panel
from panelcast.operators.ranking import add_running_totals

MONTHS_PER_YEAR = 12


def compute_year_over_year(panel: Panel) -> DataFrame:
    """Compare monthly and year-to-date revenue with the same period of the prior year."""

    def sum_year_to_date(months_back: int) -> Column:
        end_index = col("index") + 1 - months_back
        return (
            col("sums")[end_index]
            - col("sums")[greatest(end_index - month("date"), lit(0))]
        )

    def compute_growth(current: Column, baseline: Column) -> Column:
        return safe_divide(current - baseline, F.abs(baseline))

    panel_with_sums = panel.with_series(
        panel.series.withColumn("sums", prefix_sums(col("history")))
    )
    revenue = col("revenue")
    prior = lagged_revenue(MONTHS_PER_YEAR)
    ytd = sum_year_to_date(0)
    prior_ytd = sum_year_to_date(MONTHS_PER_YEAR)
    return panel_with_sums.by_month(skip=MONTHS_PER_YEAR).select(
        *PANEL_KEY,
        revenue,
        prior.alias("prior_revenue"),
        compute_growth(revenue, prior).alias("growth"),
        ytd.alias("ytd"),
        prior_ytd.alias("prior_ytd"),
        compute_growth(ytd, prior_ytd).alias("ytd_growth"),
    )


def compute_revenue_bridge(panel: Panel) -> DataFrame:
    """Break down the year-over-year revenue change by cause, per product and month.

    A series has ``started`` or ``stopped`` if it has revenue in only one of the two months; the others
    have ``grown`` or ``shrunk``. The four components sum exactly to ``revenue`` minus ``prior_revenue``.
    """
    current = col("revenue")
    prior = lagged_revenue(MONTHS_PER_YEAR)
    cause = (
        when(prior == 0, "started")
        .when(current == 0, "stopped")
        .when(current > prior, "grown")
        .otherwise("shrunk")
    )
    changes_df = panel.by_month(skip=MONTHS_PER_YEAR).withColumns(
        {"prior": prior, "change": current - prior, "cause": cause}
    )
    components = (
        sum_amounts(when(col("cause") == name, col("change"))).alias(name)
        for name in ("started", "stopped", "grown", "shrunk")
    )
    return changes_df.groupBy("product", "date").agg(
        sum_amounts("prior").alias("prior_revenue"),
        *components,
        sum_amounts(current).alias("revenue"),
    )


def compute_seasonal_indices(panel: Panel) -> DataFrame:
    """Compute revenue relative to the centred twelve-month moving average, per product and calendar month."""
    totals_df = (
        panel.rows()
        .groupBy("product", "date")
        .agg(sum_amounts("revenue").alias("revenue"))
    )
    date_window = Window.partitionBy("product").orderBy("date")
    half_year = MONTHS_PER_YEAR // 2
    # The trend scaled by 24, to keep it exact. Null unless the months at both ends of the window exist.
    scaled_trend = (
        2 * F.sum("revenue").over(date_window.rowsBetween(1 - half_year, half_year - 1))
        + F.lag("revenue", half_year).over(date_window)
        + lead("revenue", half_year).over(date_window)
    )
    ratios_df = (
        totals_df.withColumn("weighted", scaled_trend)
        .filter(col("weighted") > 0)
        .groupBy("product", month("date").alias("month"))
        .agg(
            count("*").cast("int").alias("n_years"),
            avg(
                safe_divide(col("revenue") * (2 * MONTHS_PER_YEAR), col("weighted"))
            ).alias("mean_ratio"),
        )
    )
    product_mean = avg("mean_ratio").over(Window.partitionBy("product"))
    return ratios_df.withColumn(
        "seasonal_index", safe_divide(col("mean_ratio"), product_mean)
    )


def compute_autocorrelations(panel: Panel, max_lag: int = MONTHS_PER_YEAR) -> DataFrame:
    """Compute the pooled autocorrelation per product and lag, with each series centred on its own mean."""
    n_months = panel.months.length
    history = col("history")

    # Scaling by n_months keeps deviations exact, so they are 0 for a constant series. The factor cancels in the ratio.
    def compute_scaled_deviations(series_total: Column) -> Column:
        return transform(
            history, lambda amount: (amount * n_months - series_total).cast("double")
        )

    def sum_lagged_products(lag: Column) -> Column:
        deviations = col("deviations")
        return total(
            transform(
                F.slice(deviations, lag + 1, n_months),
                lambda deviation, index: deviation * deviations[index],
            )
        )

    lag = col("lag_months")
    return (
        panel.series.select(
            "product",
            bind_once(exact_sum(history), compute_scaled_deviations).alias(
                "deviations"
            ),
        )
        .withColumn("squares", sum_lagged_products(lit(0)))
        .withColumn("lag_months", explode(integers(1, min(max_lag + 1, n_months))))
        .groupBy("product", lag)
        .agg(
            F.sum(n_months - lag).alias("n_pairs"),
            safe_divide(F.sum(sum_lagged_products(lag)), F.sum("squares")).alias(
                "correlation"
            ),
        )
    )


def compute_drift(df: DataFrame, cutoff: date = HOLDOUT_START) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per product between revenue before ``cutoff`` and on or after it."""
    splits = {"train": col("date") < cutoff, "test": col("date") >= cutoff}
    counts_df = df.groupBy("product", "revenue").agg(
        *(
            count_if(condition).alias(f"n_{split}")
            for split, condition in splits.items()
        )
    )
    cumulative_df = add_running_totals(
        counts_df,
        ["revenue"],
        {split: col(f"n_{split}") for split in splits},
        group=["product"],
    ).filter((col("train_total") > 0) & (col("test_total") > 0))

    def compute_zero_share(split: str) -> Column:
        return safe_divide(
            F.sum(when(col("revenue") == 0, col(f"n_{split}")).otherwise(0)),
            F.sum(f"n_{split}"),
        )

    train_cdf, test_cdf = (
        safe_divide(col(split), col(f"{split}_total")) for split in splits
    )
    return cumulative_df.groupBy("product").agg(
        *(F.sum(f"n_{split}").alias(f"n_{split}") for split in splits),
        *(compute_zero_share(split).alias(f"zero_share_{split}") for split in splits),
        F.max(F.abs(train_cdf - test_cdf)).alias("distance"),
    )
