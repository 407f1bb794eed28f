"""Incrementally update monthly revenue, per-series lag state and spike alerts as export rows arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, month, posexplode, when, year

from panelcast.config import SERIES_KEY
from panelcast.functions.amounts import MONEY_TYPE, cast_decimals_to_double, sum_amounts
from panelcast.functions.months import month_diff
from panelcast.operators.features import LAG_COLUMNS, trailing_mean
from panelcast.operators.outliers import EXTREME_REVENUE, SPIKE_FACTOR
from panelcast.operators.revenue import MONTHLY_KEY, MONTHLY_SCHEMA, aggregate_revenue
from panelcast.plans.ledger import Instalment
from panelcast.sources.stored_table import StoredTable
from panelcast.streaming.base import RevenueStreamJob

# Length of the trailing window used as the baseline for spike detection.
RECENT_MONTHS = 3


class MonthlyRevenueStream(RevenueStreamJob):
    """Maintain revenue per month, branch and canonical product. Product renames also apply to historical revenue."""

    @cached_property
    def table(self) -> StoredTable:
        return StoredTable(
            self.spark,
            self.outputs.path("monthly_revenue"),
            MONTHLY_SCHEMA,
            MONTHLY_KEY,
        )

    def update(self, increment: Instalment) -> None:
        totals_df = increment.sums_for(increment.touched().distinct())
        change_type = when(col("n_rows") == 0, "delete").otherwise("upsert")
        self.table.merge(
            totals_df.withColumn("change_type", change_type), increment.number
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.table.read())


class SeriesStateStream(RevenueStreamJob):
    """Maintain lag features for the next forecast: each reported series' latest month and the two before it."""

    @cached_property
    def table(self) -> StoredTable:
        schema = "branch string, product string, last_date date, " + ", ".join(
            f"{lag} {MONEY_TYPE}" for lag in LAG_COLUMNS
        )
        return StoredTable(
            self.spark, self.outputs.path("series_state"), schema, SERIES_KEY
        )

    def update(self, increment: Instalment) -> None:
        affected_series_df = increment.touched().select(*SERIES_KEY).distinct()
        # A series' latest month never decreases, so the stored state can replace a full history scan
        # unless a product rename regroups that history.
        amounts_df = (
            increment.postings
            if increment.renames
            else self._carried_forward(increment)
        )
        latest_state_df = compute_series_state(
            amounts_df.join(affected_series_df, list(SERIES_KEY), "left_semi")
        )
        states_df = affected_series_df.join(latest_state_df, list(SERIES_KEY), "left")
        change_type = when(col("last_date").isNull(), "delete").otherwise("upsert")
        self.table.merge(
            states_df.withColumn("change_type", change_type), increment.number
        )

    def _carried_forward(self, increment: Instalment) -> DataFrame:
        exploded_lags = posexplode(array(*LAG_COLUMNS)).alias("back", "revenue")
        stored_df = self.table.read(before=increment.number).select("*", exploded_lags)
        previous_amounts_df = stored_df.select(
            *SERIES_KEY, add_months("last_date", -col("back")).alias("date"), "revenue"
        )
        return previous_amounts_df.unionByName(
            increment.added.select(*previous_amounts_df.columns)
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(
            self.table.read().withColumn("trailing_mean_3", trailing_mean())
        )


def compute_series_state(amounts_df: DataFrame) -> DataFrame:
    """Return each series' ``last_date``, with the revenue of that month and the previous two as lag columns."""
    monthly_df = amounts_df.groupBy(*SERIES_KEY, "date").agg(
        sum_amounts("revenue").alias("revenue")
    )
    months_before_last = month_diff(col("date"), col("last_date"))
    return (
        monthly_df.withColumn(
            "last_date", F.max("date").over(Window.partitionBy(*SERIES_KEY))
        )
        .groupBy(*SERIES_KEY, "last_date")
        .agg(
            *(
                sum_amounts(when(months_before_last == offset, col("revenue"))).alias(
                    lag
                )
                for offset, lag in enumerate(LAG_COLUMNS)
            )
        )
    )


class SpikeAlertStream(RevenueStreamJob):
    """Maintain alerts for months with revenue far above the series' trailing mean. Later rows can retract an alert.

    The table's change sets serve as the alert feed: one insert when an alert is raised, and one
    delete when it is retracted.
    """

    @cached_property
    def table(self) -> StoredTable:
        schema = f"date date, branch string, product string, revenue {MONEY_TYPE}, recent_mean double"
        return StoredTable(
            self.spark, self.outputs.path("spike_alerts"), schema, MONTHLY_KEY
        )

    def update(self, increment: Instalment) -> None:
        affected_series_df = increment.touched().select(*SERIES_KEY).distinct()

        def filter_affected_series(df: DataFrame) -> DataFrame:
            return df.join(affected_series_df, list(SERIES_KEY), "left_semi")

        # A changed month affects the next three, and recomputing each of those needs a three-month lookback.
        in_recompute_range = increment.near_touched_months(after=RECENT_MONTHS)
        postings_df = increment.postings.filter(
            increment.near_touched_months(before=RECENT_MONTHS, after=RECENT_MONTHS)
        )
        alerts_df = detect_spikes(
            aggregate_revenue(filter_affected_series(postings_df))
        ).filter(in_recompute_range)
        self.table.sync(
            alerts_df,
            lambda stored_df: filter_affected_series(
                stored_df.filter(in_recompute_range)
            ),
            increment.number,
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.table.read())


def detect_spikes(monthly_df: DataFrame) -> DataFrame:
    """Return months with revenue above both ``EXTREME_REVENUE`` and ``SPIKE_FACTOR`` times a positive trailing mean."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        year("date") * 12 + month("date")
    )
    revenue = col("revenue")
    trailing_sum = col("recent")
    return (
        monthly_df.withColumn(
            "recent",
            F.sum(revenue).over(series_window.rangeBetween(-RECENT_MONTHS, -1)),
        )
        .filter(
            (revenue > EXTREME_REVENUE)
            & (trailing_sum > 0)
            & (revenue * RECENT_MONTHS > trailing_sum * SPIKE_FACTOR)
        )
        .select(
            *MONTHLY_KEY,
            revenue,
            (trailing_sum.cast("double") / RECENT_MONTHS).alias("recent_mean"),
        )
    )
