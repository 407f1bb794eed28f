"""Dense panel of revenue by branch, product and month.

The panel is stored as one row per series, with monthly values in an array. The array length depends
on the date range rather than the input size, so rows stay small regardless of export volume. Lags,
medians and smoothing become row-local expressions that need no further shuffle or sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode_outer,
    size,
    struct,
    trunc,
    try_element_at,
)

from panelcast.config import PANEL_KEY, SERIES_KEY
from panelcast.functions.amounts import MONEY_TYPE, sum_amounts, zero_amount
from panelcast.functions.months import MonthAxis
from panelcast.operators.joins import LookupTable, cross_join_members
from panelcast.workspace import checkpointed


@dataclass(frozen=True)
class Panel:
    """Revenue series that share one month axis.

    Attributes:
        series: ``branch``, ``product`` and ``history``, an array with one exact amount per month.
        months: Maps array indexes to months.
        is_checkpointed: Whether ``series`` is materialized and cheap to read again.
    """

    series: DataFrame
    months: MonthAxis
    is_checkpointed: bool = False

    @classmethod
    def from_rows(cls, df: DataFrame) -> Panel:
        """Build a panel from a DataFrame with ``branch``, ``product``, ``date`` and ``revenue``.

        Revenue is summed per series and month. Rows with a null key are dropped.
        """
        monthly_df = checkpointed(
            df.dropna(subset=PANEL_KEY)
            .groupBy(*SERIES_KEY, trunc("date", "month").alias("date"))
            .agg(sum_amounts(col("revenue").cast(MONEY_TYPE)).alias("revenue"))
        )
        spans_df = monthly_df.groupBy("product").agg(
            F.min("date").alias("first_booked"), F.max("date").alias("last_booked")
        )
        return densify(monthly_df, LookupTable.of(spans_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Panel:
        """Load a saved panel, which is much cheaper than reprocessing the exports."""
        stored_df = spark.read.parquet(path)
        first_row = stored_df.select("first_month", size("history")).first()
        months = MonthAxis(*first_row) if first_row else MonthAxis.between(None, None)
        return cls(stored_df.drop("first_month"), months, is_checkpointed=True)

    def save(self, path: str) -> None:
        """Write the panel to a new Parquet directory."""
        self.series.withColumn("first_month", lit(self.months.first)).write.parquet(
            path
        )

    def rows(self) -> DataFrame:
        """Return one row per ``branch``, ``product`` and ``date``, with its exact ``revenue``."""
        return self.by_month().select(*PANEL_KEY, "revenue")

    def by_month(self, skip: int = 0) -> DataFrame:
        """Explode each series into monthly rows with ``index``, ``date`` and ``revenue``, omitting the first ``skip``."""
        # Spark adds an array size filter before a non-outer explode, which would evaluate the array twice.
        exploded_df = self.series.select(
            "*", posexplode_outer("history").alias("index", "revenue")
        )
        return exploded_df.filter(col("index") >= skip).withColumn(
            "date", self.months.date_at(col("index"))
        )

    def with_series(self, series_df: DataFrame) -> Panel:
        """Return a panel with the given series and the same month axis."""
        return Panel(series_df, self.months)

    def up_to(self, month: date) -> Panel:
        """Truncate the panel to the months up to and including ``month``."""
        length = min(max(self.months.index_of(month) + 1, 0), self.months.length)
        truncated_df = self.series.withColumn("history", F.slice("history", 1, length))
        return Panel(truncated_df, replace(self.months, length=length))

    def in_order(self) -> Panel:
        """Sort the panel by branch and product. Exploded rows are then in date order without another sort."""
        return self.with_series(self.series.orderBy(*SERIES_KEY))

    def checkpointed(self) -> Panel:
        """Return a checkpointed panel, for jobs that read it several times."""
        return (
            self
            if self.is_checkpointed
            else Panel(checkpointed(self.series), self.months, is_checkpointed=True)
        )


def build_month_axis(product_spans: LookupTable) -> MonthAxis:
    """Build the month axis from the earliest ``first_booked`` to the latest ``last_booked``."""
    if product_spans.local is None:
        return MonthAxis.between(
            *product_spans.frame.agg(
                F.min("first_booked"), F.max("last_booked")
            ).first()
        )
    first_months, last_months = (
        product_spans.local[name].drop_null().to_pylist()
        for name in ("first_booked", "last_booked")
    )
    return MonthAxis.between(
        min(first_months, default=None), max(last_months, default=None)
    )


def build_histories(
    monthly_df: DataFrame, keys: Sequence[str], months: MonthAxis
) -> DataFrame:
    """Collect rows that are unique by ``keys`` and ``date`` into one ``history`` array per key, filling gaps with 0."""
    entries = collect_list(struct(months.index_at(col("date")), "revenue"))
    grouped_df = monthly_df.groupBy(*keys).agg(
        map_from_entries(entries).alias("reported")
    )
    amounts_sql = ", ".join(
        f"coalesce(reported[{index}], 0)" for index in range(months.length)
    )
    return grouped_df.select(
        *keys,
        expr(f"array({amounts_sql})").cast(f"array<{MONEY_TYPE}>").alias("history"),
    )


def cross_join_products(
    branches_df: DataFrame, product_spans: LookupTable
) -> DataFrame:
    """Cross join the rows with every ``product`` that has at least one booking."""
    if product_spans.local is None:
        booked_df = product_spans.frame.filter(col("first_booked").isNotNull())
        return cross_join_members(branches_df, booked_df.select("product").distinct())
    product_names = (
        product_spans.local["product"]
        .filter(product_spans.local["first_booked"].is_valid())
        .unique()
        .sort()
    )
    return branches_df.withColumn(
        "product", explode(lit(product_names.to_pylist()).cast("array<string>"))
    )


def densify(
    monthly_df: DataFrame,
    product_spans: LookupTable,
    months: MonthAxis | None = None,
    by_branch: bool = False,
) -> Panel:
    """Expand each branch in ``monthly_df`` to every product and month, filling missing revenue with 0.

    Args:
        monthly_df: Revenue, unique by branch, product and date.
        product_spans: The products, each with its ``first_booked`` and ``last_booked`` month.
        months: The months to include, all by default. Rows outside this range contribute their branch but no revenue.
        by_branch: Whether ``monthly_df`` is already partitioned by branch, which saves a shuffle.
    """
    months = months or build_month_axis(product_spans)
    if product_spans.local is None:
        histories_df = checkpointed(build_histories(monthly_df, SERIES_KEY, months))
        grid_df = cross_join_products(
            histories_df.select("branch").distinct(), product_spans
        )
        series_df = grid_df.join(histories_df, list(SERIES_KEY), "left")
    else:
        # There are few products and the input is pre-aggregated, so even the largest branch has at
        # most products x months rows. One shuffle by branch covers both aggregations, with no join.
        histories_df = build_histories(
            monthly_df if by_branch else monthly_df.repartition("branch"),
            SERIES_KEY,
            months,
        )
        history_by_product = map_from_entries(
            collect_list(struct("product", "history"))
        )
        grid_df = cross_join_products(
            histories_df.groupBy("branch").agg(history_by_product.alias("by_product")),
            product_spans,
        )
        series_df = grid_df.select(
            *SERIES_KEY, try_element_at("by_product", "product").alias("history")
        )
    return Panel(
        series_df.withColumn(
            "history", coalesce("history", array_repeat(zero_amount(), months.length))
        ),
        months,
    )
