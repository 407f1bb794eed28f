"""Revenue rankings: top branches per product and revenue concentration across all series."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, lit, posexplode_outer, when

from panelcast.config import SERIES_KEY
from panelcast.functions.amounts import safe_divide
from panelcast.functions.series import exact_sum, slice_months
from panelcast.operators.joins import LookupTable
from panelcast.operators.panel import Panel
from panelcast.operators.ranking import top_n_per_group, add_running_totals
from panelcast.workspace import checkpointed

# ABC classification: a series gets the first tier whose limit exceeds the cumulative share of higher-ranked series.
TIER_LIMITS = (("A", Decimal("0.8")), ("B", Decimal("0.95")))
LAST_TIER = "C"


def top_branches(panel: Panel, top_n: int = 10) -> DataFrame:
    """Return the top branches by revenue per product and year, with their share and prior-year position.

    To avoid a full ranking, a top branch's prior-year position is computed as one plus the number of
    branches that outranked it that year.
    """
    months = panel.months

    def sum_year_revenue(year: int) -> Column:
        return exact_sum(slice_months(col("history"), months.year_span(year)))

    years = range(months.first.year, max(months.last.year, months.first.year) + 1)
    yearly_df = checkpointed(
        panel.series.withColumn("totals", array(*map(sum_year_revenue, years)))
        .select(
            *SERIES_KEY, "totals", posexplode_outer("totals").alias("nth", "revenue")
        )
        .filter(col("nth").isNotNull())
        .select(
            *SERIES_KEY,
            (col("nth") + years.start).alias("year"),
            "revenue",
            get("totals", col("nth") - 1).alias("prior"),
        )
    )
    group_cols = ["product", "year"]
    revenue = col("revenue")
    prior = col("prior")
    leaders_df = top_n_per_group(
        yearly_df.filter(revenue > 0), group_cols, [revenue.desc(), "branch"], top_n
    ).select(
        *group_cols,
        "position",
        *(col(name).alias(f"leader_{name}") for name in ("branch", "revenue", "prior")),
    )
    leader_prior = col("leader_prior")
    outranked_leader = (prior > leader_prior) | (
        (prior == leader_prior) & (col("branch") < col("leader_branch"))
    )
    return (
        yearly_df.join(LookupTable.of(leaders_df).frame, group_cols)
        .groupBy(*leaders_df.columns)
        .agg(
            F.sum(when(revenue > 0, revenue)).alias("total"),
            count_if(outranked_leader).alias("n_ahead"),
        )
        .select(
            *group_cols,
            "position",
            col("leader_branch").alias("branch"),
            col("leader_revenue").alias("revenue"),
            safe_divide(col("leader_revenue"), col("total")).alias("share"),
            when(leader_prior > 0, col("n_ahead") + 1)
            .cast("int")
            .alias("previous_position"),
        )
    )


def compute_revenue_concentration(panel: Panel, recent_months: int = 12) -> DataFrame:
    """Rank all series with positive recent revenue, largest first, and add their cumulative share and tier."""
    recent_span = range(
        max(panel.months.length - recent_months, 0), panel.months.length
    )
    revenue = col("revenue")
    running_total = col("so_far")
    grand_total = col("so_far_total")
    revenue_df = panel.series.select(
        *SERIES_KEY,
        exact_sum(slice_months(col("history"), recent_span)).alias("revenue"),
    )
    ranked_df = add_running_totals(
        checkpointed(revenue_df).filter(revenue > 0),
        order=[revenue.desc(), *SERIES_KEY],
        terms={"position": lit(1), "so_far": revenue},
    )
    tier = lit(LAST_TIER)
    for name, limit in reversed(TIER_LIMITS):
        numerator, denominator = limit.as_integer_ratio()
        tier = when(
            (running_total - revenue) * denominator < grand_total * numerator, name
        ).otherwise(tier)
    return ranked_df.select(
        *SERIES_KEY,
        revenue,
        "position",
        safe_divide(running_total, grand_total).alias("cumulative_share"),
        tier.alias("tier"),
    )
