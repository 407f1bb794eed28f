"""Build the office hierarchy of regions, parent offices (kcu) and branches, and roll up revenue along it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    size,
    struct,
    unix_date,
    when,
)

from panelcast.config import ALL
from panelcast.functions.amounts import sum_amounts, safe_divide
from panelcast.functions.months import MonthAxis
from panelcast.functions.text import is_blank
from panelcast.operators.panel import Panel, build_histories
from panelcast.workspace import checkpointed

UNKNOWN = "UNKNOWN"

# A node at depth n is identified by the first n of these columns.
HIERARCHY_COLUMNS = ("region", "kcu", "branch")
HIERARCHY_LEVELS = ("total", *HIERARCHY_COLUMNS)
BRANCH_DEPTH = len(HIERARCHY_COLUMNS)


def build_hierarchy(dated_df: DataFrame) -> DataFrame:
    """Map each branch to the region and parent office of its latest row that has both.

    ``n_placements`` counts the branch's distinct (region, kcu) pairs. ``shared_name`` is true if two
    of them occur in the same file month, which means that several offices share the branch name.
    """
    has_placement = ~is_blank(col("region")) & ~is_blank(col("kcu"))
    monthly_df = dated_df.groupBy(
        "branch",
        "file_month",
        *(when(has_placement, col(name)).alias(name) for name in ("region", "kcu")),
    ).agg(F.min("source_row").alias("source_row"))

    month = when(col("region").isNotNull(), col("file_month"))
    recency_key = struct(
        (-unix_date(month)).alias("age"), "source_row", "region", "kcu"
    )
    placements_df = monthly_df.groupBy("branch", "region", "kcu").agg(
        F.min(when(month.isNotNull(), recency_key)).alias("latest"),
        collect_list(month).alias("months"),
    )
    return (
        placements_df.select(
            "branch", "latest", posexplode_outer("months").alias("nth", "month")
        )
        .groupBy("branch")
        .agg(
            *(
                coalesce(F.min("latest")[name], lit(UNKNOWN)).alias(name)
                for name in ("region", "kcu")
            ),
            count_if(col("nth") == 0).cast("int").alias("n_placements"),
            (count("month") > size(collect_set("month"))).alias("shared_name"),
        )
    )


def build_branch_panel(dated_df: DataFrame) -> Panel:
    """Build a panel with one series per branch, summed across products, with its ``region`` and ``kcu``."""
    reports_df = checkpointed(
        dated_df.groupBy(*HIERARCHY_COLUMNS, "file_month", "date").agg(
            sum_amounts("revenue").alias("revenue"),
            F.min("source_row").alias("source_row"),
        )
    )
    months = MonthAxis.between(*reports_df.agg(F.min("date"), F.max("date")).first())
    monthly_df = reports_df.groupBy("branch", "date").agg(
        sum_amounts("revenue").alias("revenue")
    )
    series_df = build_histories(monthly_df, ["branch"], months).join(
        build_hierarchy(reports_df).select(*HIERARCHY_COLUMNS), "branch"
    )
    return Panel(series_df, months).checkpointed()


def ancestor_path(depth: Column) -> list[Column]:
    """Return the path columns of a row's ancestor at ``depth``, with deeper levels set to ``All``."""
    return [
        when(depth > index, col(name)).otherwise(ALL).alias(name)
        for index, name in enumerate(HIERARCHY_COLUMNS)
    ]


def level_name(depth: Column) -> Column:
    return lit(list(HIERARCHY_LEVELS))[depth]


def aggregate_node_months(branch_panel: Panel) -> DataFrame:
    """Return one row per node and month with its ``depth``, path, ``revenue`` and ``n_active`` branch count."""
    leaves_df = branch_panel.by_month().select(
        lit(BRANCH_DEPTH).alias("depth"),
        *HIERARCHY_COLUMNS,
        "date",
        "revenue",
        (col("revenue") != 0).cast("bigint").alias("n_active"),
    )
    agg_exprs = [
        sum_amounts("revenue").alias("revenue"),
        F.sum("n_active").alias("n_active"),
    ]
    ancestors_df = (
        leaves_df.groupBy("region", "kcu", "date")
        .agg(lit(ALL).alias("branch"), *agg_exprs)
        .withColumn("depth", explode(lit(list(range(BRANCH_DEPTH)))))
        .groupBy("depth", *ancestor_path(col("depth")), "date")
        .agg(*agg_exprs)
    )
    return leaves_df.unionByName(ancestors_df)


def roll_up_revenue(branch_panel: Panel) -> DataFrame:
    """Return each hierarchy node's monthly revenue and its share of the parent's revenue."""
    nodes_df = aggregate_node_months(branch_panel)
    depth = col("depth")
    parents_df = nodes_df.filter(depth < BRANCH_DEPTH).select(
        struct("depth", *HIERARCHY_COLUMNS).alias("parent"),
        "date",
        col("revenue").alias("parent_revenue"),
    )
    return (
        nodes_df.withColumn(
            "parent", struct((depth - 1).alias("depth"), *ancestor_path(depth - 1))
        )
        .join(parents_df, ["parent", "date"], "left")
        .select(
            level_name(depth).alias("level"),
            *HIERARCHY_COLUMNS,
            "date",
            "revenue",
            "n_active",
            safe_divide(col("revenue"), col("parent_revenue")).alias("share_of_parent"),
        )
    )
