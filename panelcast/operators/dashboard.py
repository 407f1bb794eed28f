"""Build the dashboard tables for actual and forecast revenue.

History and forecasts are unioned into one *timeline* of ``kind``, ``branch``, ``product``, ``date``
and an amount. Requests are resolved with equi-joins on their *scope*, the branch and product that they
filter by, so the cost scales with the result size rather than with requests times rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dayofmonth,
    explode,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    trunc,
    when,
)

from panelcast.config import ALL, PANEL_KEY, SERIES_KEY
from panelcast.operators.joins import LookupTable, salted_join
from panelcast.operators.layout import choose_task_count
from panelcast.operators.ranking import top_n_per_group, rank_distinct_labels
from panelcast.workspace import run_concurrently

PREVIEW_ROWS = 50

# Estimated timeline rows per single-branch scope. Only used to choose the partition count.
_ROWS_PER_SCOPE = 500

# The column combinations that a request can filter by.
_SCOPES = (("branch", "product"), ("branch",), ("product",), ())


def build_timeline(history_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Union history (kind Actual, with ``revenue``) and forecasts (kind Forecast, with ``forecast``)."""
    actual_rows_df = history_df.select(
        *PANEL_KEY, lit("Actual").alias("kind"), "revenue"
    )
    forecast_rows_df = forecasts_df.select(
        *PANEL_KEY, lit("Forecast").alias("kind"), "forecast"
    )
    return actual_rows_df.unionByName(forecast_rows_df, allowMissingColumns=True)


def filter_rows(
    df: DataFrame,
    branch: str | None = None,
    product: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter by branch, product and date range. ``All`` or ``None`` disables a filter; the range needs both dates."""
    for name, value in (("branch", branch), ("product", product)):
        if value not in (None, ALL):
            df = df.filter(col(name) == value)
    return df.filter(col("date").between(start, end)) if start and end else df


def _total_value() -> Column:
    return coalesce(F.sum("revenue").cast("double"), F.sum("forecast")).alias("value")


def compute_monthly_totals(timeline_df: DataFrame) -> DataFrame:
    """Return the total ``value`` per kind and month, for the chart's actual and forecast lines."""
    return timeline_df.groupBy("kind", "date").agg(_total_value())


def build_preview(timeline_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows per kind, ordered by branch, product and date, with their ``position``."""
    return top_n_per_group(timeline_df, ["kind"], PANEL_KEY, limit)


def _scope_key(columns: Sequence[str]) -> Column:
    """Build a row's join key for requests that filter by exactly ``columns``. A null field means no filter."""
    no_filter = lit(None).cast("string")
    return struct(
        *(
            (col(name) if name in columns else no_filter).alias(name)
            for name in SERIES_KEY
        )
    )


def _normalize_requests(requests_df: DataFrame) -> DataFrame:
    """Return each request's ``scope`` and ``period``. Periods are aligned to months so that more can be deduplicated."""
    start = col("start_date")
    end = col("end_date")
    is_bounded = start.isNotNull() & end.isNotNull()
    first = when(dayofmonth(start) == 1, start).otherwise(
        add_months(trunc(start, "month"), 1)
    )
    period = struct(
        when(is_bounded, first).alias("first"),
        when(is_bounded, trunc(end, "month")).alias("last"),
    )
    scope = struct(*(nullif(col(name), lit(ALL)).alias(name) for name in SERIES_KEY))
    return requests_df.select(
        "request_id", scope.alias("scope"), period.alias("period")
    )


def _is_in_period(month: Column) -> Column:
    return coalesce(month.between(col("period.first"), col("period.last")), lit(True))


def _explode_scopes(df: DataFrame, scopes: Sequence[Sequence[str]]) -> DataFrame:
    return df.withColumn("scope", explode(array(*map(_scope_key, scopes))))


def _explode_requested_scopes(
    df: DataFrame, scopes: Sequence[Sequence[str]], scope_lookup: LookupTable
) -> DataFrame:
    """Explode each row by ``scopes`` and keep only the requested ones."""
    return _explode_scopes(df, scopes).join(scope_lookup.frame, "scope", "left_semi")


def compute_request_totals(timeline_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the total ``value`` of the matching timeline rows per request, kind and month."""
    filters_df = _normalize_requests(requests_df)
    scope_lookup = LookupTable.of(filters_df.select("scope").distinct())
    agg_exprs = count("*").alias("n_rows"), _total_value()
    filled_df = timeline_df.fillna("", list(SERIES_KEY))
    if scope_lookup.local is not None:
        totals_df = (
            _explode_requested_scopes(filled_df, _SCOPES, scope_lookup)
            .groupBy("scope", "kind", "date")
            .agg(*agg_exprs)
        )
    else:
        # Too large to broadcast. Pre-aggregate, since the widest scope would be a hot key in the shuffle join.
        grouped = filled_df.groupingSets(
            [[*columns, "kind", "date"] for columns in _SCOPES],
            *SERIES_KEY,
            "kind",
            "date",
        )
        totals_df = _explode_requested_scopes(
            grouped.agg(*agg_exprs), [SERIES_KEY], scope_lookup
        )
    charts_df = totals_df.groupBy("scope").agg(
        collect_list(struct("kind", "date", "n_rows", "value")).alias("points")
    )
    joined_df = salted_join(filters_df, charts_df, ["scope"], spread_by="request_id")
    return (
        joined_df.select("request_id", "period", inline("points"))
        .filter(_is_in_period(col("date")))
        .drop("period")
    )


def build_request_previews(
    timeline_df: DataFrame, requests_df: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` matching rows per request and kind, ordered by branch, product and date.

    For any period, only the first ``limit`` rows per scope and month can appear in a preview. These candidates
    are collected and sorted once per requested scope, then sliced to a page once per distinct filter.
    """
    values_df = timeline_df.select(
        "kind",
        *PANEL_KEY,
        coalesce(col("revenue").cast("double"), "forecast").alias("value"),
    )
    filters_df = _normalize_requests(requests_df)
    distinct_filters_df = filters_df.drop("request_id").distinct()
    scopes_df = filters_df.select("scope.*").distinct()
    candidates_df = _collect_branch_candidates(values_df, scopes_df, limit).unionByName(
        _collect_network_candidates(values_df, limit)
    )
    page = F.slice(
        F.filter("candidates", lambda row: _is_in_period(row["date"])), 1, max(limit, 0)
    )
    pages_df = (
        salted_join(distinct_filters_df, candidates_df, ["scope"], "period")
        .withColumn("page", page)
        .drop("candidates")
    )
    joined_df = salted_join(
        filters_df, pages_df, ["scope", "period"], spread_by="request_id"
    )
    exploded_df = joined_df.select(
        "request_id", "kind", posexplode("page").alias("index", "row")
    )
    return exploded_df.select(
        "request_id", "kind", (col("index") + 1).alias("position"), "row.*"
    )


def _collect_preview_candidates(
    scoped_df: DataFrame, limit: int, *partition_cols: str
) -> DataFrame:
    """Collect the first ``limit`` rows of every month into one sorted ``candidates`` array per scope and kind."""
    top_rows_df = top_n_per_group(
        scoped_df, [*partition_cols, "scope", "kind", "date"], SERIES_KEY, limit
    )
    sorted_rows = sort_array(collect_list(struct(*PANEL_KEY, "value")))
    return (
        top_rows_df.groupBy(*partition_cols, "scope", "kind")
        .agg(sorted_rows.alias("candidates"))
        .drop(*partition_cols)
    )


def _collect_branch_candidates(
    df: DataFrame, scopes_df: DataFrame, limit: int
) -> DataFrame:
    """Collect preview candidates for the requested scopes that filter by branch, shuffling ``df`` only once."""
    n_tasks = choose_task_count(df.sparkSession, scopes_df.count() * _ROWS_PER_SCOPE)
    branch_scopes_df = scopes_df.groupBy("branch").agg(
        bool_or(isnull("product")).alias("is_whole"),
        collect_set("product").alias("products"),
    )
    joined_df = df.repartition(n_tasks, "branch").join(
        branch_scopes_df.hint("shuffle_hash"), "branch"
    )
    scopes = array(
        when(col("is_whole"), _scope_key(["branch"])),
        when(array_contains("products", col("product")), _scope_key(SERIES_KEY)),
    )
    return _collect_preview_candidates(
        joined_df.withColumn("scope", explode(scopes)).filter(isnotnull("scope")),
        limit,
        "branch",
    )


def _collect_network_candidates(df: DataFrame, limit: int) -> DataFrame:
    """Collect preview candidates per product and network-wide. The latter are a subset of the per-product rows."""
    top_rows_df = top_n_per_group(
        df, ["product", "kind", "date"], ["branch"], limit
    ).drop("position")
    scopes = array_distinct(array(_scope_key(["product"]), _scope_key([])))
    return _collect_preview_candidates(
        top_rows_df.withColumn("scope", explode(scopes)), limit
    )


def build_filter_options(history_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Return each dimension's sorted options, ``All`` first, and the date range from first actual to last forecast."""
    spark = history_df.sparkSession
    labels_df, (start,), (end,) = run_concurrently(
        spark,
        lambda: rank_distinct_labels(history_df, SERIES_KEY),
        history_df.agg(F.min("date")).first,
        forecasts_df.agg(F.max("date")).first,
    )
    all_option_df = spark.range(1).select(
        explode(lit(list(SERIES_KEY))).alias("dimension"),
        lit(0).alias("position"),
        lit(ALL).alias("label"),
    )
    return all_option_df.unionByName(labels_df).withColumns(
        {"range_start": lit(start).cast("date"), "range_end": lit(end).cast("date")}
    )


def compute_level_totals(timeline_df: DataFrame) -> DataFrame:
    """Return monthly ``actual`` and ``forecast`` totals per branch, per product and overall."""
    level = (
        when(grouping("branch") == 0, "branch")
        .when(grouping("product") == 0, "product")
        .otherwise("total")
    )
    return (
        timeline_df.groupingSets(
            [["branch", "date"], ["product", "date"], ["date"]], *PANEL_KEY
        )
        .agg(
            level.alias("level"),
            F.sum("revenue").cast("double").alias("actual"),
            F.sum("forecast").alias("forecast"),
        )
        .fillna(ALL, list(SERIES_KEY))
        .select("level", *PANEL_KEY, "actual", "forecast")
    )
