"""Data quality reports on the exports. Each uses map-side aggregation to reduce rows before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    make_date,
    month,
    struct,
    when,
)

from panelcast.config import DEFAULT_RULES, BookingRules
from panelcast.functions.amounts import sum_amounts, zero_amount
from panelcast.functions.labels import extract_label_name
from panelcast.functions.text import is_blank
from panelcast.operators import products
from panelcast.operators.revenue import build_product_name_lookup
from panelcast.operators.screening import (
    OFFICE_COLUMNS,
    select_accepted_rows,
    parse_amount_columns,
    screen_exports,
)
from panelcast.sources.tables import get_revenue_columns


def count_nulls(exports: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count null and blank values per file and column. Defaults to the office, product and revenue columns."""
    columns = columns or [
        *OFFICE_COLUMNS,
        "categori_produk",
        *get_revenue_columns(exports).values(),
    ]

    def build_null_stats(name: str) -> Column:
        column = col(name)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(column.isNull()).alias("n_null"),
            count_if(column.isNotNull() & is_blank(column)).alias("n_blank"),
            F.min(when(column.isNull(), col("source_row"))).alias("first_null_row"),
        )

    file_stats_df = exports.groupBy("source_file").agg(
        array(*map(build_null_stats, columns)).alias("counts")
    )
    return file_stats_df.select("source_file", inline("counts"))


def find_duplicate_keys(dated_df: DataFrame) -> DataFrame:
    """Find (date, branch, product) keys with multiple rows, and the revenue from duplicated amounts."""
    key = ["date", "branch", "product"]
    amount_counts_df = dated_df.groupBy(*key, "revenue").agg(
        count("*").alias("n"), F.min("source_row").alias("first_row")
    )
    n_duplicates = when(col("revenue") != 0, col("n") - 1).otherwise(0)
    return (
        amount_counts_df.groupBy(*key)
        .agg(
            (F.sum("n") - 1).alias("n_extra"),
            F.sum(n_duplicates).alias("n_copies"),
            sum_amounts(n_duplicates * col("revenue")).alias("copied_revenue"),
            F.min("first_row").alias("first_row"),
        )
        .filter(col("n_extra") > 0)
    )


def list_label_mappings(
    standardized_df: DataFrame, code: int | None = None
) -> DataFrame:
    """List the product each raw label was mapped to per month, optionally filtered to one product code."""
    filtered_df = (
        standardized_df
        if code is None
        else standardized_df.filter(col("prod_num") == code)
    )
    counts_df = filtered_df.groupBy(
        "date", col("categori_produk").alias("label"), "prod_num", "product"
    ).count()
    is_renamed = col("product") != extract_label_name(col("label"))
    return counts_df.select(
        "date",
        "label",
        "prod_num",
        "product",
        is_renamed.alias("renamed"),
        col("count").alias("n_rows"),
    )


def find_restatements(
    exports: DataFrame, year: int, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Find amounts for ``year`` that differ between the original files and the next year's files.

    A branch's month is compared only if the branch is in both files.
    """
    screened_df = screen_exports(exports, rules)
    accepted_df = select_accepted_rows(screened_df).filter(
        F.year("file_month").isin(year, year + 1)
    )
    named_df = products.join_product_names(
        products.add_product_key(accepted_df),
        build_product_name_lookup(screened_df, rules),
        rules,
    )
    is_first_report = F.year("file_month") == year
    amount = col("amount")
    totals_df = (
        parse_amount_columns(
            named_df, {"amount": col(get_revenue_columns(exports)[year])}, rules
        )
        .groupBy(
            "branch",
            "product",
            make_date(lit(year), month("file_month"), lit(1)).alias("date"),
        )
        .agg(
            sum_amounts(when(is_first_report, amount)).alias("reported"),
            sum_amounts(when(~is_first_report, amount)).alias("restated"),
            bool_or(is_first_report).alias("in_first"),
            bool_or(~is_first_report).alias("in_second"),
        )
    )
    branch_month_window = Window.partitionBy("branch", "date")
    return (
        totals_df.withColumn(
            "in_both",
            F.max("in_first").over(branch_month_window)
            & F.max("in_second").over(branch_month_window),
        )
        .withColumn("difference", col("restated") - col("reported"))
        .filter(col("in_both") & (col("difference") != 0))
        .drop("in_first", "in_second", "in_both")
    )


def compute_control_totals(
    exports: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute per-file row counts and totals of all parseable amounts, split into booked, rejected and ignored."""
    unused_columns = {}
    for year, name in get_revenue_columns(exports).items():
        booking_file_years = [
            file_year
            for file_year, revenue_year in rules.booked_years
            if revenue_year == year
        ]
        unused_columns[f"unused_{year}"] = when(
            F.year("file_month").isin(booking_file_years), None
        ).otherwise(col(name))

    def sum_columns(names: Iterable[str]) -> Column:
        return sum(
            (coalesce(column_name, zero_amount()) for column_name in names),
            zero_amount(),
        )

    used_amount = sum_columns(
        f"amount_{year_offset}" for year_offset in rules.years_back
    )
    is_rejected = col("reason").isNotNull()
    return (
        parse_amount_columns(screen_exports(exports, rules), unused_columns, rules)
        .groupBy("source_file")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_rejected).alias("n_rejected"),
            sum_amounts(when(~is_rejected, used_amount)).alias("booked_revenue"),
            sum_amounts(when(is_rejected, used_amount)).alias("rejected_revenue"),
            sum_amounts(sum_columns(unused_columns)).alias("ignored_revenue"),
        )
    )
