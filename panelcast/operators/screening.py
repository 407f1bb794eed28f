"""Validate export rows and unpivot their year columns into dated amounts."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from panelcast.config import DEFAULT_RULES, BookingRules
from panelcast.functions.amounts import (
    drop_thousands_dots,
    is_missing,
    with_amounts,
    zero_amount,
)
from panelcast.functions.months import file_month
from panelcast.functions.text import is_blank
from panelcast.operators.filtering import filter_without_pushdown
from panelcast.sources.tables import get_revenue_columns

# Maps the exports' office columns to the library's standard column names.
OFFICE_COLUMNS = {"reg": "region", "nama_kcu": "kcu", "nama_kantor": "branch"}


def union_exports(*dfs: DataFrame) -> DataFrame:
    """Union exports with different year columns. Missing columns are null and duplicate rows are kept."""
    cast_dfs = [
        df.withColumns(
            {
                name: col(name).cast("string")
                for name in get_revenue_columns(df).values()
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), cast_dfs
    )


def screen_exports(
    exports_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Validate every export row without dropping any.

    Adds ``file_month``, the rejection ``reason`` and its ``bad_value`` (null for an accepted row),
    and one ``amount_<n>`` for the cell booked n years before the file's month. The amount is 0 if the
    cell is missing or the file does not book that year, and null if it cannot be parsed.
    """
    cells = {f"amount_{offset}": col(f"cell_{offset}") for offset in rules.years_back}
    checks = [
        ("bad_file_name", col("file_month").isNull(), col("source_file")),
        ("no_label", is_blank(col("categori_produk")), col("categori_produk")),
        ("no_branch", is_blank(col("nama_kantor")), col("nama_kantor")),
        *(
            ("bad_amount", col(amount_col).isNull(), cell)
            for amount_col, cell in cells.items()
        ),
    ]
    reason = _first_match([(is_invalid, lit(name)) for name, is_invalid, _ in checks])
    bad_value = _first_match([(is_invalid, value) for _, is_invalid, value in checks])

    dated_df = exports_df.withColumn("file_month", file_month(col("source_file")))
    with_cells_df = dated_df.withColumns(
        {
            f"cell_{offset}": _booked_cell(exports_df, offset, rules)
            for offset in rules.years_back
        }
    )
    return (
        parse_amount_columns(with_cells_df, cells, rules)
        .withColumns(
            {
                amount_col: coalesce(amount_col, when(is_missing(cell), zero_amount()))
                for amount_col, cell in cells.items()
            }
        )
        .withColumns({"reason": reason, "bad_value": bad_value})
        .drop(*(f"cell_{offset}" for offset in rules.years_back))
    )


def _first_match(cases: list[tuple[Column, Column]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def _booked_cell(exports_df: DataFrame, years_back: int, rules: BookingRules) -> Column:
    revenue_columns = get_revenue_columns(exports_df)
    cell = lit(None).cast("string")
    for file_year, revenue_year in rules.booked_years:
        if file_year - revenue_year == years_back and revenue_year in revenue_columns:
            cell = when(
                F.year("file_month") == file_year, col(revenue_columns[revenue_year])
            ).otherwise(cell)
    return cell


def parse_amount_columns(
    df: DataFrame, cells: Mapping[str, Column], rules: BookingRules
) -> DataFrame:
    """Parse each cell into an amount column using the number format in ``rules``; null if it has no valid amount."""
    if rules.grouped_thousands:
        cells = {name: drop_thousands_dots(cell) for name, cell in cells.items()}
    return with_amounts(df, cells)


def booked_months(source_month: Column, rules: BookingRules) -> dict[int, Column]:
    """Map each year offset to the month a file's cell is booked to; null if the file does not book that year."""
    months = {}
    for offset in rules.years_back:
        file_years = [
            file_year
            for file_year, revenue_year in rules.booked_years
            if file_year - revenue_year == offset
        ]
        months[offset] = when(
            F.year(source_month).isin(file_years),
            add_months(source_month, -12 * offset),
        )
    return months


def select_accepted_rows(screened_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with the office columns renamed to their standard names."""
    accepted_df = filter_without_pushdown(screened_df, col("reason").isNull())
    return accepted_df.drop("reason", "bad_value").withColumnsRenamed(OFFICE_COLUMNS)


def select_rejected_rows(screened_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original columns, ``reason`` and ``bad_value``."""
    derived_columns = [
        name
        for name in screened_df.columns
        if name == "file_month" or re.fullmatch(r"amount_\d+", name)
    ]
    return filter_without_pushdown(screened_df, col("reason").isNotNull()).drop(
        *derived_columns
    )


def unpivot_years(
    accepted_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot accepted rows into one row per booked cell, with ``date`` and ``revenue``."""
    booking_structs = [
        struct(month.alias("date"), col(f"amount_{offset}").alias("revenue"))
        for offset, month in booked_months(col("file_month"), rules).items()
    ]
    unpivoted_df = accepted_df.select("*", inline(array(*booking_structs))).filter(
        col("date").isNotNull()
    )
    return unpivoted_df.drop(*(f"amount_{offset}" for offset in rules.years_back))


def extract_amount_cells(exports_df: DataFrame) -> DataFrame:
    """Return every non-null revenue cell with its status (ok, missing or bad), parsed in both number formats."""
    cell_structs = [
        struct(lit(year).alias("measure_year"), col(name).alias("cell"))
        for year, name in get_revenue_columns(exports_df).items()
    ]
    cell, amount = col("cell"), col("amount")
    non_null_df = exports_df.select("source_row", inline(array(*cell_structs))).filter(
        cell.isNotNull()
    )
    parsed_df = with_amounts(non_null_df, {"amount": cell})
    return with_amounts(
        parsed_df, {"regrouped": when(amount.isNull(), drop_thousands_dots(cell))}
    ).select(
        "source_row",
        "measure_year",
        when(amount.isNotNull(), "ok")
        .when(is_missing(cell), "missing")
        .otherwise("bad")
        .alias("status"),
        amount,
        coalesce(amount, "regrouped").alias("grouped_amount"),
    )
