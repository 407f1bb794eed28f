"""Resolve one canonical name per product code, since labels vary between files.

A product is identified by ``PRODUCT_KEY``: its code, or its name if the label has no code.
Every labelled row supplies a candidate name (a "claim") for its key. The highest-priority claim is
selected with ``min``, so claims can be merged in any order: within a scan, across batches or across runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    lit,
    struct,
    unix_date,
    when,
    year,
)

from panelcast.config import DEFAULT_RULES, BookingRules
from panelcast.functions.labels import (
    extract_label_code,
    extract_label_name,
    normalize_name,
)
from panelcast.functions.months import file_month
from panelcast.functions.text import is_blank
from panelcast.operators.filtering import filter_without_pushdown
from panelcast.operators.joins import LookupTable
from panelcast.operators.screening import booked_months

PRODUCT_KEY = ("prod_num", "own_name")

# Optional string column for rows from multiple sources. Breaks ties within a month, ahead of source_row.
DELIVERY = "delivery"

CLAIMS_SCHEMA = (
    "prod_num bigint, own_name string, "
    "claim struct<fallback: boolean, month_rank: int, delivery: string, source_row: bigint, "
    "prod_name: string, name_date: date>, "
    "first_booked date, last_booked date"
)


def add_product_key(df: DataFrame) -> DataFrame:
    """Add ``prod_num``, and ``own_name`` for labels that have no code."""
    label = col("categori_produk")
    with_code_df = df.withColumn("prod_num", extract_label_code(label))
    return with_code_df.withColumn(
        "own_name", when(col("prod_num").isNull(), extract_label_name(label))
    )


def collect_name_claims(
    screened_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the highest-priority ``claim`` and the first and last booked month for each product key.

    Rejected rows also supply claims, provided their file name and label can be parsed. Rows are
    deduplicated by file and label before any label is parsed.
    """
    delivery = col(DELIVERY) if DELIVERY in screened_df.columns else lit("")
    month = col("file_month")
    label = col("categori_produk")
    labels_df = (
        screened_df.groupBy("source_file", "categori_produk", delivery.alias(DELIVERY))
        .agg(
            F.min("source_row").alias("source_row"),
            bool_or(col("reason").isNull()).alias("booked"),
        )
        .withColumn("file_month", file_month(col("source_file")))
    )
    labels_df = filter_without_pushdown(labels_df, month.isNotNull() & ~is_blank(label))
    in_naming_year = year(month) == rules.naming_year
    claim = struct(
        (~in_naming_year).alias("fallback"),
        when(in_naming_year, unix_date(month))
        .otherwise(-unix_date(month))
        .alias("month_rank"),
        DELIVERY,
        "source_row",
        extract_label_name(label).alias("prod_name"),
        month.alias("name_date"),
    )
    booked_dates = when(col("booked"), array(*booked_months(month, rules).values()))
    return merge_name_claims(
        add_product_key(labels_df).select(
            *PRODUCT_KEY,
            claim.alias("claim"),
            array_min(booked_dates).alias("first_booked"),
            array_max(booked_dates).alias("last_booked"),
        )
    )


def merge_name_claims(claims_df: DataFrame) -> DataFrame:
    """Merge claims into one row per product key."""
    return claims_df.groupBy(*PRODUCT_KEY).agg(
        F.min("claim").alias("claim"),
        F.min("first_booked").alias("first_booked"),
        F.max("last_booked").alias("last_booked"),
    )


def dictionary(claims_df: DataFrame) -> DataFrame:
    """Return each product code's name before renames and merges, with the month of its source file."""
    return claims_df.filter(col("prod_num").isNotNull()).select(
        "prod_num", "claim.prod_name", "claim.name_date"
    )


def build_product_catalogue(
    claims_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Add the canonical ``product`` name under which each product key is booked."""
    return claims_df.withColumn(
        "product", normalize_name(col("prod_num"), col("claim.prod_name"), rules)
    )


def join_product_names(
    keyed_df: DataFrame,
    name_lookup: LookupTable,
    rules: BookingRules = DEFAULT_RULES,
    extra_columns: Sequence[str] = (),
    spread_by: Sequence[str] = ("source_file", "source_row"),
) -> DataFrame:
    """Add ``product`` to rows that have a product key.

    Args:
        name_lookup: Maps ``prod_num`` to ``product``. Its columns listed in ``extra_columns`` are also added.
        spread_by: Columns that distinguish the rows of one product, used to distribute them across tasks if the
            lookup cannot be broadcast.
    """
    joined_df = name_lookup.attach(
        keyed_df, ["prod_num"], struct(*spread_by), ["product", *extra_columns]
    )
    fallback_name = normalize_name(col("prod_num"), col("own_name"), rules)
    return joined_df.withColumn("product", coalesce("product", fallback_name))
