"""Parsing and arithmetic for revenue amounts as exact decimals.

Amounts stay decimal through every aggregation, so totals do not depend on partitioning and
reversals cancel to exactly 0. They are cast to double only in results and model features.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY_TYPE = "decimal(28,6)"
MICROS_PER_UNIT = 1_000_000
AMOUNT_LIMIT = 1e15

# Common spreadsheet placeholders for missing values.
NULL_TOKENS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_PADDED_NUMBER_PATTERN = rf"(?U)\A\s*+({NUMBER_PATTERN})\s*+\z"
_MISSING_PATTERN = rf"(?U)\A\s*+(?:{'|'.join(NULL_TOKENS)})?\s*+\z"
_ZERO_THRESHOLD = 0.1 / MICROS_PER_UNIT


def zero_amount() -> Column:
    """Return a zero literal of type ``MONEY_TYPE``."""
    return lit(0).cast(MONEY_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts to an exact sum, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount).cast(MONEY_TYPE), zero_amount())


def is_missing(cell: Column) -> Column:
    """Return whether a cell is null, blank or a null token. Malformed values do not count as missing."""
    return cell.isNull() | cell.rlike(_MISSING_PATTERN)


def extract_number_text(cell: Column) -> Column:
    """Extract the trimmed numeric string, replacing a decimal comma with a dot; empty if the cell is not numeric."""
    return regexp_extract(replace(cell, lit(","), lit(".")), _PADDED_NUMBER_PATTERN, 1)


def to_amount(text: Column) -> Column:
    """Cast :func:`extract_number_text` output to a six-place decimal (HALF_UP); null if empty or out of range."""
    # Check the magnitude as a double first, because a decimal cast would expand an arbitrarily large exponent.
    magnitude = F.abs(text.try_cast("double"))
    just_below_limit = (magnitude == AMOUNT_LIMIT) & text.rlike(r"\A[+-]?[0.]*+9")
    in_range = (magnitude >= _ZERO_THRESHOLD) & (
        (magnitude < AMOUNT_LIMIT) | just_below_limit
    )
    return when(in_range, text.try_cast(MONEY_TYPE)).when(
        magnitude < _ZERO_THRESHOLD, zero_amount()
    )


def with_amounts(df: DataFrame, cells: Mapping[str, Column]) -> DataFrame:
    """Add a parsed amount column for each entry in ``cells``. Unparseable values become null."""
    # Use two projections so the regex runs once per cell and the generated code stays small.
    extracted_df = df.withColumns(
        {name: extract_number_text(cell) for name, cell in cells.items()}
    )
    return extracted_df.withColumns({name: to_amount(col(name)) for name in cells})


def drop_thousands_dots(cell: Column) -> Column:
    """Convert ``1.234,56`` to ``1234,56``. Dots count as thousands separators only before a single comma."""
    integer_part = replace(substring_index(cell, ",", 1), lit("."))
    normalized = concat(integer_part, lit(","), substring_index(cell, ",", -1))
    return when(cell.rlike(r"\A[^,.]*+\.[^,]*+,[^,]*+\z"), normalized).otherwise(cell)


def exact_mean(*amounts: Column) -> Column:
    """Return the row-wise mean of the amounts as a double; exactly 0 when they cancel out."""
    return sum(amounts[1:], amounts[0]).cast("double") / len(amounts)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether a double is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type used in results."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
