"""Parsing and normalization of product labels of the form ``<code>. <name>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    upper,
    when,
)

from panelcast.config import BookingRules
from panelcast.functions.text import strip

_CODE_PATTERN = r"(?U)\A\s*+([+-]?[0-9]{1,18})\s*+\."


def extract_label_code(label: Column) -> Column:
    """Extract the integer code before the label's first dot; null if there is none."""
    digits = regexp_extract(label, _CODE_PATTERN, 1)
    return digits.try_cast("bigint")


def extract_label_name(label: Column) -> Column:
    """Return the label without its code prefix, if any, trimmed and uppercased."""
    return upper(strip(regexp_replace(label, _CODE_PATTERN, "")))


def normalize_name(code: Column, name: Column, rules: BookingRules) -> Column:
    """Return the canonical product name after applying renames and then merges."""
    for old, new in rules.renames:
        name = replace(name, lit(old), lit(new))
    for merge in rules.merges:
        name = when(code == merge.code, merge.product).otherwise(name)
    return name


def normalize_code(code: Column, rules: BookingRules) -> Column:
    """Return the canonical product code after applying merges."""
    merged_code = code
    for merge in rules.merges:
        merged_code = when(code == merge.code, merge.into_code).otherwise(merged_code)
    return merged_code
