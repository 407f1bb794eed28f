"""Tests for parsing amounts, labels and file names."""

from __future__ import annotations

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, struct

from panelcast.functions.amounts import drop_thousands_dots, is_missing, with_amounts
from panelcast.functions.labels import extract_label_code, extract_label_name
from panelcast.functions.months import MonthAxis, file_month
from panelcast.functions.text import fold_name, is_blank

CELL_COLUMN = "cell"
NUMBER_LIKE_STRINGS = st.from_regex(
    r" ?[+-]?[0-9]{0,17}[.,]{0,2}[0-9]{0,9}([eE][+-]?[0-9]{0,2})?", fullmatch=True
)


def make_cells_df(spark, texts):
    return spark.range(1).select(
        explode(lit(list(texts)).cast("array<string>")).alias(CELL_COLUMN)
    )


def apply(spark, column_fn, texts) -> dict:
    return dict(
        make_cells_df(spark, texts)
        .select(CELL_COLUMN, column_fn(col(CELL_COLUMN)))
        .collect()
    )


def parse_amounts(spark, texts) -> dict:
    return dict(
        with_amounts(
            make_cells_df(spark, texts), {"amount": col(CELL_COLUMN)}
        ).collect()
    )


def test_parses_amounts(spark):
    valid = {
        "1,5": "1.5",
        "1.234": "1.234",
        "\t+1e3\N{NO-BREAK SPACE}": "1000",
        ",5": "0.5",
        "-0,0000005": "-0.000001",
        "0.00000049999999999999999999999999999999999999999": "0",
        "999999999999999.9999999": "1e15",
        "0e99": "0",
        "7e-999999999999": "0",
        "0" * 60 + "1": "1",
    }
    too_large = ["1e15", "-1000000000000000.01", "1e999999999999"]
    invalid = ["1.234,56", "-", ".", "inf", "1 2", "1.5d", "0x1", "N/A", *too_large]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert parse_amounts(spark, expected) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBER_LIKE_STRINGS, min_size=40))
def test_amounts_match_python_decimal(spark, texts):
    def parse_decimal(text: str) -> Decimal | None:
        text = text.strip().replace(",", ".")
        if (
            not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
            or abs(Decimal(text)) >= 10**15
        ):
            return None
        return Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)

    assert parse_amounts(spark, texts) == {text: parse_decimal(text) for text in texts}


def test_distinguishes_missing_from_invalid_values(spark):
    expected = {
        None: True,
        "": True,
        " N/A ": True,
        "nan": True,
        "NAN": False,
        "N/A?": False,
        "0": False,
    }
    assert apply(spark, is_missing, expected) == expected


def test_drops_thousands_separators_only_before_single_comma(spark):
    expected = {
        "1.234.567,8": "1234567,8",
        "1.5": "1.5",
        "1.2,3,4": "1.2,3,4",
        "1,2.3": "1,2.3",
    }
    assert apply(spark, drop_thousands_dots, expected) == expected


def test_extracts_label_code_and_name(spark):
    expected = {
        "07 . giro": (7, "GIRO"),
        "1. a.b": (1, "A.B"),
        "13.": (13, ""),
        "\t-2.\N{NO-BREAK SPACE}straße ": (-2, "STRASSE"),
        "a. giro": (None, "A. GIRO"),
        "13": (None, "13"),
        "1" * 19 + ". x": (None, "1" * 19 + ". X"),
    }
    assert (
        apply(
            spark,
            lambda label: struct(extract_label_code(label), extract_label_name(label)),
            expected,
        )
        == expected
    )


def test_parses_month_from_file_name(spark):
    expected = {"0125.xlsx": date(2025, 1, 1), "1295.xlsx": date(2095, 12, 1)}
    expected |= dict.fromkeys(
        [
            "1325.xlsx",
            "0025.xlsx",
            "abcd.xlsx",
            "0125.XLSX",
            "0125.xlsx\n",
            " 0125.xlsx",
        ]
    )
    assert apply(spark, file_month, expected) == expected


def test_handles_unicode_whitespace(spark):
    expected = {
        None: True,
        "": True,
        "\t\N{IDEOGRAPHIC SPACE}\x85": True,
        "\N{ZERO WIDTH SPACE}": False,
        " a": False,
    }
    assert apply(spark, is_blank, expected) == expected
    assert list(apply(spark, fold_name, ["\tkc \n\N{NO-BREAK SPACE}é "]).values()) == [
        "KC É"
    ]


def test_month_axis():
    months = MonthAxis.between(date(2024, 11, 1), date(2026, 2, 1))
    assert (months.length, months.last, months.month(16)) == (
        16,
        date(2026, 2, 1),
        date(2026, 3, 1),
    )
    assert [len(months.year_span(year)) for year in range(2023, 2028)] == [
        0,
        2,
        12,
        2,
        0,
    ]
    assert MonthAxis.between(None, None).length == 0
