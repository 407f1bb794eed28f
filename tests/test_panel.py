"""Tests for the cleaning steps, using an example small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from panelcast.config import BookingRules
from panelcast.models.evaluation import compute_baseline_errors
from panelcast.operators import audits, dashboard, products, revenue
from panelcast.operators.features import build_feature_table, build_lag_features
from panelcast.operators.panel import Panel
from panelcast.operators.screening import screen_exports, union_exports
from tests.samples import (
    WORKED_EXAMPLE,
    make_exports_df,
    make_export_rows,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def exports(spark):
    return make_exports_df(spark, make_export_rows(WORKED_EXAMPLE))


@pytest.fixture(scope="module")
def panel(exports):
    return revenue.master_panel(exports).checkpointed()


def test_dictionary_uses_first_name_in_naming_year_with_fallback_to_latest(exports):
    names_df = products.dictionary(
        products.collect_name_claims(screen_exports(exports))
    ).drop("name_date")
    assert collect_sorted_rows(names_df) == [
        (5, "WESEL BARU"),
        (13, "EBATARA BARU"),
        (21, "POSPAY MERCHANT"),
        (23, "PINDAI"),
    ]


def test_panel_is_dense_and_preserves_total_revenue(panel):
    rows = collect_sorted_rows(panel.rows())
    assert len(rows) == 2 * 4 * 26
    assert sum(row[3] for row in rows) == 118
    revenue_by_month = {
        f"{month:%Y-%m}": amount
        for _, product, month, amount in rows
        if amount and product == "BTNPOS BARU"
    }
    assert revenue_by_month == {
        "2024-01": 1.5,
        "2025-01": 2,
        "2026-01": 3,
        "2026-02": 5,
    }


def test_lag_features_cross_year_boundary(panel):
    assert build_feature_table(panel).count() == 2 * 4 * 23
    row = (
        build_lag_features(panel)
        .filter(
            "branch = 'KC A' and product = 'POSPAY MERCHANT' and date = '2026-02-01'"
        )
        .first()
    )
    assert (row.revenue, row.lag_1, row.lag_2, row.lag_3) == (18, 30, 12, 0)
    assert (row.rolling_mean_3, row.trailing_mean_3, row.month, row.year) == (
        20,
        14,
        2,
        2026,
    )


def test_baseline_error(panel):
    assert (
        compute_baseline_errors(panel)
        .filter("method = 'last_month' and level = 'total'")
        .first()
        .mae
        == 2.1875
    )


def test_panel_is_independent_of_row_order_and_partitioning(spark, panel):
    shuffled_df = make_exports_df(
        spark, make_export_rows(WORKED_EXAMPLE)[::-1]
    ).repartition(5)
    assert collect_sorted_rows(
        revenue.master_panel(shuffled_df).rows()
    ) == collect_sorted_rows(panel.rows())


def test_panel_can_be_rebuilt_from_non_zero_rows(panel):
    assert collect_sorted_rows(
        Panel.from_rows(panel.rows().filter("revenue != 0")).rows()
    ) == collect_sorted_rows(panel.rows())


def test_panel_save_load_round_trip(spark, panel, tmp_path):
    panel.save(str(tmp_path / "panel"))
    loaded = Panel.load(spark, str(tmp_path / "panel"))
    assert (loaded.months, collect_sorted_rows(loaded.rows())) == (
        panel.months,
        collect_sorted_rows(panel.rows()),
    )


def test_custom_rules_apply_and_missing_year_column_defaults_to_zero(spark):
    base_schema = "source_row long, source_file string, nama_kantor string, categori_produk string"
    older_df = spark.createDataFrame(
        [(1, "0327.xlsx", "KC", "23. Ebatara", "1.234,5")],
        f"{base_schema}, kinerja_2027 string",
    )
    newer_df = spark.createDataFrame(
        [(2, "0328.xlsx", "KC", "23. Lain", 1.5)], f"{base_schema}, kinerja_2028 double"
    )
    years = ((2027, 2026), (2027, 2027), (2028, 2028))
    rules = BookingRules(
        years, naming_year=2027, renames=(), merges=(), grouped_thousands=True
    )
    monthly_df = revenue.monthly_revenue(union_exports(older_df, newer_df), rules)
    assert collect_sorted_rows(monthly_df.select("date", "product", "revenue")) == [
        (date(2026, 3, 1), "EBATARA", 0),
        (date(2027, 3, 1), "EBATARA", Decimal("1234.5")),
        (date(2028, 3, 1), "EBATARA", Decimal("1.5")),
    ]


def test_label_mappings_can_be_filtered_by_product_code(exports):
    history_df = audits.list_label_mappings(
        revenue.standardize_exports(exports), code=13
    )
    assert [row[1] for row in collect_sorted_rows(history_df)] == [
        "13. Ebatara Lama",
        "13. Ebatara Baru",
        "13. Nama Februari",
    ]


def test_date_filter_applies_only_when_both_bounds_are_set(panel):
    df, january = panel.rows(), date(2026, 1, 1)
    assert dashboard.filter_rows(df, "KC A", "All", start=january).count() == 4 * 26
    assert (
        dashboard.filter_rows(df, None, "LAIN-LAIN", january, date(2026, 2, 1)).count()
        == 2 * 2
    )
