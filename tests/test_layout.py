"""Tests that monthly aggregation scales its partition count with the input size. All data is synthetic."""

from __future__ import annotations

import pytest

from panelcast.operators import layout, revenue
from tests.plans import get_shuffle_keys
from tests.samples import (
    WORKED_EXAMPLE,
    make_exports_df,
    make_export_rows,
    collect_sorted_rows,
)


def test_aggregation_scales_partitions_with_row_count_and_shuffles_once(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 4)
    for copies in (1, 3):
        exports_df = make_exports_df(spark, make_export_rows(WORKED_EXAMPLE * copies))
        assert revenue.monthly_revenue(exports_df).rdd.getNumPartitions() == 3 * copies
    assert get_shuffle_keys(revenue.master_panel(exports_df).series) == [["branch"]]


@pytest.mark.parametrize(("most", "hot"), [(4, {"KC A"}), (0, {"KC A", "KC B", None})])
def test_hot_branches_are_preaggregated_before_branch_shuffle(
    spark, monkeypatch, most, hot
):
    exports_df = make_exports_df(spark, make_export_rows(WORKED_EXAMPLE))
    expected = collect_sorted_rows(revenue.monthly_revenue(exports_df))
    monkeypatch.setattr(layout, "HOT_ROWS", most)
    assert set(layout.PartitionLayout.of(exports_df, "nama_kantor").hot) == hot
    revenue_df = revenue.monthly_revenue(exports_df)
    assert get_shuffle_keys(revenue_df) == [
        ["branch"],
        ["date", "branch", "prod_num", "own_name"],
    ]
    assert collect_sorted_rows(revenue_df) == expected
