"""Tests for adding trees and label codes to a saved model."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from panelcast.config import TreeSettings
from panelcast.models.codes import LabelCodes
from tests.samples import make_panel, collect_sorted_rows

SMALL_TREE_SETTINGS = TreeSettings(trees=1, depth=4, min_leaf_rows=1)


def test_extending_codes_appends_new_labels_and_preserves_existing_codes(
    spark, nothing_is_small
):
    saved_codes = LabelCodes.fit(
        make_panel(spark, dict.fromkeys(["KC M", "KC B"], [1] * 4))
    )
    new_panel = make_panel(spark, dict.fromkeys(["KC Z", "KC M", "KC A"], [1] * 4))
    renamed_panel = new_panel.with_series(
        new_panel.series.withColumn("product", lit("KC B"))
    )
    assert collect_sorted_rows(saved_codes.extended(renamed_panel).table) == [
        *(
            ("branch", "KC A", 2),
            ("branch", "KC B", 0),
            ("branch", "KC M", 1),
            ("branch", "KC Z", 3),
        ),
        *(("product", "KC B", 1), ("product", "P", 0)),
    ]
