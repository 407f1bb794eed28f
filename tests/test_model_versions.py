"""Tests for load-time validation, comparison and rollback of saved model versions.

The file corruption in these tests is simulated.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from panelcast import cli
from panelcast.config import TreeSettings
from panelcast.errors import CorruptOutputError, InputError, MissingOutputError
from panelcast.models.boosted import INCLUSIVE_MEAN, SavedModel, fit_trees
from panelcast.models.codes import LabelCodes, encode_panel
from panelcast.operators.features import build_lag_features
from panelcast.plans import model_versions
from panelcast.plans.outputs import MODEL
from tests.samples import make_panel, collect_sorted_rows
from tests.stops import stop_before_commit

JULY, AUGUST, SEPTEMBER = (date(2024, month, 1) for month in (7, 8, 9))
# The first model is trained on a constant revenue of 1, the second on 5. Each has a branch the other has not seen.
SERIES = [{"KC A": [1] * 7, "KC B": [1] * 7}, {"KC 0": [5] * 8, "KC A": [5] * 8}]


@pytest.fixture(scope="module")
def fitted(spark):
    encoded = [encode_panel(make_panel(spark, series)) for series in SERIES]
    settings = TreeSettings(trees=2, depth=1)
    return [
        (fit_trees(build_lag_features(panel), INCLUSIVE_MEAN, settings), codes)
        for panel, codes in encoded
    ]


@pytest.fixture
def saved(fitted, outputs):
    return [
        SavedModel.save(trees, codes, outputs.path(MODEL)) for trees, codes in fitted
    ]


def test_rollback_restores_trees_and_codes_idempotently_and_survives_interruption(
    spark, outputs, saved
):
    panel = make_panel(
        spark, {name: [3] * 8 for name in ("KC 0", "KC A", "KC B", "KC New")}
    )
    assert collect_sorted_rows(
        model_versions.compare_versions(panel, outputs, 0, 1, horizon=1)
    ) == [
        (SEPTEMBER, "KC 0", "P", None, 5, None),
        (SEPTEMBER, "KC A", "P", 1, 5, -4),
        (SEPTEMBER, "KC B", "P", 1, None, None),
    ]
    with stop_before_commit(f"/{MODEL}/"):
        model_versions.roll_back(panel, outputs, 0)
    with pytest.raises(InputError, match="needs 6 months"):
        model_versions.roll_back(panel.up_to(date(2024, 5, 1)), outputs, 0)
    assert SavedModel.load(spark, outputs.path(MODEL)).version == 1

    published_df = model_versions.roll_back(panel, outputs, 0, horizon=1)
    assert collect_sorted_rows(published_df) == [
        (SEPTEMBER, "KC A", "P", 1),
        (SEPTEMBER, "KC B", "P", 1),
    ]
    assert model_versions.restore(outputs, 0).version == 2
    assert collect_sorted_rows(model_versions.list_model_versions(outputs)) == [
        (0, False, 2, 3, 8, JULY, None, None),
        (1, False, 2, 3, 10, AUGUST, None, None),
        (2, True, 2, 3, 8, JULY, 0, None),
    ]


def test_version_with_missing_trees_is_rejected_and_can_be_replaced(
    spark, outputs, saved, capsys
):
    for part_file in sorted(Path(saved[1].path).glob("trees/*.parquet")):
        part_file.unlink()
        with pytest.raises(
            CorruptOutputError,
            match="has 1 trees and 3 codes, and had 2 and 3|holds no trees",
        ):
            SavedModel.load(spark, outputs.path(MODEL))
    assert cli.main(["models", "--output", outputs.folder.path, "--restore", "1"]) == 1
    assert cli.main(["models", "--output", outputs.folder.path, "--restore", "0"]) == 0
    assert "holds no trees" in capsys.readouterr().out
    assert SavedModel.load(spark, outputs.path(MODEL)).manifest == saved[0].manifest


def test_version_with_mismatched_codes_is_rejected(spark, outputs, fitted, saved):
    renumbered_df = fitted[1][1].table.withColumn("code", 1 - col("code"))
    for codes in (saved[0].codes, LabelCodes(renumbered_df)):
        codes.save(f"{saved[1].path}/codes")
        with pytest.raises(CorruptOutputError, match="not as it was saved"):
            SavedModel.load(spark, outputs.path(MODEL))


def test_version_without_manifest_loads_and_unknown_version_raises(
    spark, outputs, fitted
):
    assert model_versions.list_model_versions(outputs).collect() == []
    model = SavedModel.save(*fitted[0], outputs.path(MODEL))
    Path(model.path, "_manifest.json").unlink()
    assert SavedModel.load(spark, outputs.path(MODEL), 0).manifest == model.manifest
    with pytest.raises(MissingOutputError, match="as version 7"):
        model_versions.restore(outputs, 7)
