"""List, compare and roll back saved versions of the shared model.

The latest version is the active one. A rollback saves the earlier model as a new version, so nothing is
modified or deleted, and an interruption at any point leaves a complete model active.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, coalesce, col, get, posexplode_outer

from panelcast.config import HORIZON, SERIES_KEY
from panelcast.errors import CorruptOutputError
from panelcast.models.boosted import SavedModel, validate_history_length
from panelcast.operators.panel import Panel
from panelcast.plans.modes import publish_forecasts
from panelcast.plans.outputs import MODEL, Outputs
from panelcast.sources.versions import VersionStore
from panelcast.workspace import run_concurrently

_HISTORY_SCHEMA = (
    "version int, in_service boolean, n_trees int, n_codes bigint, n_train bigint, last_month date, "
    "restored_from int, damage string"
)


def list_model_versions(outputs: Outputs) -> DataFrame:
    """Load and validate each saved version and return one row for it. Corrupt ones have ``damage`` set and null statistics."""
    version_numbers = [
        version.number for version in VersionStore(outputs.folder / MODEL).committed()
    ]

    def describe_version(version_number: int) -> dict:
        row = {
            "version": version_number,
            "in_service": version_number == version_numbers[-1],
        }
        try:
            model = _load_model_version(outputs, version_number)
        except CorruptOutputError as error:
            return row | {"damage": str(error)}
        return (
            row
            | vars(model.manifest)
            | {"n_train": model.trees.n_rows, "last_month": model.trees.last_month}
        )

    rows = run_concurrently(
        outputs.spark,
        *(
            partial(describe_version, version_number)
            for version_number in version_numbers
        ),
    )
    return outputs.spark.createDataFrame(rows, _HISTORY_SCHEMA)


def restore(outputs: Outputs, version: int) -> SavedModel:
    """Reactivate an intact version along with its category codes. No-op if the same model is already active."""
    target_model = _load_model_version(outputs, version)
    with suppress(CorruptOutputError):
        if (
            active_model := _load_model_version(outputs)
        ).manifest == target_model.manifest:
            return active_model
    return SavedModel.save(
        target_model.trees,
        target_model.codes,
        outputs.path(MODEL),
        restored_from=version,
    )


def roll_back(
    panel: Panel, outputs: Outputs, version: int, horizon: int = HORIZON
) -> DataFrame:
    """:func:`restore` a version, republish the forecasts with it and return them as read back from storage."""
    validate_history_length(panel)
    return publish_forecasts(restore(outputs, version), panel, outputs, horizon)


def compare_versions(
    panel: Panel,
    outputs: Outputs,
    version: int,
    other_version: int,
    horizon: int = HORIZON,
) -> DataFrame:
    """Compare two versions per series and month, returning ``forecast``, ``other_forecast`` and their ``difference``.

    A version's forecast is null for series it has no category codes for. Series unknown to both are omitted.
    """
    panel, join_key = panel.checkpointed(), [*SERIES_KEY, "last_date"]
    forecasts_df, other_forecasts_df = (
        _load_model_version(outputs, version_number)
        .forecast_paths(panel, horizon)
        .select(*join_key, col("forecasts").alias(name))
        for version_number, name in (
            (version, "forecast"),
            (other_version, "other_forecast"),
        )
    )
    # Join before exploding, so the shuffle moves one row per series instead of one per month.
    exploded_df = forecasts_df.join(other_forecasts_df, join_key, "full").select(
        "*", posexplode_outer(coalesce("forecast", "other_forecast"))
    )
    comparison_df = exploded_df.filter(col("pos").isNotNull()).select(
        add_months("last_date", col("pos") + 1).alias("date"),
        *SERIES_KEY,
        *(get(name, "pos").alias(name) for name in ("forecast", "other_forecast")),
    )
    return comparison_df.withColumn(
        "difference", col("forecast") - col("other_forecast")
    )


def _load_model_version(outputs: Outputs, version: int | None = None) -> SavedModel:
    return SavedModel.load(outputs.spark, outputs.path(MODEL), version)
