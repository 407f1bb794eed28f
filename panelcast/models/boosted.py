"""Features, prediction and persistence for a global gradient-boosted tree model shared by all series."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, pandas_udf, when

from panelcast.config import (
    DEFAULT_TREES,
    HOLDOUT_START,
    HORIZON,
    PANEL_KEY,
    TreeSettings,
)
from panelcast.errors import CorruptOutputError, InputError, MissingOutputError
from panelcast.models.boosting import (
    ExecutionConfig,
    fit_boosting,
    fit_boosting_candidates,
)
from panelcast.models.codes import LabelCodes, is_encoded
from panelcast.models.recursion import explode_forecasts
from panelcast.models.scoring import TreeScorer
from panelcast.models.trees import Tree
from panelcast.operators.features import (
    LAG_COLUMNS,
    MIN_FORECAST_MONTHS,
    build_lag_features,
    build_latest_state,
)
from panelcast.operators.panel import Panel
from panelcast.sources.folders import HadoopFolder
from panelcast.sources.tables import repartition_to_core_multiple
from panelcast.sources.versions import VersionStore
from panelcast.workspace import run_concurrently

FEATURES = (
    "branch_enc",
    "product_enc",
    "month",
    "lag_1",
    "lag_2",
    "lag_3",
    "rolling_mean_3",
)

# The two columns that can serve as the last feature. The inclusive mean leaks the target, which
# inflates evaluation scores; only the trailing mean is available at forecast time.
INCLUSIVE_MEAN = "rolling_mean_3"
TRAILING_MEAN = "trailing_mean_3"

TREE_SCHEMA = "number bigint, feature array<bigint>, threshold array<double>, left array<bigint>, value array<double>"
_TRAINING_METADATA_TYPES = {
    "n_rows": "bigint",
    "last_month": "date",
    "n_blocks": "bigint",
}
_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble, fitted on ``n_rows`` rows up to ``last_month``, in ``n_blocks`` blocks.

    Its size depends on the tree settings, not on the data, so it is shipped in the task closure.
    """

    members: tuple[Tree, ...]
    n_rows: int
    last_month: date
    n_blocks: int

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Predict each row of a small matrix of ``FEATURES``. For DataFrames, :func:`predict` is faster."""
        return sum(
            (tree.predict(matrix) for tree in self.members), np.zeros(len(matrix))
        )

    def digest(self) -> str:
        """Return an order-sensitive SHA-256 digest of the trees."""
        columns = (
            np.asarray(column, "<f8").tobytes()
            for tree in self.members
            for column in tree
        )
        return hashlib.sha256(b"".join(columns)).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {name: getattr(self, name) for name in _TRAINING_METADATA_TYPES}
        rows = [
            {"number": number, **tree._asdict(), **metadata}
            for number, tree in enumerate(self.members)
        ]
        spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(
            path, mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        schema = ", ".join(
            [TREE_SCHEMA, *map(" ".join, _TRAINING_METADATA_TYPES.items())]
        )
        table = spark.read.schema(schema).parquet(path).toArrow().sort_by("number")
        if not len(table):
            raise CorruptOutputError(f"{path} holds no trees")
        members = map(Tree, *(table[name].to_numpy() for name in Tree._fields))
        return cls(
            tuple(members),
            *(table[name][0].as_py() for name in _TRAINING_METADATA_TYPES),
        )


def build_training_matrix(
    encoded_panel: Panel, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return the features, target and ``split`` (train or test) of every month with complete lags."""
    split = when(col("date") < cutoff, "train").otherwise("test")
    return build_lag_features(encoded_panel).select(
        *PANEL_KEY, split.alias("split"), *FEATURES, TRAILING_MEAN, "revenue"
    )


def split_by_time(
    panel: Panel, cutoff: date = HOLDOUT_START
) -> tuple[DataFrame, DataFrame]:
    """Split the feature rows into train (before ``cutoff``) and test (the rest). Raises if either set is empty."""
    n_train_months = panel.months.count_before(cutoff)
    if n_train_months <= len(LAG_COLUMNS):
        raise InputError(
            f"the training side is empty: no month before {cutoff} has {len(LAG_COLUMNS)} months of history"
        )
    if n_train_months == panel.months.length:
        raise InputError(f"the test side is empty: the panel ends before {cutoff}")
    features_df = build_lag_features(panel)
    return features_df.where(col("index") < n_train_months), features_df.where(
        col("index") >= n_train_months
    )


def feature_array(mean: str) -> Column:
    """Assemble the seven features into an array in model order, with the column named by ``mean`` last."""
    return array(*(col(name).cast("double") for name in (*FEATURES[:-1], mean)))


def feature_columns(features: Column) -> list[Column]:
    """Expand a feature array into scalar columns, which avoids a Python object per row in a pandas UDF."""
    return [features[i] for i in range(len(FEATURES))]


def fit_trees(
    rows: DataFrame,
    mean: str,
    settings: TreeSettings = DEFAULT_TREES,
    execution: ExecutionConfig = ExecutionConfig(),
) -> BoostedTrees:
    """Fit squared-error boosted trees that predict ``revenue``. The same rows always give the same trees."""
    fit, (last_month,) = run_concurrently(
        rows.sparkSession,
        lambda: fit_boosting(
            _select_training_examples(rows, mean), settings, execution
        ),
        rows.agg(F.max("date")).first,
    )
    return BoostedTrees(fit.finished, fit.n_rows, last_month, fit.n_blocks)


def fit_candidate_models(
    rows: DataFrame, mean: str, candidates: Sequence[TreeSettings]
) -> list[BoostedTrees]:
    """Like :func:`fit_trees` for each candidate, preparing the rows once. All candidates must use the same binning."""
    fits, (last_month,) = run_concurrently(
        rows.sparkSession,
        lambda: fit_boosting_candidates(
            _select_training_examples(rows, mean), candidates
        ),
        rows.agg(F.max("date")).first,
    )
    return [
        BoostedTrees(fit.finished, fit.n_rows, last_month, fit.n_blocks) for fit in fits
    ]


def _select_training_examples(rows: DataFrame, mean: str) -> DataFrame:
    return rows.select(
        feature_array(mean).alias("features"),
        col("revenue").cast("double").alias("target"),
    )


def predict(trees: BoostedTrees, features: Column, rows: DataFrame) -> DataFrame:
    """Add a ``prediction`` column by scoring the ``features`` array with the trees."""
    scorer = TreeScorer.of(trees.members)

    @pandas_udf("double")
    def predict_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(scorer.predict(np.column_stack(columns)))

    return rows.withColumn("prediction", predict_udf(*feature_columns(features)))


def forecast_with_trees(
    trees: BoostedTrees, state_df: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Forecast encoded series recursively from their latest state, feeding each prediction back as the latest lag."""
    return explode_forecasts(forecast_paths(trees, state_df, horizon))


def forecast_paths(
    trees: BoostedTrees, state_df: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Like :func:`forecast_with_trees`, but return one row per series with its state and a ``forecasts`` array."""
    scorer = TreeScorer.of(trees.members)

    @pandas_udf("array<double>")
    def forecast_udf(initial_features: pd.Series) -> pd.Series:
        branch, product, month, *lags, mean = np.stack(initial_features.to_numpy()).T
        forecasts = np.empty((len(initial_features), max(horizon, 0)))
        for step in range(horizon):
            forecasts[:, step] = scorer.predict(
                np.column_stack([branch, product, month, *lags, mean])
            )
            month = month % 12 + 1
            lags = [forecasts[:, step], *lags[:-1]]
            mean = sum(lags) / len(lags)
        return pd.Series(list(forecasts))

    # Adjacent branch codes fall on the same side of most splits, so sorting lets their inactive series be scored together.
    sorted_df = repartition_to_core_multiple(state_df, "branch").sortWithinPartitions(
        "branch_enc"
    )
    return sorted_df.withColumn("forecasts", forecast_udf(feature_array(TRAILING_MEAN)))


def validate_history_length(panel: Panel) -> None:
    """Raise if the panel is too short to start a forecast from."""
    if panel.months.length < MIN_FORECAST_MONTHS:
        raise InputError(
            f"a forecast needs {MIN_FORECAST_MONTHS} months, but the panel has {panel.months.length}"
        )


@dataclass(frozen=True)
class Manifest:
    """Expected counts and digests of a saved version, used to detect missing files that Spark would silently ignore."""

    n_trees: int
    trees_digest: str
    n_codes: int
    codes_digest: str | None
    restored_from: int | None = field(default=None, compare=False)

    @classmethod
    def of(
        cls, trees: BoostedTrees, codes: LabelCodes, restored_from: int | None = None
    ) -> Manifest:
        return cls(
            len(trees.members), trees.digest(), *codes.count_and_digest(), restored_from
        )

    @classmethod
    def read(cls, folder: HadoopFolder) -> Manifest | None:
        text = folder.read_text(_MANIFEST_FILE)
        return cls(**json.loads(text)) if text else None

    def write(self, folder: HadoopFolder) -> None:
        folder.write_text(_MANIFEST_FILE, json.dumps(asdict(self)))


@dataclass(frozen=True)
class SavedModel:
    """Trees and the label codes that they were trained with, as loaded from one saved version."""

    trees: BoostedTrees
    codes: LabelCodes
    path: str
    version: int
    manifest: Manifest

    @classmethod
    def save(
        cls,
        trees: BoostedTrees,
        codes: LabelCodes,
        folder: str,
        restored_from: int | None = None,
    ) -> SavedModel:
        """Save the trees and codes as a new version, committed only once both are written, and load it back."""
        spark = codes.table.sparkSession
        store = VersionStore(HadoopFolder(spark, folder))
        with store.writing(store.next_number(), full=True) as path:
            run_concurrently(
                spark,
                lambda: trees.save(spark, f"{path}/trees"),
                lambda: codes.save(f"{path}/codes"),
                lambda: Manifest.of(trees, codes, restored_from).write(
                    HadoopFolder(spark, path)
                ),
            )
        return cls.load(spark, folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SavedModel:
        """Load a committed version, by default the latest. Raises if it has a manifest and does not match it."""
        versions = [
            v
            for v in VersionStore(HadoopFolder(spark, folder)).committed()
            if version in (None, v.number)
        ]
        if not versions:
            hint = "; train one first" if version is None else f" as version {version}"
            raise MissingOutputError(f"no model is saved in {folder}{hint}")
        version_dir = HadoopFolder(spark, versions[-1].path)
        if missing := sorted({"trees", "codes"}.difference(version_dir.child_names())):
            raise CorruptOutputError(
                f"{version_dir.path} has lost its {' and '.join(missing)}"
            )
        trees = BoostedTrees.load(spark, f"{version_dir.path}/trees")
        codes = LabelCodes.load(spark, f"{version_dir.path}/codes")
        actual = Manifest.of(trees, codes)
        if actual != (expected := Manifest.read(version_dir) or actual):
            raise CorruptOutputError(
                f"{version_dir.path} is not as it was saved: it has {actual.n_trees} trees and {actual.n_codes} codes, "
                f"and had {expected.n_trees} and {expected.n_codes}"
            )
        return cls(trees, codes, version_dir.path, versions[-1].number, expected)

    def forecast(self, panel: Panel, horizon: int = HORIZON) -> DataFrame:
        """Forecast the series whose branch and product both have a saved code."""
        return explode_forecasts(self.forecast_paths(panel, horizon))

    def forecast_paths(self, panel: Panel, horizon: int = HORIZON) -> DataFrame:
        """Like :meth:`forecast`, but return one row per series with its state and a ``forecasts`` array."""
        validate_history_length(panel)
        return forecast_paths(
            self.trees,
            self.codes.encode(build_latest_state(panel)).where(is_encoded()),
            horizon,
        )
