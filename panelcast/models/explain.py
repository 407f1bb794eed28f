"""Decompose each forecast into contributions from the branch, product, season and recent months.

Along a row's decision path, each split changes the expected revenue from the parent node's mean to
the child's. That change is attributed to the split feature, so the contributions and the root means
sum exactly to the prediction.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pandas_udf

from panelcast.config import HORIZON
from panelcast.models.boosted import (
    FEATURES,
    TRAILING_MEAN,
    SavedModel,
    feature_array,
    feature_columns,
)
from panelcast.models.recursion import FORECAST_COLUMNS
from panelcast.models.scoring import TreeScorer
from panelcast.models.trees import Tree
from panelcast.operators.panel import Panel

EFFECT_FEATURES = {
    "branch_effect": ("branch_enc",),
    "product_effect": ("product_enc",),
    "season_effect": ("month",),
    "recent_months_effect": ("lag_1", "lag_2", "lag_3", "rolling_mean_3"),
}
_FEATURE_EFFECT_MASK = np.array(
    [[feature in group for group in EFFECT_FEATURES.values()] for feature in FEATURES]
)


def explain_forecasts(
    model: SavedModel, panel: Panel, horizon: int = HORIZON
) -> DataFrame:
    """Return the forecasts, decomposed into a shared ``base_value`` and the four effects in ``EFFECT_FEATURES``."""
    trees = model.trees.members
    scorer = TreeScorer.of(trees)
    contributions = [_compute_node_contributions(tree) for tree in trees]

    @pandas_udf(", ".join(f"{name} double" for name in EFFECT_FEATURES))
    def compute_effects(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            scorer.total(np.column_stack(columns), contributions),
            columns=list(EFFECT_FEATURES),
        )

    base_value = lit(float(sum(tree.value[0] for tree in trees)))
    features = feature_columns(feature_array(TRAILING_MEAN))
    explained_df = model.forecast(panel, horizon).withColumn(
        "effects", compute_effects(*features)
    )
    return explained_df.select(
        *FORECAST_COLUMNS, "step", base_value.alias("base_value"), "effects.*"
    )


def _compute_node_contributions(tree: Tree) -> np.ndarray:
    """Compute each effect's cumulative contribution along the path from the root to each node."""
    contributions = np.zeros((len(tree.left), len(EFFECT_FEATURES)))
    nodes = np.zeros(1, np.int64)
    while len(internal_nodes := nodes[tree.left[nodes] != nodes]):
        parents = internal_nodes.repeat(2)
        nodes = (tree.left[internal_nodes, None] + [0, 1]).ravel()
        deltas = tree.value[nodes] - tree.value[parents]
        contributions[nodes] = (
            contributions[parents]
            + deltas[:, None] * _FEATURE_EFFECT_MASK[tree.feature[parents]]
        )
    return contributions
