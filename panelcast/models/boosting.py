"""Deterministic gradient boosting: the result depends only on the rows and settings, not on row order or the cluster.

Split points come from exact counts over all rows, not from a sample. Spark partitions the binned rows into blocks,
each block sums its residuals per node and bin, and the trees are grown from the merged histograms. Residuals are
quantized to integer multiples of a tiny unit, so the totals do not depend on partitioning or aggregation order.

Growing trees sequentially would take one pass over the rows, and so one Spark job, for each level of each tree.
Instead, trees are pipelined in overlapping *waves*. One pass computes the roots of a new wave, the next level of every
earlier wave, and the leaf values of the oldest, so 1000 trees of depth 8 take about 140 passes instead of 8000:

- A tree's *splits* are chosen on the residuals of the preceding trees, including unfinished ones at their current depth.
- Its *leaf values* are fitted last, to the exact residuals of the finished trees before it. As in standard boosting, no
  tree increases the training error, and the first n trees equal the model from a fit of n trees.

With an ``error_cap``, residuals are clipped before they are summed. Leaf values then account for the other trees in
their wave only to first order, and training reduces the Huber loss instead of the squared error.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, posexplode, signum, xxhash64

from panelcast.config import TreeSettings
from panelcast.errors import InputError
from panelcast.models.blocks import SpreadBlocks, choose_block_count, deal
from panelcast.models.trees import (
    GrowingTree,
    SplitConstraints,
    Tree,
    compute_node_values,
    apply_leaf_values,
)
from panelcast.workspace import run_concurrently, get_shared_folder

# Log-scale buckets per power of two when counting feature values. This bounds the data collected to the driver.
_CELLS_PER_DOUBLING = 512
# Absolute targets sum to about 2**_TOTAL_BITS quantization units, so any sum of residuals is exact in a double.
_TOTAL_BITS = 47
# From this many trees and rows, the savings per pass outweigh the cost of partitioning by region.
MIN_TREES_FOR_REGIONS = 200
MIN_ROWS_FOR_REGIONS = 10_000


@dataclass(frozen=True)
class FitState:
    """The state of a fit between passes or at completion. Resuming from any such state gives the same trees.

    Attributes:
        n_rows, rows_digest: Row count and order-independent checksum of the training data.
        n_blocks: Number of partitions of the training data. It has no effect on the trees.
        finished: The finalized trees.
        waves: The unfinished trees by wave, oldest first.
    """

    settings: TreeSettings
    n_rows: int
    rows_digest: str
    n_blocks: int
    finished: tuple[Tree, ...] = ()
    waves: tuple[tuple[GrowingTree, ...], ...] = ()

    @property
    def saplings(self) -> list[GrowingTree]:
        return [tree for wave in self.waves for tree in wave]


@dataclass(frozen=True)
class ExecutionConfig:
    """Execution options for a fit. None of them changes an individual tree.

    Attributes:
        parallelism: Minimum number of blocks to partition the rows into. Defaults to the cluster's core count.
        start: An earlier state to resume from. It must come from the same rows and settings.
        pause_at: Stop after the wave that brings the number of finished trees to at least this value.
        on_progress: Callback invoked after every pass that finishes trees.
        has_enough: Early-stopping predicate, evaluated after ``on_progress``. The fit stops if it returns true.
    """

    parallelism: int | None = None
    start: FitState | None = None
    pause_at: int | None = None
    on_progress: Callable[[FitState], None] | None = None
    has_enough: Callable[[FitState], bool] | None = None


class _TrainingDataProfile(NamedTuple):
    """Statistics of the training rows that are needed before binning and partitioning them."""

    n_rows: int
    digest: str
    unit: float
    cuts: list[np.ndarray]

    @classmethod
    def of(cls, df: DataFrame, settings: TreeSettings) -> _TrainingDataProfile:
        abs_target_sum = F.sum(F.abs(col("target").cast("decimal(38, 6)")))
        digest = F.sum(xxhash64("features", "target").cast("decimal(38, 0)")).cast(
            "string"
        )
        (n_rows, total, rows_digest), cuts = run_concurrently(
            df.sparkSession,
            df.agg(count("*"), abs_target_sum, digest).first,
            lambda: compute_split_points(df, settings),
        )
        if not n_rows:
            raise InputError("there are no rows to train on")
        return cls(
            n_rows,
            rows_digest,
            2.0 ** (math.frexp(total or Decimal(1))[1] - _TOTAL_BITS),
            cuts,
        )


def fit_boosting(
    df: DataFrame,
    settings: TreeSettings,
    execution: ExecutionConfig = ExecutionConfig(),
) -> FitState:
    """Fit boosted trees to all rows of ``df``, which has a ``features`` array column and a ``target`` column."""
    profile = _TrainingDataProfile.of(df, settings)
    n_blocks = choose_block_count(
        df.sparkSession, profile.n_rows, execution.parallelism
    )
    fit = FitState(settings, profile.n_rows, profile.digest, n_blocks)
    if execution.start is not None:
        fit = _resume_fit(execution.start, fit)
    get_shared_folder(df.sparkSession)
    wave_sizes = list(map(len, fit.waves))
    by_region = _is_large_fit(settings.trees - len(fit.finished), profile.n_rows)
    blocks_rdd = deal(
        df,
        profile.cuts,
        profile.unit,
        n_blocks,
        fit.finished,
        fit.saplings,
        wave_sizes,
        by_region,
    )
    return _grow_trees(fit, profile, blocks_rdd, execution)


def fit_boosting_candidates(
    df: DataFrame, candidates: Sequence[TreeSettings]
) -> list[FitState]:
    """Like :func:`fit_boosting` for each candidate, partitioning the rows once. All must use the same binning."""
    if len({(candidate.bins, candidate.tail_share) for candidate in candidates}) != 1:
        raise ValueError("give one or more settings with the same bins and tail_share")
    spark = df.sparkSession
    profile = _TrainingDataProfile.of(df, candidates[0])
    get_shared_folder(spark)
    by_region = _is_large_fit(
        sum(candidate.trees for candidate in candidates), profile.n_rows
    )
    blocks_rdd = deal(
        df,
        profile.cuts,
        profile.unit,
        n_blocks := choose_block_count(spark, profile.n_rows),
        by_region=by_region,
    )
    fits = [
        FitState(candidate, profile.n_rows, profile.digest, n_blocks)
        for candidate in candidates
    ]
    return run_concurrently(
        spark,
        *(
            partial(_grow_trees, fit, profile, blocks_rdd, ExecutionConfig())
            for fit in fits
        ),
    )


def _is_large_fit(n_trees: int, n_rows: int) -> bool:
    return n_trees >= MIN_TREES_FOR_REGIONS and n_rows >= MIN_ROWS_FOR_REGIONS


def _grow_trees(
    fit: FitState, profile: _TrainingDataProfile, dealt: RDD, execution: ExecutionConfig
) -> FitState:
    settings = fit.settings
    unit = profile.unit
    cuts = profile.cuts
    cap = (
        math.inf
        if settings.error_cap is None
        else float(round(settings.error_cap / unit))
    )
    constraints = SplitConstraints(
        [len(thresholds) + 1 for thresholds in cuts],
        settings.depth,
        settings.min_leaf_rows,
    )
    bin_upper_bounds = np.concatenate(
        [np.r_[thresholds, np.inf] for thresholds in cuts]
    )

    def dequantize(tree: Tree) -> Tree:
        cells = np.minimum(tree.threshold, len(bin_upper_bounds) - 1).astype(int)
        return tree._replace(threshold=bin_upper_bounds[cells], value=tree.value * unit)

    with SpreadBlocks(dealt) as blocks:
        newly_finished: list[Tree] = []
        while len(fit.finished) < min(
            settings.trees, execution.pause_at or settings.trees
        ):
            fit, newly_finished = _run_training_pass(
                _start_next_wave(fit), newly_finished, blocks, constraints, cap
            )
            fit = replace(
                fit, finished=fit.finished + tuple(map(dequantize, newly_finished))
            )
            if newly_finished and execution.on_progress:
                execution.on_progress(fit)
            if newly_finished and execution.has_enough and execution.has_enough(fit):
                break
    return fit


def _resume_fit(start: FitState, current: FitState) -> FitState:
    if start.settings != current.settings:
        raise InputError(
            f"the saved trees were grown with other settings: {start.settings}"
        )
    if (start.n_rows, start.rows_digest) != (current.n_rows, current.rows_digest):
        raise InputError(
            f"the saved trees were grown from other training rows: {start.n_rows}, now {current.n_rows}"
        )
    return replace(start, n_blocks=current.n_blocks)


def _start_next_wave(fit: FitState) -> FitState:
    """Start the next wave, if allowed. The first tree, which has no shrinkage, always grows alone."""
    settings = fit.settings
    n_started = len(fit.finished) + len(fit.saplings)
    if n_started >= settings.trees or (
        fit.waves and not (fit.finished and settings.wave_weight)
    ):
        return fit
    wave_size = (
        settings.trees_per_wave - n_started % settings.trees_per_wave
        if n_started
        else 1
    )
    return replace(
        fit,
        waves=(
            *fit.waves,
            (GrowingTree.seed(),) * min(wave_size, settings.trees - n_started),
        ),
    )


def _run_training_pass(
    fit: FitState,
    last_finished: list[Tree],
    blocks: SpreadBlocks,
    constraints: SplitConstraints,
    cap: float,
) -> tuple[FitState, list[Tree]]:
    """Grow every wave by one level. If the oldest is fully grown, remove it and return its trees.

    The returned trees use cell indices as thresholds and quantized values.
    """
    learning_rate = fit.settings.learning_rate if fit.finished else 1
    is_fully_grown = not any(len(t.buds) for t in fit.waves[0])
    fully_grown, growing_waves = (
        ([t.tree for t in fit.waves[0]], fit.waves[1:])
        if is_fully_grown
        else ([], fit.waves)
    )
    unfinished = fit.saplings
    wave_positions = [position for wave in fit.waves for position in range(len(wave))]

    def update_trees(
        index: int, histograms: list[np.ndarray]
    ) -> list[np.ndarray] | GrowingTree:
        if index < len(fully_grown):
            return compute_node_values(fully_grown, histograms, learning_rate)
        return unfinished[index].grown(
            histograms[0], constraints, learning_rate, wave_positions[index]
        )

    results = blocks.next_sums(
        last_finished,
        unfinished,
        len(fully_grown),
        cap if fit.finished else math.inf,
        update_trees,
    )
    updated_trees = (results[i] for i in range(len(fully_grown), len(unfinished)))
    waves = tuple(tuple(next(updated_trees) for _ in wave) for wave in growing_waves)
    return replace(fit, waves=waves), apply_leaf_values(
        fully_grown, results[0] if fully_grown else []
    )


def compute_split_points(df: DataFrame, settings: TreeSettings) -> list[np.ndarray]:
    """Return each feature's thresholds between its ``settings.bins`` bins, or between all values if there are fewer."""
    value = col("value")
    buckets = (
        df.select(posexplode("features").alias("feature", "value"))
        .groupBy(
            "feature", signum(value), floor(log2(F.abs(value)) * _CELLS_PER_DOUBLING)
        )
        .agg(
            F.min(value).alias("low"), F.max(value).alias("high"), count("*").alias("n")
        )
        .toArrow()
        .sort_by("low")
    )
    by_feature = (
        buckets.filter(pc.field("feature") == i)
        for i in range(len(buckets["feature"].unique()))
    )
    return [
        _compute_bin_thresholds(
            *(group[name].to_numpy() for name in ("low", "high", "n")), settings
        )
        for group in by_feature
    ]


def _compute_bin_thresholds(
    low: np.ndarray, high: np.ndarray, counts: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    midpoints = (high[:-1] + low[1:]) / 2
    if len(counts) <= settings.bins:
        return midpoints
    # Cap the weight of a very frequent value, such as 0, at just enough for it to get its own bin.
    weights = np.minimum(counts, 3 * counts.sum() / settings.bins)
    ranks = np.cumsum(weights) - weights / 2
    geometric_mean = np.exp(
        np.average(np.log(np.abs(low[low != 0])), weights=counts[low != 0])
    )
    magnitudes = np.arcsinh(low / geometric_mean)
    scaled_ranks, scaled_magnitudes = (
        (x - x[0]) / (x[-1] - x[0]) for x in (ranks, magnitudes)
    )
    positions = scaled_ranks + settings.tail_share * (scaled_magnitudes - scaled_ranks)
    return midpoints[
        np.diff(np.minimum(positions * settings.bins, settings.bins - 1).astype(int))
        > 0
    ]
