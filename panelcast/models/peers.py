"""Approximate nearest neighbour search over branch product mixes, avoiding an all-pairs comparison.

A branch's signature is a locality-sensitive hash: the nearest of a few random pivot branches, followed
by one bit per random hyperplane through that pivot. Sorting by signature places similar branches close
together, and the sorted list is searched in fixed-size blocks, however many branches share one mix.
More orderings are added until recall, measured against an exact search for a sample of the branches,
reaches the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, xxhash64

from panelcast.errors import PanelcastError
from panelcast.operators.ranking import top_n_per_group
from panelcast.sources.tables import create_empty_df
from panelcast.workspace import checkpointed

SAMPLE_SIZE = 256
ORDERINGS_PER_PASS = 8
MAX_PASSES = 32
MAX_PIVOTS = 64
NUM_HYPERPLANES = 48
BLOCK_SIZE = 256
MAX_BLOCK_SIZE = 4_096
ROWS_PER_TASK = 200_000

# Distances within this tolerance are treated as equal, to allow for floating-point error.
_TOLERANCE = 1e-7
_PAIRS_SCHEMA = "branch string, peer string, distance double"


def find_nearest_peers(
    mixes: DataFrame, count: int = 5, min_recall: float = 0.96, seed: int = 42
) -> DataFrame:
    """Return each branch's ``count`` nearest peers, with their ``position`` and exact Euclidean ``distance``."""
    n_branches = mixes.count()
    count = min(count, n_branches - 1)
    nearest_df = create_empty_df(mixes.sparkSession, f"{_PAIRS_SCHEMA}, position int")
    if count <= 0:
        return nearest_df.select("branch", "position", "peer", "distance")

    points_df = mixes.select("branch", "mix")
    sample = (
        points_df.orderBy(xxhash64("branch", lit(seed))).limit(SAMPLE_SIZE).toArrow()
    )
    exact_df = _select_nearest_pairs(
        points_df.mapInArrow(
            partial(_search_exact_neighbours, sample, count), _PAIRS_SCHEMA
        ),
        count,
    )
    max_distances_df = checkpointed(
        exact_df.groupBy("branch").agg(F.max("distance").alias("limit"))
    )

    rng = np.random.default_rng(seed)
    block_size = max(BLOCK_SIZE, 4 * count)
    n_pivots = min(math.ceil(n_branches / block_size), MAX_PIVOTS)
    n_partitions = math.ceil(n_branches * ORDERINGS_PER_PASS / ROWS_PER_TASK)
    for _ in range(MAX_PASSES):
        hash_params = [
            _sample_pivots_and_planes(_to_mix_matrix(sample), n_pivots, rng)
            for _ in range(ORDERINGS_PER_PASS)
        ]
        candidates_df = (
            points_df.mapInArrow(
                partial(_compute_signatures, hash_params),
                "branch string, mix array<double>, ordering int, signature bigint",
            )
            .repartitionByRange(n_partitions, "ordering", "signature", "branch")
            .sortWithinPartitions("ordering", "signature", "mix", "branch")
            .mapInArrow(partial(_search_blocks, block_size, count), _PAIRS_SCHEMA)
        )
        grouped_pairs = (
            candidates_df.unionByName(nearest_df.drop("position"))
            .repartition("branch")
            .groupBy("branch", "peer")
        )
        nearest_df = checkpointed(
            _select_nearest_pairs(
                grouped_pairs.agg(F.min("distance").alias("distance")), count
            )
        )
        if _meets_recall_target(
            nearest_df, max_distances_df, n_branches * count, min_recall
        ):
            return nearest_df.select("branch", "position", "peer", "distance")
        block_size = max(block_size, min(2 * block_size, MAX_BLOCK_SIZE))
    raise PanelcastError(
        f"the search for peers did not reach a recall of {min_recall} in {MAX_PASSES} passes"
    )


def _select_nearest_pairs(pairs_df: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(pairs_df, ["branch"], ["distance", "peer"], count)


def _meets_recall_target(
    nearest_df: DataFrame,
    max_distances_df: DataFrame,
    n_expected: int,
    min_recall: float,
) -> bool:
    """Check that every branch has a full set of peers and that recall on the sample is at least ``min_recall``."""
    is_true_neighbour = col("distance") <= col("limit") + _TOLERANCE
    joined_df = nearest_df.join(max_distances_df, "branch", "left")
    n_found, recall = joined_df.agg(
        F.count("*"), avg(is_true_neighbour.cast("int"))
    ).first()
    return n_found == n_expected and recall >= min_recall


def _to_mix_matrix(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(points["mix"])).reshape(points.num_rows, -1)


def _compute_distance_scores(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return squared distances minus a per-point constant, which ranks candidates with a single matrix product."""
    return np.square(candidates).sum(axis=1) - 2 * points @ candidates.T


def _sample_pivots_and_planes(
    sample: np.ndarray, n_pivots: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample pivots and hyperplane normals for one ordering. Pivots are branches, so dense regions get finer buckets."""
    return rng.choice(sample, n_pivots, replace=False), rng.normal(
        size=(NUM_HYPERPLANES, sample.shape[1])
    )


def _compute_signatures(
    cuts: list[tuple[np.ndarray, np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each point once per ordering, with its signature for that ordering."""
    bit_weights = 1 << np.arange(NUM_HYPERPLANES, dtype=np.int64)
    for batch in filter(len, batches):
        matrix = _to_mix_matrix(batch)
        for ordering, (pivots, normals) in enumerate(cuts):
            nearest_pivot = _compute_distance_scores(matrix, pivots).argmin(axis=1)
            sign_bits = (matrix - pivots[nearest_pivot]) @ normals.T > 0
            with_ordering = batch.append_column(
                "ordering", pa.array(np.full(len(matrix), ordering, np.int32))
            )
            yield with_ordering.append_column(
                "signature",
                pa.array((nearest_pivot << NUM_HYPERPLANES) + sign_bits @ bit_weights),
            )


def _search_blocks(
    block_size: int, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, lengths = np.unique(
            batch["ordering"].to_numpy(), return_index=True, return_counts=True
        )
        for start, length in zip(starts, lengths):
            for indices in np.array_split(
                np.arange(start, start + length), math.ceil(length / block_size)
            ):
                block = batch.slice(indices[0], len(indices))
                yield _find_nearest_candidates(block, block, count)


def _search_exact_neighbours(
    wanted: pa.Table, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (queries,) = wanted.combine_chunks().to_batches()
    for batch in filter(len, batches):
        yield _find_nearest_candidates(queries, batch, count)


def _find_nearest_candidates(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, count: int
) -> pa.RecordBatch:
    """Return each query's nearest candidates. Selects ``count + 1`` because self-matches are dropped afterwards."""
    query_matrix = _to_mix_matrix(queries)
    candidate_matrix = _to_mix_matrix(candidates)
    n_nearest = min(count + 1, len(candidate_matrix))
    query_indices = np.repeat(np.arange(len(query_matrix)), n_nearest)
    nearest_indices = np.argpartition(
        _compute_distance_scores(query_matrix, candidate_matrix), n_nearest - 1
    )[:, :n_nearest].ravel()
    branch = queries["branch"].take(query_indices)
    peer = candidates["branch"].take(nearest_indices)
    distance = np.linalg.norm(
        query_matrix[query_indices] - candidate_matrix[nearest_indices], axis=1
    )
    return pa.record_batch(
        {"branch": branch, "peer": peer, "distance": distance}
    ).filter(pc.not_equal(branch, peer))
