"""An LSH forest over MinHash signatures, stored as sorted labels instead of tries.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). Each tree labels a
document with its own sequence of MinHash digits. Sorting the labels places every document next to the one with which
it shares the longest prefix. That prefix is long where documents are dense and short where they are sparse.

A *region* is an LSH bucket: a tree node holding the documents whose labels share a prefix. Its depth is adaptive: it
is the shallowest node, at ``min_depth`` or deeper, that does not exceed the capacity.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from panelcast.llm.batches import to_offsets_and_bytes, combined
from panelcast.llm.tables import materialize
from panelcast.operators.joins import salted_join
from panelcast.operators.ranking import top_n_per_group

# A label extends eight one-byte levels past its region prefix. These are packed into a single int64 sort key.
DEEPER_LEVELS = 8
SHINGLES_PER_STEP = 1024
SORT_COLUMNS = ("region", "path", "doc_id")
LABELS_SCHEMA = "region long, path long, doc_id long"
NEIGHBOURS_SCHEMA = f"{LABELS_SCHEMA}, other long, depth long"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest parameters. ``capacity`` limits a region's size, excluding its largest group of known duplicates."""

    trees: int = 32
    min_depth: int = 5
    capacity: int = 2048
    seed: int = 0

    @property
    def n_digits(self) -> int:
        return self.trees * self.min_depth

    def miss_probability(self, similarity: float, depth: int | None = None) -> float:
        """Return the probability that two sets with the given Jaccard similarity share no region.

        Assumes that all their regions are at ``depth`` (default ``min_depth``). With default settings and similarity
        0.8, this is 3 in a million, or 3 in a thousand at depth 8. Adding trees lowers it.
        """
        return (1 - similarity ** (depth or self.min_depth)) ** self.trees

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> list[bytes]:
        """Return the signature of each hashed shingle set: ``trees * min_depth`` MinHash values, 16 bits each."""
        shape = (2, self.n_digits, 1)
        multipliers, offsets = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=shape, dtype=np.uint32
            )
            | 1
        )

        def compute_signature(hashes: np.ndarray) -> bytes:
            min_hashes = np.full(len(multipliers), (1 << 32) - 1, np.uint32)
            for start in range(0, len(hashes), SHINGLES_PER_STEP):
                permuted = multipliers * hashes[
                    start : start + SHINGLES_PER_STEP
                ].astype(np.uint32)
                permuted += offsets
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            return min_hashes.astype("<u2").tobytes()

        return [compute_signature(hashes) for hashes in shingle_sets]

    def neighbours(self, signatures_df: DataFrame) -> DataFrame:
        """Return adjacent pairs (``doc_id``, ``other``) in each ``min_depth`` region, and their common prefix ``depth``.

        ``signatures_df`` has ``doc_id`` and ``signature``. The pairs connect all documents of a region, while each
        document appears in at most two pairs per tree. Labels are range-partitioned, so a region of any size is
        spread across tasks; a small second pass then pairs up the rows at the partition boundaries.
        """
        labels_df = signatures_df.select("doc_id", "signature").mapInArrow(
            self._labels, LABELS_SCHEMA
        )
        # Break ties differently in each tree, so that a large group does not depend on a single chain of pairs.
        sort_keys = ["region", "path", xxhash64("region", "doc_id"), "doc_id"]
        sorted_df = labels_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        local_pairs_df = materialize(
            sorted_df.mapInArrow(self._adjacent, NEIGHBOURS_SCHEMA), "forest"
        )
        boundaries_df = (
            local_pairs_df.filter(col("other").isNull())
            .select(*SORT_COLUMNS)
            .repartition("region")
            .sortWithinPartitions(*sort_keys)
        )
        boundary_pairs_df = materialize(
            boundaries_df.mapInArrow(self._adjacent, NEIGHBOURS_SCHEMA), "forest-seams"
        )
        return (
            local_pairs_df.union(boundary_pairs_df)
            .filter(col("doc_id") != col("other"))
            .select("doc_id", "other", "depth")
        )

    def regions(self, signatures_df: DataFrame) -> DataFrame:
        """Return each input row (``doc_id``, ``signature``, ``part``) once per multi-part ``region`` that contains it.

        A part is a set of documents already known to be connected. Each row also gets its region's largest part,
        ``main_part``, and that part's size, ``n_main``. A region is oversized if it has more than ``capacity``
        documents outside that part. Only oversized regions are split further by a longer prefix.
        """
        pending_df = signatures_df.withColumn(
            "tree", explode(sequence(lit(0), lit(self.trees - 1)))
        )
        columns = pending_df.columns
        depth = self.min_depth
        result_dfs = []
        is_oversized = col("n_rest") > self.capacity
        while True:
            bucketed_df = pending_df.withColumn("region", self._prefix(depth))
            sizes_df = (
                bucketed_df.groupBy("region", "part")
                .count()
                .groupBy("region")
                .agg(
                    F.max(struct("count", "part"))["part"].alias("main_part"),
                    F.max("count").alias("n_main"),
                    (F.sum("count") - F.max("count")).alias("n_rest"),
                )
            )
            multi_part_df = materialize(sizes_df.filter(col("n_rest") > 0), "regions")
            joined_df = salted_join(bucketed_df, multi_part_df, ["region"], "doc_id")
            result_dfs.append(joined_df.filter(~is_oversized).drop("tree", "n_rest"))
            if multi_part_df.filter(is_oversized).isEmpty():
                logger.info("the deepest regions of the forest lie at depth %d", depth)
                return reduce(DataFrame.union, result_dfs)
            pending_df = materialize(
                joined_df.filter(is_oversized).select(*columns), "crowded-regions"
            )
            depth = min(depth + max(depth // 4, 1), max(self.n_digits, depth + 2))

    def _prefix(self, depth: int) -> Column:
        """Hash ``tree`` and the first ``depth`` label digits. Each digit past the signature is a pseudorandom bit."""
        first_byte = 2 * self.min_depth * col("tree") + 1
        digits = substring(
            concat("signature", "signature"), first_byte, 2 * min(depth, self.n_digits)
        )
        salt = pmod(xxhash64("tree", "doc_id"), lit(2 ** max(depth - self.n_digits, 0)))
        return xxhash64("tree", lit(depth), digits, salt)

    def _labels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one label per document and tree. Each tree reads the signature from its own offset, wrapping around."""
        starts = np.arange(0, self.n_digits, self.min_depth)
        digit_indices = (
            starts[:, None] + np.arange(self.min_depth + DEEPER_LEVELS)
        ) % self.n_digits
        for batch in batches:
            digits = (
                to_offsets_and_bytes(batch["signature"])[1]
                .view("<u2")
                .reshape(-1, self.n_digits)[:, digit_indices]
            )
            prefix_digits = np.moveaxis(digits[:, :, : self.min_depth], 2, 0).astype(
                np.uint64
            )
            region = reduce(
                combined, prefix_digits, np.arange(self.trees, dtype=np.uint64)
            )
            path = (
                digits[:, :, self.min_depth :]
                .astype(np.uint8, order="C")
                .view(">i8")
                .astype(np.int64)
            )
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), self.trees)
            yield pa.record_batch(
                [region.ravel().view(np.int64), path.ravel(), doc_ids],
                names=SORT_COLUMNS,
            )

    def _adjacent(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the adjacent pairs in a sorted partition, then its first and last labels with a null ``other``."""
        boundaries = np.empty((len(SORT_COLUMNS), 0), np.int64)
        names = [*SORT_COLUMNS, "other", "depth"]
        for batch in batches:
            labels = np.hstack(
                [
                    boundaries[:, -1:],
                    np.stack([column.to_numpy() for column in batch.columns]),
                ]
            )
            boundaries = np.hstack(
                [
                    boundaries[:, :1] if boundaries.size else labels[:, :1],
                    labels[:, -1:],
                ]
            )
            region, path, doc_ids = labels
            indices = np.flatnonzero(region[:-1] == region[1:])
            matches = (path[indices] ^ path[indices + 1]).astype(">i8").view(
                np.uint8
            ).reshape(-1, DEEPER_LEVELS) == 0
            depth = self.min_depth + np.logical_and.accumulate(matches, axis=1).sum(
                axis=1
            )
            nulls = pa.nulls(len(indices), pa.int64())
            yield pa.record_batch(
                [nulls, nulls, doc_ids[indices], doc_ids[indices + 1], depth],
                names=names,
            )
        nulls = pa.nulls(boundaries.shape[1], pa.int64())
        yield pa.record_batch([*boundaries, nulls, nulls], names=names)


def nearest_neighbour_pairs(neighbours_df: DataFrame, k: int) -> DataFrame:
    """Return the distinct pairs of each document and its top ``k`` neighbours by longest common prefix in any tree."""
    symmetric_df = neighbours_df.union(neighbours_df.select("other", "doc_id", "depth"))
    max_depth_df = (
        symmetric_df.repartition("doc_id")
        .groupBy("doc_id", "other")
        .agg(F.max("depth").alias("depth"))
    )
    top_k_df = top_n_per_group(
        max_depth_df, ["doc_id"], [desc("depth"), xxhash64("doc_id", "other")], k
    )
    id_cols = ("doc_id", "other")
    return top_k_df.select(
        greatest(*id_cols).alias("doc_id"), least(*id_cols).alias("other")
    ).distinct()
