"""Training rows of a boosted model, partitioned into blocks that stay cached on the executors between passes.

The blocks are an RDD because every pass updates them as arrays. Each task emits only histograms, aggregated over all
its blocks, and their size depends on the tree settings, not on the row count. Each tree's histograms are reduced on
an executor, which returns only the grown tree.

Rows with the same bins and target behave identically in every tree, so they are deduplicated and stored with a count.
In a gap-filled panel this avoids most of the work on months without revenue. For a long fit, the distinct rows are
then repartitioned so that each block holds one region of similar rows.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.cohorts import (
    Cohorts,
    LevelSplits,
    TreeHistogram,
    bundle_rows,
    advance_cohorts,
    count_bundleable_waves,
)
from panelcast.models.regions import RegionPartitioner
from panelcast.models.scoring import TreeScorer
from panelcast.models.trees import GrowingTree, Tree

# Large enough for most rows to belong to large cohorts.
ROWS_PER_BLOCK = 1 << 20
# Approximate shuffle batch size, chosen so that each block's slice is large enough to compress.
ROWS_PER_SHUFFLE_BATCH = 1 << 18
# Approximate number of rows that a task deduplicates at a time.
ROWS_PER_MERGE = 1 << 20
PASSES_PER_CHECKPOINT = 25
# Approximate limits on the blocks and rows that one task aggregates. It holds one block at a time.
BLOCKS_PER_SUM = 256
ROWS_PER_AGG_BATCH = 1 << 23
# Two features share a joint histogram if they have at most this many bin combinations.
MAX_PAIRED_CELLS = 512
# Maximum sample size for computing region boundaries.
SAMPLE_ROWS = 1 << 18

# Deduplicated binned rows, and the number of training rows that each represents.
CountedRows = tuple[np.ndarray, np.ndarray]
_COUNT_DTYPE = np.dtype(np.uint32)


class SparseHistogram(NamedTuple):
    """A histogram of row counts and residual sums that stores only non-empty cells, to reduce shuffle size."""

    shape: tuple[int, int]
    lines: np.ndarray
    filled: np.ndarray
    n_rows: bytes
    count_type: np.dtype
    residuals: bytes

    @classmethod
    def of(cls, histogram: np.ndarray) -> SparseHistogram:
        """Compress a dense histogram whose real parts are residual sums and whose imaginary parts are counts."""
        non_empty = (histogram.imag > 0).ravel()
        totals = histogram.take(np.flatnonzero(non_empty))
        counts = totals.imag.astype(np.min_scalar_type(int(totals.imag.max(initial=0))))
        lines = np.arange(len(histogram))
        bitmask = np.packbits(non_empty)
        return cls(
            histogram.shape,
            lines,
            bitmask,
            _compress_array(counts),
            counts.dtype,
            _compress_array(totals.real),
        )

    def placed(self, lines: np.ndarray, n_lines: int) -> SparseHistogram:
        """Map this histogram's rows to the indices ``lines`` of a histogram with ``n_lines`` rows."""
        return self._replace(shape=(n_lines, self.shape[1]), lines=lines)

    @staticmethod
    def total(partials: Sequence[SparseHistogram]) -> np.ndarray:
        """Sum partial histograms into a dense array of counts and residual sums."""
        totals = np.zeros((2, math.prod(partials[0].shape)))
        for part in partials:
            non_empty = np.zeros(part.shape, bool)
            part_shape = (len(part.lines), part.shape[1])
            non_empty[part.lines] = (
                np.unpackbits(part.filled, count=math.prod(part_shape))
                .view(bool)
                .reshape(part_shape)
            )
            cells = np.flatnonzero(non_empty)
            np.add.at(
                totals[0],
                cells,
                _decompress_array(part.n_rows, part.count_type).astype(float),
            )
            np.add.at(totals[1], cells, _decompress_array(part.residuals, totals.dtype))
        return totals.reshape(2, *partials[0].shape)


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle the values and compress each byte plane separately, since most planes barely vary."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.copy()
    )
    frames = (
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in byte_planes
    )
    return b"".join([values.nbytes.to_bytes(8, "little"), *frames])


def _decompress_array(data: bytes, dtype: np.dtype) -> np.ndarray:
    byte_planes = pa.decompress(
        data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True
    )
    return (
        np.column_stack(
            np.frombuffer(byte_planes, np.uint8).reshape(dtype.itemsize, -1)
        )
        .ravel()
        .view(dtype)
    )


class TrainingBlock(NamedTuple):
    """A block of rows: their ``bins`` by feature, their residuals after the finished trees, and their cohorts by wave.

    ``copies`` holds the number of training rows that each deduplicated row represents.
    """

    bins: np.ndarray
    n_bins: tuple[int, ...]
    residuals: np.ndarray
    copies: np.ndarray
    waves: list[Cohorts]

    def moved(
        self, finished_values: Sequence[np.ndarray], splits: Sequence[LevelSplits]
    ) -> TrainingBlock:
        """Return the block advanced by one pass.

        Finalize the oldest wave if ``finished_values`` are given, grow the other waves by one level, and start a new
        wave for any remaining ``splits``.
        """
        residuals, growing_waves, split_iter = self.residuals, self.waves, iter(splits)
        if finished_values:
            residuals, growing_waves = (
                residuals - growing_waves[0].explained(finished_values),
                growing_waves[1:],
            )
        splits_by_wave = [
            list(islice(split_iter, len(wave.nodes))) for wave in growing_waves
        ]
        waves = advance_cohorts(growing_waves, splits_by_wave, self.bins, self.n_bins)
        if new_tree_splits := list(split_iter):
            waves.append(Cohorts.at_roots(len(residuals), len(new_tree_splits)))
        return self._replace(residuals=residuals, waves=waves)


class FeaturePairing:
    """Combines the two features with the fewest bins into a joint histogram, if they have few bin combinations.

    The joint cells are appended after all other cells.
    """

    def __init__(self, n_bins: Sequence[int]) -> None:
        candidates = np.argsort(n_bins)[:2].tolist()
        should_pair = (
            len(candidates) == 2
            and math.prod(n_bins[i] for i in candidates) <= MAX_PAIRED_CELLS
        )
        self._features = candidates if should_pair else []
        self._n_cells = sum(n_bins)
        self._cells = [
            range(sum(n_bins[:i]), sum(n_bins[: i + 1])) for i in self._features
        ]
        self._first_cells = np.cumsum(n_bins) - n_bins
        self.width = self._n_cells + (
            math.prod(map(len, self._cells)) if should_pair else 0
        )

    def columns(self, bins: np.ndarray) -> np.ndarray:
        """Return the rows' histogram cell indices by feature, with a single column for the paired features."""
        cell_type = np.min_scalar_type(self.width).type
        columns = [
            col + cell_type(self._first_cells[i])
            for i, col in enumerate(bins)
            if i not in self._features
        ]
        if self._features:
            outer, inner = bins[self._features]
            columns.append(
                cell_type(self._n_cells)
                + outer * cell_type(len(self._cells[1]))
                + inner
            )
        return np.array(columns)

    def parted(self, histogram: np.ndarray) -> np.ndarray:
        """Marginalize the joint cells into each paired feature's cells, in place, and return the per-feature cells."""
        if self._features:
            outer, inner = self._cells
            joint = histogram[:, self._n_cells :].reshape(
                len(histogram), len(outer), len(inner)
            )
            histogram[:, outer], histogram[:, inner] = joint.sum(axis=2), joint.sum(
                axis=1
            )
        return histogram[:, : self._n_cells]


def compute_histograms(
    blocks: Iterable[TrainingBlock],
    saplings: Sequence[GrowingTree],
    n_fully_grown: int,
    cap: float,
) -> list[SparseHistogram]:
    """Compute one histogram per unfinished tree, over the residuals of the preceding trees, clipped to ``cap`` per row.

    The first ``n_fully_grown`` trees are aggregated by leaf, and the rest by frontier node.
    """
    # Root-only trees predict nothing yet, so all trailing ones share the histogram of the first.
    if len(saplings) > n_fully_grown + 1 and not (
        saplings[-2].level or saplings[-1].level
    ):
        preceding = compute_histograms(blocks, saplings[:-1], n_fully_grown, cap)
        return preceding + preceding[-1:]
    node_ids = [t.tree.leaves() for t in saplings[:n_fully_grown]] + [
        t.buds for t in saplings[n_fully_grown:]
    ]
    histograms: list[TreeHistogram] = []
    for block in blocks:
        pairing = FeaturePairing(block.n_bins)
        for i in range(len(histograms), len(saplings)):
            width = (
                1 + sum(map(len, node_ids[:i])) if i < n_fully_grown else pairing.width
            )
            values = saplings[i].tree.value
            histograms.append(
                TreeHistogram.empty(
                    node_ids[i] if i < n_fully_grown else node_ids[i][:0], width, values
                )
            )
        reached_nodes = [nodes for wave in block.waves for nodes in wave.nodes]
        histograms[n_fully_grown:] = map(
            TreeHistogram.extended,
            histograms[n_fully_grown:],
            node_ids[n_fully_grown:],
            reached_nodes[n_fully_grown:],
        )
        columns = pairing.columns(block.bins)
        weights = (block.residuals + 1j) * block.copies
        histogram_iter = iter(histograms)
        waves = list(block.waves)
        n_bundleable = (
            count_bundleable_waves(waves[bool(n_fully_grown) :], len(weights))
            if cap == math.inf and len(weights)
            else 0
        )
        for i in range(len(waves)):
            if not (
                wave_histograms := list(islice(histogram_iter, len(waves[i].nodes)))
            ):
                break
            if n_bundleable > 1 and i == len(waves) - n_bundleable:
                waves[i:], columns, weights = bundle_rows(
                    waves[i:], columns, weights, pairing.width
                )
            if n_fully_grown and not i:
                waves[i].add_by_leaf(wave_histograms, weights, cap)
            else:
                waves[i].add_by_cell(wave_histograms, columns, weights, cap)
            waves[i].deduct([hist.values for hist in wave_histograms], weights)
    return [
        SparseHistogram.of(hist.table[:-1]) for hist in histograms[:n_fully_grown]
    ] + [
        SparseHistogram.of(pairing.parted(hist.table[:-1])).placed(
            np.flatnonzero(hist.has_line()[frontier]), len(frontier)
        )
        for hist, frontier in zip(histograms[n_fully_grown:], node_ids[n_fully_grown:])
    ]


class SpreadBlocks:
    """Context manager that caches blocks across the cluster. Lost blocks are recomputed from the last checkpoint."""

    def __init__(self, blocks: RDD) -> None:
        self._blocks, self._n_passes = blocks, 0

    def __enter__(self) -> SpreadBlocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def next_sums(
        self,
        finished: Sequence[Tree],
        saplings: Sequence[GrowingTree],
        n_fully_grown: int,
        cap: float,
        update_fn: Callable[[int, list[np.ndarray]], Any],
    ) -> dict[int, Any]:
        """In one job, apply the previous pass's results, aggregate :func:`compute_histograms` and call ``update_fn``.

        ``update_fn`` runs on the executors, once with each growing tree's index and histogram, and once with index 0
        and the histograms of all fully grown trees. Its results are returned keyed by index.
        """
        values = [tree.value for tree in finished]
        splits = [LevelSplits.of(t.tree) for t in saplings]
        n_tasks = min(
            self._blocks.getNumPartitions(),
            self._blocks.context.defaultParallelism,
            len(saplings),
        )

        def emit_histograms(
            blocks: Iterator[TrainingBlock],
        ) -> Iterator[tuple[int, tuple[int, SparseHistogram]]]:
            _reduce_gc_overhead()
            for i, part in enumerate(
                compute_histograms(blocks, saplings, n_fully_grown, cap)
            ):
                yield (0 if i < n_fully_grown else i), (i, part)

        def reduce_histograms(
            partials: Iterator[tuple[int, tuple[int, SparseHistogram]]],
        ) -> Iterator[tuple[int, Any]]:
            _reduce_gc_overhead()
            sorted_partials = sorted(
                ((key, *part) for key, part in partials), key=itemgetter(1)
            )
            for key, group in groupby(sorted_partials, itemgetter(0)):
                histograms = [
                    SparseHistogram.total([part for *_, part in tree_parts])
                    for _, tree_parts in groupby(group, itemgetter(1))
                ]
                yield key, update_fn(key, histograms)

        previous_blocks = self._blocks
        self._blocks = previous_blocks.map(lambda block: block.moved(values, splits))
        # Blocks are already bytes. A serialized storage level would add one compression and two decompressions per pass.
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if self._n_passes % PASSES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
        self._n_passes += 1
        histograms_by_tree = self._blocks.mapPartitions(emit_histograms).partitionBy(
            n_tasks, int
        )
        try:
            return histograms_by_tree.mapPartitions(reduce_histograms).collectAsMap()
        finally:
            histograms_by_tree.cleanShuffleDependencies()
            previous_blocks.unpersist()


def _reduce_gc_overhead() -> None:
    """Exclude a worker's loaded modules from the full GC after each task, which takes longer than a small block's pass.

    Objects are frozen again only if the number of live objects doubles, so very little garbage is ever frozen.
    """
    if len(gc.get_objects()) > gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def choose_block_count(
    spark: SparkSession, n_rows: int, parallelism: int | None = None
) -> int:
    """Return the partition count: ``parallelism`` (by default one per core), or a multiple of it for large inputs."""
    min_blocks = parallelism or spark.sparkContext.defaultParallelism
    return min_blocks * max(
        1,
        math.ceil(
            n_rows
            / (min_blocks * min(BLOCKS_PER_SUM * ROWS_PER_BLOCK, ROWS_PER_AGG_BATCH))
        ),
    )


def deal(
    rows: DataFrame,
    cuts: Sequence[np.ndarray],
    unit: float,
    n_blocks: int,
    finished: Sequence[Tree] = (),
    saplings: Sequence[GrowingTree] = (),
    wave_sizes: Sequence[int] = (),
    by_region: bool = False,
) -> RDD:
    """Bin, deduplicate and shuffle the rows into ``n_blocks`` partitions of one or more blocks each.

    Residuals are net of the ``finished`` trees, and rows are routed to their current nodes in the unfinished trees
    (``saplings``). Those form one wave, unless ``wave_sizes`` divides them into several. Partitioning ``by_region``
    costs a second shuffle but makes every pass cheaper.
    """
    n_bins = tuple(len(thresholds) + 1 for thresholds in cuts)
    *cell_offsets, n_cells = np.cumsum([0, *n_bins]).tolist()
    if n_cells > np.iinfo(np.uint16).max:
        raise ValueError(
            f"the features have {n_cells} bins in all; lower the number of bins"
        )
    record_dtype = np.dtype(
        [("cells", np.uint16, (len(cuts),)), ("residual", np.float64)]
    )
    rows_per_block = ROWS_PER_BLOCK
    rows_per_merge = ROWS_PER_MERGE
    scorer = TreeScorer.of(finished) if finished else None
    splits = [LevelSplits.of(t.tree) for t in saplings]
    n_levels = max((t.level for t in saplings), default=0)
    wave_sizes = wave_sizes or ([len(saplings)] if saplings else [])

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = batch["features"].flatten().to_numpy().reshape(-1, len(cuts))
        packed = np.empty(len(batch), record_dtype)
        packed["cells"] = (
            np.column_stack([np.searchsorted(*pair) for pair in zip(cuts, matrix.T)])
            + cell_offsets
        )
        predictions = scorer.predict(matrix) if scorer else 0
        packed["residual"] = (
            np.rint(batch["target"].to_numpy() / unit) - predictions / unit
        )
        return packed

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in _concat_in_batches(
            map(bin_batch, batches), record_dtype, ROWS_PER_SHUFFLE_BATCH
        ):
            bucket_ids, indices_by_bucket = _grouped(
                _assign_hash_buckets(packed, n_blocks)
            )
            payloads = [
                _compress_array(packed.take(indices)) for indices in indices_by_bucket
            ]
            yield pa.record_batch(
                {"lot": bucket_ids, "packed": pa.array(payloads, pa.binary())}
            )

    def build_block(packed: np.ndarray, counts: np.ndarray) -> TrainingBlock:
        bins = (packed["cells"] - np.uint16(cell_offsets)).T.astype(
            np.min_scalar_type(max(n_bins) - 1), order="C"
        )
        waves = [Cohorts.at_roots(len(packed), size) for size in wave_sizes]
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        block = TrainingBlock(bins, n_bins, packed["residual"].copy(), counts, waves)
        for _ in range(n_levels):
            block = block.moved([], splits)
        return block

    def unpack_and_deduplicate(
        parts: Iterator[tuple[int, bytes]],
    ) -> Iterator[CountedRows]:
        return map(
            _merged,
            _concat_in_batches(
                (_decompress_array(part, record_dtype) for _, part in parts),
                record_dtype,
                rows_per_merge,
            ),
        )

    def split_into_blocks(counted_rows: CountedRows) -> Iterator[TrainingBlock]:
        boundaries = range(rows_per_block, len(counted_rows[0]), rows_per_block)
        return map(
            build_block, *(np.split(column, boundaries) for column in counted_rows)
        )

    deduplicated = (
        rows.mapInArrow(pack_by_bucket, "lot int, packed binary")
        .rdd.partitionBy(n_blocks, int)
        .mapPartitions(unpack_and_deduplicate)
    )
    return (
        _partition_by_region(deduplicated, record_dtype) if by_region else deduplicated
    ).flatMap(split_into_blocks)


def _partition_by_region(deduplicated: RDD, record_dtype: np.dtype) -> RDD:
    """Repartition counted rows into one element per region, with equally many block-sized regions per partition."""
    n_partitions = deduplicated.getNumPartitions()
    rows_per_block = ROWS_PER_BLOCK

    def downsample(packed: np.ndarray) -> np.ndarray:
        return packed.take(
            np.random.default_rng(0).permutation(len(packed))[
                : math.ceil(SAMPLE_ROWS / n_partitions)
            ]
        )

    def sample_partition(
        parts: Iterator[CountedRows],
    ) -> Iterator[tuple[int, np.ndarray]]:
        sizes, samples = zip(
            *((len(packed), downsample(packed)) for packed, _ in parts)
        )
        yield sum(sizes), downsample(np.concatenate(samples))

    sizes, samples = zip(*deduplicated.mapPartitions(sample_partition).collect())
    sampled = np.concatenate(samples)
    n_regions = n_partitions * max(1, math.ceil(max(sizes) / rows_per_block))
    partitioner = RegionPartitioner.of(
        sampled["cells"],
        _hash_to_unit_interval(sampled),
        sampled["residual"],
        n_regions,
    )

    def pack_by_region(
        counted_rows: CountedRows,
    ) -> Iterator[tuple[int, tuple[bytes, bytes]]]:
        packed, counts = counted_rows
        for region, indices in zip(
            *_grouped(
                partitioner.numbers(packed["cells"], _hash_to_unit_interval(packed))
            )
        ):
            yield int(region), (
                _compress_array(packed.take(indices)),
                _compress_array(counts.take(indices)),
            )

    def unpack_regions(
        parts: Iterator[tuple[int, tuple[bytes, bytes]]],
    ) -> Iterator[CountedRows]:
        parts_by_region = defaultdict(list)
        for region, part in parts:
            parts_by_region[region].append(part)
        for region_parts in parts_by_region.values():
            packed = np.concatenate(
                [_decompress_array(part, record_dtype) for part, _ in region_parts]
            )
            counts = np.concatenate(
                [_decompress_array(part, _COUNT_DTYPE) for _, part in region_parts]
            )
            order = np.lexsort(packed["cells"].T)
            yield packed.take(order), counts.take(order)

    return (
        deduplicated.flatMap(pack_by_region)
        .partitionBy(n_partitions, int)
        .mapPartitions(unpack_regions)
    )


def _assign_hash_buckets(packed: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign binned rows to buckets by content hash, so that duplicates land in the same bucket.

    A retried task may read its rows in a different order, so assigning by position would send some rows to two blocks
    and drop others.
    """
    return (_hash_rows(packed) % np.uint64(n_buckets)).astype(np.int32)


def _hash_to_unit_interval(packed: np.ndarray) -> np.ndarray:
    """Hash each binned row to a uniform value from 0 to 1. Like its bucket, this depends only on the row's content."""
    return _hash_rows(packed) / 2.0**64


def _hash_rows(packed: np.ndarray) -> np.ndarray:
    content = pd.DataFrame(packed["cells"]).assign(residual=packed["residual"])
    return pd.util.hash_pandas_object(content, index=False).to_numpy()


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct keys and the indices at which each occurs."""
    order = np.argsort(keys, kind="stable")
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    return distinct_keys, np.split(order, starts)[1:]


def _concat_in_batches(
    parts: Iterable[np.ndarray], record_dtype: np.dtype, n_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into one or more batches. Every batch but the last has at least ``n_rows`` rows."""
    buffer = bytearray()
    for part in parts:
        if len(buffer) >= n_rows * record_dtype.itemsize:
            yield np.frombuffer(buffer, record_dtype)
            buffer = bytearray()
        buffer += part.tobytes()
    yield np.frombuffer(buffer, record_dtype)


def _merged(packed: np.ndarray) -> CountedRows:
    """Deduplicate binned rows and count each one. The result is sorted so that adjacent rows update nearby cells."""
    packed = packed.take(np.lexsort([packed["residual"], *packed["cells"].T]))
    is_first = np.ones(len(packed), bool)
    is_first[1:] = packed[1:] != packed[:-1]
    first_indices = np.flatnonzero(is_first)
    return packed.take(first_indices), np.diff(
        first_indices, append=len(packed)
    ).astype(_COUNT_DTYPE)
