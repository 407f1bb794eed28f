"""Count all frequent phrases using a word-level suffix tree built in independent partitions.

Based on Mansour, Allam, Skiadopoulos and Kalnis, "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very
Long Strings" (2011). Every word starts a suffix, which is truncated at the tree depth or at the next phrase boundary.
The tree is partitioned *vertically*:

1. A prefix with more suffixes than the memory budget allows belongs to the *trunk* and is extended by one word.
2. The prefixes just below the trunk are subtree roots, and are bin-packed into *groups* that fit the budget.
3. Each group receives its suffixes, pre-aggregated per batch, and builds its subtrees as ERA does: as sorted leaves
   plus the depth at which each branches from the previous one. A node's count is the sum of its leaf counts.

A subtree contains every occurrence of its phrases, so rare phrases are pruned locally. Only trunk counts need to be
summed across groups. A suffix that lies entirely in the trunk needs no subtree, so its group is salted with the source
partition id to avoid skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from panelcast.llm.batches import (
    TokenizedTexts,
    combined,
    hash_texts,
    list_array,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    split_batches,
)
from panelcast.llm.parcels import PACKED_SCHEMA, PackedShuffle
from panelcast.llm.tables import materialize

PHRASE_BOUNDARY_PATTERN = r"[.,;:!?\x0A-\x0D]+"
# Maximum number of explicitly assigned prefixes of each length, which bounds the data collected and broadcast.
MAX_EXPLICIT_PREFIXES = 1 << 20
# Any remaining large prefixes are only flagged in a bitmap of at most this many 64-bit words.
MAX_BITMAP_WORDS = 1 << 22
# A prefix is assigned explicitly if it fills this fraction of a group. Smaller prefixes are numerous enough to
# balance out under hash partitioning.
EXPLICIT_PREFIX_FRACTION = 1 / 8
# Prefix sizes are estimated from about this many samples per group. This affects only partitioning, never the counts.
SAMPLES_PER_GROUP = 4096

_END_TOKEN = "."
_TRUNK_GROUP = -1
_SUFFIX_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        "n_shared": pa.int8(),
        "count": pa.int32(),
        "lang": pa.string(),
        "suffix": pa.string(),
    }
)


class _Suffixes:
    """The suffixes of a batch with ``lang`` and ``text`` columns, stored as word offsets (``starts``) and lengths."""

    def __init__(self, batch: pa.RecordBatch, depth: int) -> None:
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(batch["text"]), _END_TOKEN, ""
        )
        self.words = TokenizedTexts.of(
            pc.replace_substring_regex(
                terminated, PHRASE_BOUNDARY_PATTERN, f" {_END_TOKEN} "
            )
        )
        self.depth = depth
        self.langs = batch["lang"].dictionary_encode()
        is_end = self.words.codes == self.words.vocabulary.index(_END_TOKEN).as_py()
        (self.starts,) = np.nonzero(~is_end)
        self.lengths = np.minimum(
            np.flatnonzero(is_end)[np.cumsum(is_end)[self.starts]] - self.starts, depth
        )
        self.lang_codes = np.repeat(self.langs.indices.to_numpy(), self.words.lengths)[
            self.starts
        ]

    def prefix_hashes(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield hashes of the language and the first k words of the selected suffixes, for k from 1 to ``depth``."""
        word_hashes = self.words.hashes()
        starts = self.starts[indices]
        lengths = self.lengths[indices]
        hashes = hash_texts(self.langs.dictionary)[self.lang_codes[indices]]
        for offset in range(self.depth):
            hashes = combined(hashes, word_hashes[starts + np.minimum(offset, lengths)])
            yield hashes.view(np.int64)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an index and a count for each distinct suffix, in sorted order for better compression."""
        word_codes = (
            self.words.codes[self.starts + np.minimum(offset, self.lengths)]
            for offset in range(self.depth)
        )
        keys = _sort_keys([self.lang_codes, *word_codes])
        order = np.argsort(keys)
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        return order[run_starts], np.diff(run_starts, append=len(keys))

    def texts(self, indices: np.ndarray) -> pa.Array:
        """Return the selected suffixes as strings of space-separated words."""
        return _join_words(self.words, self.starts[indices], self.lengths[indices])


@dataclass(frozen=True)
class SubtreePartitioner:
    """Assigns each subtree to the group that builds it.

    Attributes:
        prefixes: Sorted hashes of the explicitly assigned prefixes.
        groups: The group of each of those prefixes, or ``_TRUNK_GROUP``.
        n_mixed: Number of groups, starting from 0, across which all other prefixes are hash-partitioned.
        marks: Bitmap, indexed by hash, of the large prefixes that did not fit in ``prefixes``. These belong to the
            trunk. So does any small prefix that collides with one, which adds a few rows but does not affect counts.
    """

    prefixes: np.ndarray
    groups: np.ndarray
    n_mixed: int
    marks: np.ndarray

    @classmethod
    def of(cls, corpus: DataFrame, depth: int, budget: int) -> SubtreePartitioner:
        """Partition the tree of a ``lang`` and ``text`` DataFrame into groups of at most about ``budget`` suffixes."""
        sizes_df = _estimate_prefix_sizes(
            corpus, depth, weight=max(1, budget // SAMPLES_PER_GROUP)
        )
        total = (
            sizes_df.filter(col("length") == 1)
            .agg(zeroifnull(F.sum("size")))
            .first()[0]
        )
        # Lower the budget for a small corpus so that there are enough groups to use every core.
        budget = max(
            1,
            min(
                budget,
                total // (2 * corpus.sparkSession.sparkContext.defaultParallelism),
            ),
        )
        large_cutoff = EXPLICIT_PREFIX_FRACTION * budget
        explicit_cutoff = total / MAX_EXPLICIT_PREFIXES
        explicit = sizes_df.filter(
            col("size") > max(large_cutoff, explicit_cutoff)
        ).toArrow()
        overflow_df = sizes_df.filter(
            (col("size") > large_cutoff) & (col("size") <= explicit_cutoff)
        )
        bitmap = (
            _build_prefix_bitmap(overflow_df)
            if explicit_cutoff > large_cutoff
            else np.zeros(0, np.int64)
        )
        prefixes, parents, lengths, sizes = (
            column.to_numpy() for column in explicit.sort_by("prefix").columns
        )

        in_trunk = sizes > budget
        is_root = ~in_trunk & ((lengths == 1) | np.isin(parents, prefixes[in_trunk]))
        n_hash_groups = max(
            1,
            math.ceil(
                (total - sizes[is_root].sum())
                / (budget * (1 - 3 * EXPLICIT_PREFIX_FRACTION))
            ),
        )
        groups = np.full(len(prefixes), _TRUNK_GROUP, np.int32)
        groups[is_root] = n_hash_groups + _packed(sizes[is_root], budget)
        return cls(
            prefixes[in_trunk | is_root],
            groups[in_trunk | is_root],
            n_hash_groups,
            bitmap,
        )

    def post(self) -> PackedShuffle:
        """Return the shuffle that routes suffixes to their groups."""
        return PackedShuffle(
            _SUFFIX_SCHEMA,
            "group",
            max(self.n_mixed, int(self.groups.max(initial=0)) + 1),
        )

    def place(
        self, prefix_hashes: Iterator[np.ndarray], n_suffixes: int, salt: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group and the number of its words that lie in the trunk."""
        groups = np.full(n_suffixes, _TRUNK_GROUP, np.int32)
        trunk_depths = np.zeros(n_suffixes, np.int8)
        for hashes in prefix_hashes:
            (unassigned,) = np.nonzero(groups == _TRUNK_GROUP)
            groups[unassigned] = hashes[unassigned] % self.n_mixed
            if len(self.marks):
                bitmap_words = self.marks[(hashes[unassigned] >> 6) % len(self.marks)]
                groups[
                    unassigned[(bitmap_words >> (hashes[unassigned] & 63)) & 1 == 1]
                ] = _TRUNK_GROUP
            if len(self.prefixes):
                positions = np.searchsorted(self.prefixes, hashes[unassigned]) % len(
                    self.prefixes
                )
                is_explicit = self.prefixes[positions] == hashes[unassigned]
                groups[unassigned[is_explicit]] = self.groups[positions[is_explicit]]
            trunk_depths += groups == _TRUNK_GROUP
        in_trunk = groups == _TRUNK_GROUP
        groups[in_trunk] = (hashes[in_trunk] % self.n_mixed + salt) % self.n_mixed
        return groups, trunk_depths


def count_phrases(
    corpus: DataFrame, depth: int, min_count: int, budget: int
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases of up to ``depth`` words seen at least ``min_count`` times.

    ``corpus`` must have non-null ``lang`` and ``text`` columns. The count of the empty phrase (the tree's root) is the
    total number of words.
    """
    partitioner = SubtreePartitioner.of(corpus, depth, budget)
    shuffle = partitioner.post()

    def count_group(packed: pa.Table) -> pa.Table:
        return _subtree_counts(shuffle.unpack(packed), depth, min_count)

    groups = shuffle.deliver(pack_suffixes(corpus, depth, partitioner))
    nodes = groups.applyInArrow(count_group, "lang string, phrase string, count long")
    return (
        nodes.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )


def pack_suffixes(
    corpus: DataFrame, depth: int, partitioner: SubtreePartitioner
) -> DataFrame:
    """Count the distinct suffixes in each batch and pack them by destination group for the shuffle."""
    broadcast = corpus.sparkSession.sparkContext.broadcast(vars(partitioner))
    shuffle = partitioner.post()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch in split_batches(batches):
            suffixes = _Suffixes(batch, depth)
            indices, counts = suffixes.distinct()
            routing = SubtreePartitioner(**broadcast.value).place(
                suffixes.prefix_hashes(indices), len(indices), partition_id
            )
            langs = suffixes.langs.dictionary.take(suffixes.lang_codes[indices])
            records = pa.record_batch(
                [*routing, counts, langs, suffixes.texts(indices)],
                names=_SUFFIX_SCHEMA.names,
            )
            yield from shuffle.pack(records, partition_id).to_batches()

    return corpus.mapInArrow(pack_partition, PACKED_SCHEMA)


def _estimate_prefix_sizes(corpus: DataFrame, depth: int, weight: int) -> DataFrame:
    """Return ``prefix``, ``parent``, ``length`` and ``size``, estimated by sampling one in ``weight`` suffixes."""

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            suffixes = _Suffixes(batch, depth)
            buckets = np.random.default_rng(int(suffixes.words.codes.sum())).integers(
                weight, size=len(suffixes.starts)
            )
            parents = np.zeros(np.count_nonzero(buckets == 0), np.int64)
            for length, hashes in enumerate(
                suffixes.prefix_hashes(np.flatnonzero(buckets == 0)), 1
            ):
                yield pa.record_batch(
                    {
                        "prefix": hashes,
                        "parent": parents,
                        "length": np.full(len(hashes), length),
                    }
                )
                parents = hashes

    sampled = corpus.mapInArrow(
        sample_prefixes, "prefix long, parent long, length long"
    )
    return materialize(
        sampled.groupBy(*sampled.columns).agg((count("*") * weight).alias("size")),
        "prefix-sizes",
    )


def _build_prefix_bitmap(prefixes: DataFrame) -> np.ndarray:
    """Build the ``marks`` bitmap from ``prefix`` hashes. The low six bits select the bit; the rest select the word."""
    bitmap = np.zeros(min(prefixes.count() + 1, MAX_BITMAP_WORDS), np.int64)
    word_index = pmod(shiftright("prefix", 6), lit(len(bitmap)))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("prefix", lit(64)).cast("int")
    )
    nonzero_words = (
        prefixes.groupBy(word_index.alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _packed(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Assign each size to a group of capacity ``budget`` using next-fit decreasing bin packing."""
    groups = np.empty(len(sizes), np.int32)
    group = -1
    remaining = 0
    for i in np.argsort(-sizes, kind="stable"):
        if sizes[i] > remaining:
            group, remaining = group + 1, budget
        groups[i], remaining = group, remaining - sizes[i]
    return groups


def _subtree_counts(suffixes: pa.RecordBatch, depth: int, min_count: int) -> pa.Table:
    """Return counts for the frequent nodes in a group's subtrees, plus the group's partial counts for trunk nodes."""
    words = TokenizedTexts.of(suffixes["suffix"])
    paths = np.full((1 + depth, len(suffixes)), -1, np.int32)
    paths[0] = suffixes["lang"].dictionary_encode().indices.to_numpy()
    paths[1 + segment_positions(words.lengths), segment_ids(words.lengths)] = (
        words.codes
    )
    leaves = np.argsort(_sort_keys(paths + 1))
    branching_depths = np.full(len(leaves), -1, np.int8)
    same_prefix = True
    for level in paths:
        same_prefix &= np.diff(level.take(leaves)) == 0
        branching_depths[1:] += same_prefix

    leaf_counts = suffixes["count"].to_numpy()[leaves]
    trunk_depths = suffixes["n_shared"].to_numpy()
    tables = []
    for length in range(depth + 1):
        (node_starts,) = np.nonzero(branching_depths < length)
        totals = np.add.reduceat(leaf_counts, node_starts, dtype=np.int64)
        first_leaves = leaves[node_starts]
        keep = (words.lengths[first_leaves] >= length) & (
            (totals >= min_count) | (trunk_depths[first_leaves] >= length)
        )
        first_leaves = first_leaves[keep]
        phrases = _join_words(
            words, words.offsets[first_leaves], np.full(len(first_leaves), length)
        )
        tables.append(
            pa.table(
                {
                    "lang": suffixes["lang"].take(first_leaves),
                    "phrase": phrases,
                    "count": totals[keep],
                }
            )
        )
    return pa.concat_tables(tables)


def _sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine non-negative ``columns`` into one integer sort key per row, preserving lexicographic order."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix > np.iinfo(np.int64).max:
            _, keys = np.unique(keys, return_inverse=True)
        keys = keys * radix + column
    return keys


def _join_words(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    codes = words.codes[np.repeat(starts, lengths) + segment_positions(lengths)]
    return pc.binary_join(
        list_array(lengths_to_offsets(lengths), words.vocabulary.take(codes)), " "
    )
