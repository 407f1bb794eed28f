"""Word shingle sets for a batch of texts.

Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle width has a single
shingle containing all its words, and a text with no words has no shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.batches import (
    TokenizedTexts,
    combined,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    chunk_ranges,
)

# Shingles shared by more than this fraction of all pairs are cheaper to count by matrix multiplication.
COMMON_SHINGLE_FRACTION = 1 / 500
SHINGLES_PER_PRODUCT = 1024
PAIRS_PER_STEP = 1 << 21


def hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles. Hashes are comparable across batches."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = reduce(combined, _shingle_columns(words, words.hashes(), width))
    return [
        _deduplicate_sorted(part)
        for part in np.split(
            hashes, lengths_to_offsets(_count_shingles(words, width))[1:-1]
        )
    ]


@dataclass(frozen=True)
class ExactShingleSets:
    """The distinct shingles of a batch of texts, dictionary-encoded rather than hashed to avoid collisions.

    Attributes:
        owners, shingles: Parallel arrays with one entry per distinct (text index, shingle id) pair.
        sizes: Number of distinct shingles in each text.
    """

    owners: np.ndarray
    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ExactShingleSets:
        words = TokenizedTexts.of(pc.ascii_lower(texts))

        def extend_prefix_ids(
            prefix_ids: np.ndarray, word_codes: np.ndarray
        ) -> np.ndarray:
            pair_keys = pa.array(prefix_ids * (len(words.vocabulary) + 1) + word_codes)
            return pair_keys.dictionary_encode().indices.to_numpy().astype(np.int64)

        shingle_ids = reduce(
            extend_prefix_ids,
            _shingle_columns(words, words.codes.astype(np.int64) + 1, width),
        )
        keys = _deduplicate_sorted(
            segment_ids(_count_shingles(words, width)) << 32 | shingle_ids
        )
        return cls(
            keys >> 32, keys & 0xFFFFFFFF, np.bincount(keys >> 32, minlength=len(texts))
        )

    def paired_overlaps(self) -> np.ndarray:
        """Count the shingles that each text in the first half shares with the corresponding text in the second half."""
        n_pairs = len(self.sizes) // 2
        keys = np.sort(self.owners % n_pairs << 32 | self.shingles)
        return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_pairs)

    def overlaps(self, left_mask: np.ndarray, right_mask: np.ndarray) -> np.ndarray:
        """Return a matrix of shared shingle counts between the texts in ``left_mask`` and those in ``right_mask``.

        Shingles shared by many pairs are counted by multiplying incidence matrices; rare ones are counted pair by pair.
        """
        (rows, row_shingles), (cols, col_shingles) = self._of_side(
            left_mask
        ), self._of_side(right_mask)
        n_shingles = self.shingles.max(initial=0) + 1
        n_rows = np.bincount(row_shingles, minlength=n_shingles)
        n_cols = np.bincount(col_shingles, minlength=n_shingles)
        overlaps = np.zeros((left_mask.sum(), right_mask.sum()), np.int32)
        is_common = n_rows * n_cols > overlaps.size * COMMON_SHINGLE_FRACTION

        common_ids = np.flatnonzero(is_common)
        for offset in range(0, len(common_ids), SHINGLES_PER_PRODUCT):
            chunk = common_ids[offset : offset + SHINGLES_PER_PRODUCT]
            left_matrix = _incidence_matrix(rows, row_shingles, left_mask.sum(), chunk)
            overlaps += (
                left_matrix
                @ _incidence_matrix(cols, col_shingles, right_mask.sum(), chunk).T
            ).astype(np.int32)

        n_matches = np.where(is_common, 0, n_cols)[row_shingles]
        match_starts = lengths_to_offsets(n_cols)[row_shingles]
        for start, stop in chunk_ranges(n_matches, PAIRS_PER_STEP):
            counts = n_matches[start:stop]
            matches = cols[
                np.repeat(match_starts[start:stop], counts) + segment_positions(counts)
            ]
            np.add.at(
                overlaps.ravel(),
                np.repeat(rows[start:stop], counts) * overlaps.shape[1] + matches,
                np.int32(1),
            )
        return overlaps

    def _of_side(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices (renumbered within ``mask``) and shingle ids of its texts, sorted by shingle id."""
        is_selected = mask[self.owners]
        keys = np.sort(
            self.shingles[is_selected] << 32
            | lengths_to_offsets(mask)[self.owners[is_selected]]
        )
        return keys & 0xFFFFFFFF, keys >> 32


def _incidence_matrix(
    text_ids: np.ndarray, shingles: np.ndarray, n_texts: int, selected: np.ndarray
) -> np.ndarray:
    """Build a 0/1 matrix of texts by ``selected`` shingles. Both ``shingles`` and ``selected`` must be sorted."""
    span = slice(*np.searchsorted(shingles, [selected[0], selected[-1] + 1]))
    positions = np.searchsorted(selected, shingles[span])
    found = selected[positions] == shingles[span]
    matrix = np.zeros((n_texts, len(selected)), np.float32)
    matrix[text_ids[span][found], positions[found]] = 1
    return matrix


def _count_shingles(words: TokenizedTexts, width: int) -> np.ndarray:
    return np.maximum(words.lengths - (width - 1), words.lengths > 0)


def _shingle_columns(
    words: TokenizedTexts, values: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield one array per word position with that word's value in every shingle, zero-padded past the end of a text."""
    counts = _count_shingles(words, width)
    starts = np.repeat(words.offsets[:-1], counts) + segment_positions(counts)
    ends = np.repeat(words.offsets[1:], counts)
    for shift in range(width):
        yield values.take(starts + shift, mode="clip") * (starts + shift < ends)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
