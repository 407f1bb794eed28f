"""Find word pairs at edit distance 1 using banded dynamic programming over sorted lists.

Each word is a *query* that scans the *candidate* words after it. It computes one row of the edit matrix per letter of
the candidate, limited to the three cells around the diagonal, since no other cell can hold a distance of 1. Sorting
lets the scan skip nearly all rows:

- Adjacent words share the rows of their longest common prefix (LCP), so the scan resumes after those rows.
- Once an entire row exceeds one edit, no word with that prefix can match, so all of them are pruned.

All queries advance in lockstep, one row per step, so each step takes only a few vectorized operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np

from panelcast.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)

# Distances are capped at this value, which represents anything over one edit.
_DISTANCE_CAP = 2
# A band holds the distances left of, on and right of the diagonal, and is encoded as its index in this list.
_BANDS = list(product(range(_DISTANCE_CAP + 1), repeat=3))
_EQUAL_SO_FAR = _BANDS.index((1, 0, 1))
_HOPELESS = _BANDS.index((_DISTANCE_CAP, _DISTANCE_CAP, _DISTANCE_CAP))
_NO_LETTER = -1


def _next_band(prev_band: tuple[int, ...], matches: tuple[bool, ...]) -> int:
    """Return the next row's band index, given which of the three query letters in the band match that row's letter."""
    cells = [_DISTANCE_CAP]
    for diagonal, upper, is_match in zip(
        prev_band, (*prev_band[1:], _DISTANCE_CAP), matches
    ):
        cells.append(
            min(diagonal + (not is_match), upper + 1, cells[-1] + 1, _DISTANCE_CAP)
        )
    return _BANDS.index(tuple(cells[1:]))


_BAND_TRANSITIONS = np.array(
    [
        [_next_band(band, matches) for matches in product((False, True), repeat=3)]
        for band in _BANDS
    ]
)
_DISTANCES = np.array(_BANDS)


class SortedWordLists:
    """Concatenated lists of distinct words, each sorted by code point.

    Attributes:
        lcp: Length of each word's common prefix with the previous word; -1 at each list start and after the last word.
        n_rows_filled: Number of edit matrix rows computed by :meth:`near_pairs`.
    """

    def __init__(self, words: Sequence[str], list_ids: np.ndarray) -> None:
        offsets, code_points = to_code_points(words)
        self.lengths = np.diff(offsets)
        # Pad each word with one slot before and three after, because a band may read past its ends.
        padded_offsets = lengths_to_offsets(self.lengths + 4)
        self.starts = padded_offsets[:-1] + 1
        self.letters = np.full(padded_offsets[-1], _NO_LETTER, np.int32)
        self.letters[
            np.repeat(self.starts, self.lengths) + segment_positions(self.lengths)
        ] = code_points
        self.lcp = np.r_[
            -1, np.where(list_ids[1:] == list_ids[:-1], self._common_prefixes(), -1), -1
        ]
        self._next_lower = _next_lower(self.lcp)
        self.n_rows_filled = 0

    def near_pairs(self) -> np.ndarray:
        """Return a two-row array with the indices of all word pairs in the same list that are exactly one edit apart."""
        # ``bands[starts[q] + d]`` is query q's band after d letters, initialized as if q had just scanned itself.
        bands = np.full(len(self.letters), _EQUAL_SO_FAR, np.uint8)
        (queries,) = np.nonzero(self.lcp[1:] >= 0)
        candidates, pairs = queries + 1, [np.empty((2, 0), np.int64)]
        depths = self.lcp[candidates]
        while len(queries):
            self.n_rows_filled += len(queries)
            positions, letter = (
                self.starts[queries] + depths,
                self.letters[self.starts[candidates] + depths],
            )
            left, middle, right = (
                self.letters[positions + shift] == letter for shift in (-1, 0, 1)
            )
            bands[positions + 1] = band = _BAND_TRANSITIONS[
                bands[positions], 4 * left + 2 * middle + right
            ]
            depths += 1

            is_complete = depths == self.lengths[candidates]
            is_pruned = band == _HOPELESS
            (completed,) = np.nonzero(
                is_complete & (np.abs(self.lengths[queries] - depths) <= 1)
            )
            matched = completed[
                _DISTANCES[
                    band[completed],
                    self.lengths[queries[completed]] - depths[completed] + 1,
                ]
                == 1
            ]
            if len(matched):
                pairs.append(np.stack([queries[matched], candidates[matched]]))

            should_advance = is_complete | is_pruned
            candidates += should_advance
            (skipping,) = np.nonzero(is_pruned)
            while len(
                skipping := skipping[self.lcp[candidates[skipping]] >= depths[skipping]]
            ):
                candidates[skipping] = self._next_lower[candidates[skipping]]
            depths = np.where(should_advance, self.lcp[candidates], depths)
            queries, candidates, depths = (
                values[depths >= 0] for values in (queries, candidates, depths)
            )
        return np.hstack(pairs)

    def _common_prefixes(self) -> np.ndarray:
        prefix_lengths = np.minimum(self.lengths[:-1], self.lengths[1:])
        pair_ids = segment_ids(prefix_lengths)
        positions = segment_positions(prefix_lengths)
        is_mismatch = (
            self.letters[self.starts[pair_ids] + positions]
            != self.letters[self.starts[pair_ids + 1] + positions]
        )
        np.minimum.at(prefix_lengths, pair_ids[is_mismatch], positions[is_mismatch])
        return prefix_lengths


def _next_lower(values: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value for each element, or the last index if there is none."""
    next_indices = [len(values) - 1] * len(values)
    stack = []
    value_list = values.tolist()
    for index, value in enumerate(value_list):
        while stack and value_list[stack[-1]] > value:
            next_indices[stack.pop()] = index
        stack.append(index)
    return np.array(next_indices)
