"""Sketches for pruning near-duplicate candidate pairs without reading their texts.

Each shingle set has a MinHash signature and a *parity* bitmap, in which every element flips one bit. The Hamming
distance between two bitmaps is at most the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
"Bitmap Filter", 2020). This bound always holds and is tight for sets up to about the bitmap size; signatures remain
effective for larger sets.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelcast.llm.batches import to_offsets_and_bytes

SKETCH_COLUMNS = ("n_shingles", "signature", "parity")
PARITY_BITS = 1024
# Prune a pair if its signature agreement is this many standard deviations below that expected at the threshold.
# The false negative rate is about 1 in 100,000 for pairs at the threshold, and far lower for pairs above it.
SCREEN_DEVIATIONS = 4.5


def parity_bitmap(hashes: np.ndarray) -> bytes:
    return np.packbits(
        np.bincount((hashes % PARITY_BITS).astype(np.intp), minlength=PARITY_BITS) & 1
    ).tobytes()


class Sketches(NamedTuple):
    """Shingle set sizes, MinHash signatures and parity bitmaps, with one row per document."""

    sizes: np.ndarray
    digits: np.ndarray
    parities: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Sketches:
        """Build sketches from the ``SKETCH_COLUMNS`` of a non-empty batch."""
        digits, parities = (
            to_offsets_and_bytes(batch[name])[1].reshape(len(batch), -1)
            for name in ("signature", "parity")
        )
        return cls(
            batch["n_shingles"].to_numpy(), digits.view("<u2"), parities.view("<u8")
        )

    def row(self, index: int) -> Sketches:
        return Sketches(*(column[index, None] for column in self))

    def may_reach(self, other: Sketches, threshold_pct: int) -> np.ndarray:
        """Return whether each row may reach ``threshold_pct`` Jaccard similarity with the same row of ``other``.

        A single row is compared with every row of ``other``.
        """
        hamming_dist = np.bitwise_count(self.parities ^ other.parities).sum(
            axis=1, dtype=np.int64
        )
        within_bound = hamming_dist * (100 + threshold_pct) <= (
            self.sizes + other.sizes
        ) * (100 - threshold_pct)
        expected = self.digits.shape[1] * threshold_pct / 100
        min_matches = math.floor(
            expected
            - SCREEN_DEVIATIONS * math.sqrt(expected * (1 - threshold_pct / 100))
        )
        return within_bound & (
            np.count_nonzero(self.digits == other.digits, axis=1) >= min_matches
        )
