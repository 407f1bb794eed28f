"""Partition binned training rows into roughly equal-sized regions of similar rows.

A block from one region visits fewer nodes per tree than a block of mixed rows, and has fewer, larger cohorts.
Boundaries are estimated from a sample. They only determine which block holds a row and do not affect the trees.
"""

from __future__ import annotations

from itertools import cycle
from typing import NamedTuple

import numpy as np
import pandas as pd

# Number of features to partition on, chosen by their weight in a linear fit of the ranked absolute residuals.
BOUNDED_FEATURES = 3


class RegionPartitioner(NamedTuple):
    """A k-d tree partitioner that bisects rows on each of ``features`` in turn, at the boundaries in ``borders``.

    Each row is given as its bin indices plus a *jitter* below 1, which lets a boundary split a heavily populated bin.
    """

    features: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(
        cls,
        bin_indices: np.ndarray,
        jitter: np.ndarray,
        residuals: np.ndarray,
        n_regions: int,
    ) -> RegionPartitioner:
        """Fit a partitioner that divides a sample of rows evenly into ``n_regions``."""
        coefficients, *_ = np.linalg.lstsq(
            bin_indices - bin_indices.mean(axis=0),
            pd.Series(np.abs(residuals)).rank(),
            rcond=None,
        )
        features = np.argsort(-np.abs(coefficients) * bin_indices.std(axis=0))[
            :BOUNDED_FEATURES
        ]
        return cls(
            features,
            np.array(
                _compute_region_boundaries(bin_indices.T[features] + jitter, n_regions)
            ),
        )

    def numbers(self, bin_indices: np.ndarray, jitter: np.ndarray) -> np.ndarray:
        """Return the region index of each row."""
        first_region = np.zeros(len(bin_indices), np.int32)
        n_candidates = np.full(len(bin_indices), len(self.borders) + 1, np.int32)
        coordinates = cycle(bin_indices.T[self.features] + jitter)
        while (n_low := n_candidates // 2).any():
            is_high = next(coordinates) > self.borders[first_region + n_low - 1]
            first_region = first_region + is_high * n_low
            n_candidates = np.where(is_high, n_candidates - n_low, n_low)
        return first_region


def _compute_region_boundaries(coordinates: np.ndarray, n_regions: int) -> list[float]:
    """Recursively bisect the rows, cycling through the features in ``coordinates``, and return the boundaries."""
    if n_regions == 1 or not coordinates.size:
        return [0.0] * (n_regions - 1)
    n_low = n_regions // 2
    boundary = np.quantile(coordinates[0], n_low / n_regions)
    is_low = coordinates[0] <= boundary
    rotated = np.roll(coordinates, -1, axis=0)
    return [
        *_compute_region_boundaries(rotated[:, is_low], n_low),
        boundary,
        *_compute_region_boundaries(rotated[:, ~is_low], n_regions - n_low),
    ]
