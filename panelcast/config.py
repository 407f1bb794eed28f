"""Default business rules and model settings. Every job accepts overrides as parameters."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from datetime import date

SERIES_KEY = ("branch", "product")
PANEL_KEY = ("branch", "product", "date")

# Sentinel label meaning "no filter" in requests and "all members" in rollup totals.
ALL = "All"

# First holdout month. This and later months are excluded from training and used only for evaluation.
HOLDOUT_START = date(2026, 1, 1)

# Forecast horizon in months.
HORIZON = 10

# Limits the number of histograms built in a single pass over the training data.
MAX_TREES_PER_WAVE = 8


@dataclass(frozen=True)
class ProductMerge:
    """Mapping that books rows of ``code`` under ``into_code`` with the name ``product``."""

    code: int
    into_code: int
    product: str


@dataclass(frozen=True)
class BookingRules:
    """Rules for converting export rows into booked revenue.

    Attributes:
        booked_years: (file year, revenue year) pairs to book. Each file contains its own year and the
            previous one; booking only the listed pairs avoids double-counting a month.
        naming_year: Each product code uses the first name it has in this year's files.
        renames: (substring, replacement) pairs applied to product names in order.
        merges: Product codes that are reported as part of another product.
        grouped_thousands: Parse ``1.234,56`` as 1234.56 instead of rejecting it.
    """

    booked_years: tuple[tuple[int, int], ...] = (
        (2025, 2024),
        (2025, 2025),
        (2026, 2026),
    )
    naming_year: int = 2026
    # The defaults cover one rebrand and one product code merge in the branch network's catalogue.
    renames: tuple[tuple[str, str], ...] = (("EBATARA", "BTNPOS"),)
    merges: tuple[ProductMerge, ...] = (
        ProductMerge(code=23, into_code=21, product="POSPAY MERCHANT"),
    )
    grouped_thousands: bool = False

    def through(self, year: int) -> BookingRules:
        """Extend the rules through ``year`` and make it the naming year. Added years book only their own revenue."""
        max_file_year = max(file_year for file_year, _ in self.booked_years)
        new_pairs = tuple(
            (new_year, new_year) for new_year in range(max_file_year + 1, year + 1)
        )
        return replace(
            self, booked_years=self.booked_years + new_pairs, naming_year=year
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> BookingRules:
        fields = json.loads(text)
        tuple_fields = {
            name: tuple(map(tuple, fields[name]))
            for name in ("booked_years", "renames")
        }
        return cls(
            **fields
            | tuple_fields
            | {"merges": tuple(ProductMerge(**merge) for merge in fields["merges"])}
        )

    @property
    def revenue_years(self) -> list[int]:
        """The years that have a revenue column, in ascending order."""
        return sorted({revenue_year for _, revenue_year in self.booked_years})

    @property
    def years_back(self) -> list[int]:
        """The distinct offsets between file year and booked revenue year, in descending order."""
        return sorted(
            {file_year - revenue_year for file_year, revenue_year in self.booked_years},
            reverse=True,
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a gradient-boosted tree model. The default loss is squared error.

    Attributes:
        trees: Number of boosting iterations.
        learning_rate: Weight of each tree after the first.
        depth: Maximum tree depth.
        seed: Random seed for model evaluation. Training itself uses no randomness.
        bins: Number of bins per feature; every bin boundary is a candidate split.
        min_leaf_rows: Minimum training rows per leaf: more than a single outlier, fewer than one series' history.
        tail_share: Fraction of bins spaced by magnitude instead of by quantile. With 0 all bins are
            equal-frequency, so a series 1000x the typical size shares a bin with moderately high values.
        wave_weight: Total weight of the trees in one wave. Trees are grown in overlapping waves of at least one tree.
            With 0 trees are grown sequentially, taking one pass over the data per tree level.
        error_cap: If set, residuals are clipped to this magnitude for every tree after the first. This is the
            Huber loss, which gives a rare outlier no more influence than an ordinary error.
    """

    trees: int = 1000
    learning_rate: float = 0.05
    depth: int = 8
    seed: int = 42
    bins: int = 256
    min_leaf_rows: int = 10
    tail_share: float = 0.2
    wave_weight: float = 0.4
    error_cap: float | None = None

    @property
    def trees_per_wave(self) -> int:
        return min(
            max(round(self.wave_weight / (self.learning_rate or 1)), 1),
            MAX_TREES_PER_WAVE,
        )


DEFAULT_RULES = BookingRules()
DEFAULT_TREES = TreeSettings()

# For models whose features use only earlier months. Additional trees barely reduce their error; the
# default model's extra trees mostly exploit target leakage through its inclusive rolling mean.
LEAK_FREE_TREES = TreeSettings(trees=50)
