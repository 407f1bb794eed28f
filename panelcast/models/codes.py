"""Integer label encoding for branches and products.

The codes are kept in a DataFrame and applied with joins. MLlib's ``StringIndexer`` would collect every
branch name to the driver and broadcast the list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, when, xxhash64

from panelcast.config import SERIES_KEY
from panelcast.operators.features import select_series_with_features
from panelcast.operators.joins import LookupTable
from panelcast.operators.panel import Panel
from panelcast.operators.ranking import rank_distinct_labels, add_running_totals
from panelcast.sources.tables import ensure_min_partitions
from panelcast.workspace import checkpointed


@dataclass(frozen=True)
class LabelCodes:
    """A lookup table of ``dimension`` (branch or product), ``label`` and ``code``."""

    table: DataFrame

    @classmethod
    def fit(cls, panel: Panel) -> LabelCodes:
        """Assign zero-based codes to the labels of each dimension, in Unicode code point order."""
        labels_df = rank_distinct_labels(select_series_with_features(panel), SERIES_KEY)
        return cls(
            checkpointed(
                labels_df.select(
                    "dimension", "label", (col("position") - 1).alias("code")
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelCodes:
        return cls(
            spark.read.schema("dimension string, label string, code int").parquet(path)
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path, mode="overwrite")

    def extended(self, panel: Panel) -> LabelCodes:
        """Append codes for the panel's unseen labels in Unicode code point order, leaving existing codes unchanged."""
        next_codes = dict(
            self.table.groupBy("dimension").agg(F.max("code") + 1).collect()
        )
        next_code_map = create_map(
            *(
                lit(item)
                for name in SERIES_KEY
                for item in (name, next_codes.get(name, 0))
            )
        )
        unseen_df = LabelCodes.fit(panel).table.join(
            self.table, ["dimension", "label"], "left_anti"
        )
        ranked_df = add_running_totals(
            unseen_df, ["code"], {"position": lit(1)}, group=["dimension"]
        )
        code = (next_code_map[col("dimension")] + col("position") - 1).cast("int")
        return LabelCodes(
            checkpointed(
                self.table.unionByName(
                    ranked_df.select("dimension", "label", code.alias("code"))
                )
            )
        )

    def count_and_digest(self) -> tuple[int, str | None]:
        """Return the row count and a checksum that is independent of row order and file layout."""
        digest = F.sum(xxhash64("dimension", "label", "code").cast("decimal(38, 0)"))
        return tuple(self.table.agg(count("*"), digest.cast("string")).first())

    def encode(self, series_df: DataFrame) -> DataFrame:
        """Add ``branch_enc`` and ``product_enc``, which are null for unseen labels."""
        with_product_code = self._product_codes.attach(
            series_df, ["product"], spread_by="branch"
        )
        return with_product_code.join(self._codes_of("branch"), "branch", "left")

    def coverage(self, series_df: DataFrame) -> DataFrame:
        """Return each series' codes and a ``status`` indicating which of its labels are unseen."""
        is_unseen_branch = col("branch_enc").isNull()
        is_unseen_product = col("product_enc").isNull()
        status = (
            when(is_unseen_branch & is_unseen_product, "unseen_both")
            .when(is_unseen_branch, "unseen_branch")
            .when(is_unseen_product, "unseen_product")
            .otherwise("ok")
        )
        return self.encode(series_df).select(
            *SERIES_KEY, "branch_enc", "product_enc", status.alias("status")
        )

    @cached_property
    def _product_codes(self) -> LookupTable:
        return LookupTable.of(self._codes_of("product"))

    def _codes_of(self, dimension: str) -> DataFrame:
        codes_df = self.table.filter(col("dimension") == dimension)
        return codes_df.select(
            col("label").alias(dimension), col("code").alias(f"{dimension}_enc")
        )


def is_encoded() -> Column:
    """Return a predicate that is true when both the branch and the product have a code."""
    return col("branch_enc").isNotNull() & col("product_enc").isNotNull()


def encode_panel(panel: Panel) -> tuple[Panel, LabelCodes]:
    """Fit codes on a panel and join them to its series, checkpointing the result for reuse."""
    panel = panel.checkpointed()
    codes = LabelCodes.fit(panel)
    return (
        panel.with_series(
            ensure_min_partitions(codes.encode(panel.series), "branch")
        ).checkpointed(),
        codes,
    )
