"""Choose shuffle partition counts by row count, so that rows per task stay constant as the data grows.

Spark sizes tasks by compressed bytes. Revenue rows compress so well that such a task holds millions of nearly distinct
keys, which exhaust its memory and spill to disk.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnull, struct, when

ROWS_PER_TASK = 250_000
# A group with more rows than this is a hot key and is not sent to a single task as is.
HOT_ROWS = 100_000


def choose_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed to stay within ``ROWS_PER_TASK``, with at least one task per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


@dataclass(frozen=True)
class PartitionLayout:
    """A table's task count and its ``hot`` group keys, of which there are at most a few per task."""

    n_tasks: int
    hot: list[str | None]

    @classmethod
    def of(cls, df: DataFrame, group: str) -> PartitionLayout:
        """Derive the layout from per-group row counts, reading only the ``group`` column."""
        hot_keys_agg = collect_list(when(col("count") > HOT_ROWS, struct(group)))
        n_rows, hot_keys = (
            df.groupBy(group).count().agg(F.sum("count"), hot_keys_agg).first()
        )
        return cls(
            choose_task_count(df.sparkSession, n_rows or 0),
            [key for (key,) in hot_keys],
        )

    def is_hot(self, group: str) -> Column:
        """Return whether a row's ``group`` value is a hot key."""
        matches_hot_key = col(group).isin([key for key in self.hot if key is not None])
        return when(isnull(group), None in self.hot).otherwise(matches_hot_key)
