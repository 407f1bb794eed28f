"""Filter rows without predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, for conditions on columns that are expensive to compute.

    Spark pushes a filter below the projections it depends on by inlining their expressions, which
    would evaluate them several times per row. Filtering with a generator prevents the pushdown.
    """
    return df.withColumn("_keep", explode(when(condition, array(lit(True))))).drop(
        "_keep"
    )
