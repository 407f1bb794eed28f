"""Running totals and ranks over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from panelcast.workspace import checkpointed


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    terms: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of each term as ``<name>``, and its group total as ``<name>_total``.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned, and
    each partition is summed independently and offset by the totals of the preceding partitions.

    Args:
        order: Sort columns. Together with ``group``, they must order the rows without ties.
        terms: Expressions to sum, keyed by output name. Summing 1 gives row numbers.
        group: Non-null grouping columns. The sums restart for each group.
    """
    # Range boundaries are sampled, so checkpoint to fix the partitioning before anything depends on it.
    partitioned_df = df.repartitionByRange(*group, *order)
    checkpointed_df = checkpointed(
        partitioned_df.withColumns({"_table": lit(0), "_range": spark_partition_id()})
    )
    group = group or ["_table"]
    range_key = [*group, "_range"]

    # This window runs over one aggregated row per range, not over the input rows.
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        checkpointed_df.groupBy(*range_key)
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .select(
            *range_key,
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"_before_{name}"
                )
                for name in terms
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in terms),
        )
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        checkpointed_df.join(offsets_df, range_key)
        .withColumns(
            {
                name: col(f"_before_{name}") + F.sum(term).over(running_window)
                for name, term in terms.items()
            }
        )
        .drop("_table", "_range", *(f"_before_{name}" for name in terms))
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark limits each task to ``n`` rows per group before the shuffle, so a large group is never
    shuffled to a single task in full.
    """
    position = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def rank_distinct_labels(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Rank each column's distinct values by code point, returning ``dimension``, ``label`` and 1-based ``position``."""
    label_structs = [
        struct(lit(name).alias("dimension"), col(name).alias("label"))
        for name in dimensions
    ]
    labels_df = df.select(inline(array(*label_structs))).distinct()
    ranked_df = add_running_totals(
        labels_df, ["label"], {"position": lit(1)}, group=["dimension"]
    )
    return ranked_df.select("dimension", "label", col("position").cast("int"))
