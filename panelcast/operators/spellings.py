"""Cluster spelling variants of branch names, which the panel would otherwise treat as separate branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    md5,
    min_by,
    sequence,
    struct,
    substr,
    unhex,
)

from panelcast.config import PANEL_KEY
from panelcast.functions.amounts import sum_amounts
from panelcast.functions.text import fold_name, is_blank
from panelcast.operators.components import connected_components
from panelcast.operators.panel import Panel
from panelcast.workspace import checkpointed

# Marks the edit position in a pattern. Safe because normalized names never contain line breaks.
_WILDCARD = "\n"


def cluster_branch_names(exports_df: DataFrame) -> DataFrame:
    """Return each branch name with its cluster size and ``standard_name``, the cluster's most frequent spelling.

    Names are linked if they differ only in case and whitespace, or if they share a parent office
    and have an edit distance of 1. Clusters are the connected components of the resulting graph.
    """
    name_counts_df = checkpointed(
        exports_df.filter(~is_blank(col("nama_kantor")))
        .groupBy(col("nama_kantor").alias("branch"), col("nama_kcu").alias("kcu"))
        .agg(count("*").alias("n_rows"))
        .withColumn("folded", fold_name(col("branch")))
        .withColumn("node", unhex(md5("folded")))
    )
    components_df = connected_components(_build_one_edit_edges(name_counts_df))
    names_df = (
        name_counts_df.groupBy("node", "branch")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(components_df, "node", "left")
        .select("branch", "n_rows", coalesce("component", "node").alias("cluster"))
    )
    clusters_df = names_df.groupBy("cluster").agg(
        min_by("branch", struct(-col("n_rows"), "branch")).alias("standard_name"),
        count("*").cast("int").alias("cluster_size"),
    )
    return names_df.join(clusters_df, "cluster").drop("cluster")


def merge_spellings(panel: Panel, clusters_df: DataFrame) -> DataFrame:
    """Return the panel's rows with revenue summed under each cluster's ``standard_name``.

    Names are replaced per series rather than per export row, so a high-volume branch does not skew the join.
    """
    joined_df = panel.series.join(
        clusters_df.select("branch", "standard_name"), "branch"
    )
    monthly_df = panel.with_series(
        joined_df.withColumn("branch", col("standard_name"))
    ).rows()
    return monthly_df.groupBy(*PANEL_KEY).agg(
        sum_amounts("revenue").alias("revenue"), count("*").alias("n_spellings")
    )


def _build_one_edit_edges(name_counts_df: DataFrame) -> DataFrame:
    """Build edges connecting normalized names that share a parent office and have an edit distance of 1.

    Each name generates a wildcard pattern for every position where a character can be replaced or
    inserted. Names that share a pattern are all within one edit of each other, so linking each to
    the minimum node connects them without a pairwise self-join. They differ only at the wildcard,
    so the size of a pattern's group is bounded by the size of the alphabet.
    """
    name = col("folded")
    prefix_length = col("kept")
    n_replaced = col("replaced")
    pattern = concat(
        md5("kcu"),
        left(name, prefix_length),
        lit(_WILDCARD),
        substr(name, prefix_length + n_replaced + 1),
    )
    patterns_df = (
        name_counts_df.filter(col("kcu").isNotNull())
        .select("node", "folded", "kcu")
        .distinct()
        .withColumn("kept", explode(sequence(lit(0), length(name))))
        .withColumn("replaced", explode(lit([0, 1])))
        .filter(prefix_length + n_replaced <= length(name))
        .select("node", unhex(md5(pattern)).alias("pattern"))
    )
    return patterns_df.select(
        "node", F.min("node").over(Window.partitionBy("pattern")).alias("lowest")
    )
