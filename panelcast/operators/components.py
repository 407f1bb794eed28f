"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with the longest chain, the number of edges never grows, and neighbours are
only aggregated or joined, never collected into lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from panelcast.operators.joins import salted_join
from panelcast.workspace import checkpointed

# A large component converges on one node, which skews the joins. Salt them once a node's degree exceeds this.
MAX_UNSALTED_LINKS = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to its ``component``, the lowest node connected to it.

    The lowest node of each component is omitted from the result.
    """
    endpoint_columns = edges.columns
    edges_df = edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    edges_df = checkpointed(edges_df.filter(col("high") != col("low")).distinct())
    while not (stats := _compute_graph_stats(edges_df)).are_stars:
        use_salting = stats.most_links > MAX_UNSALTED_LINKS
        edges_df = checkpointed(
            _small_star(_large_star(edges_df, use_salting), use_salting)
        )
    return edges_df.toDF("node", "component")


def _add_min_neighbour(
    edges_df: DataFrame, endpoint: str, use_salting: bool
) -> DataFrame:
    """Add ``lowest``, the minimum lower neighbour of each edge's ``endpoint``, or null if it has none."""
    min_neighbours_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest")
    )
    if use_salting:
        return salted_join(
            edges_df, min_neighbours_df, [endpoint], struct("high", "low"), "left"
        )
    return edges_df.join(min_neighbours_df, endpoint, "left")


def _large_star(edges_df: DataFrame, use_salting: bool) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    return _add_min_neighbour(edges_df, "low", use_salting).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame, use_salting: bool) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = _add_min_neighbour(edges_df, "high", use_salting)
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _compute_graph_stats(edges_df: DataFrame) -> Row:
    """Return ``are_stars`` (whether every node with a lower neighbour has degree 1) and ``most_links`` (the max degree)."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    n_unconverged = count_if((col("is_high") == 1) & (col("degree") > 1))
    return degrees_df.agg(
        (n_unconverged == 0).alias("are_stars"), F.max("degree").alias("most_links")
    ).first()
