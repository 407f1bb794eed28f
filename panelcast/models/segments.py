"""Branch segmentation by product revenue mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    min_by,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from panelcast.functions.amounts import safe_divide, zero_amount
from panelcast.functions.series import exact_sum, total
from panelcast.operators.joins import LookupTable
from panelcast.operators.panel import Panel
from panelcast.workspace import checkpointed

_MAX_ITERATIONS = 100
_CENTRE_TOLERANCE = 1e-3


def compute_product_mixes(panel: Panel) -> DataFrame:
    """Compute ``revenue``, ``top_product`` and ``mix`` for each branch with positive revenue.

    ``mix`` holds the revenue shares, ordered by product name. Negative series totals are clipped to 0.
    The result is checkpointed.
    """
    product_revenue = col("earned")
    revenue = col("revenue")
    branches_df = (
        panel.series.select(
            "branch",
            "product",
            greatest(exact_sum(col("history")), zero_amount()).alias("earned"),
        )
        .groupBy("branch")
        .agg(
            F.sum(product_revenue).alias("revenue"),
            min_by("product", struct(-product_revenue, "product")).alias("top_product"),
            sort_array(collect_list(struct("product", product_revenue)))[
                "earned"
            ].alias("amounts"),
        )
    )
    mix = transform("amounts", lambda amount: safe_divide(amount, revenue))
    return checkpointed(
        branches_df.filter(revenue > 0).select(
            "branch", revenue, "top_product", mix.alias("mix")
        )
    )


def segment_branches(
    mixes: DataFrame, n_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster the mixes with k-means and return each branch's ``segment`` and ``distance`` to its centroid."""
    features_df = mixes.withColumn("features", array_to_vector(col("mix")))
    if mixes.isEmpty():
        clustered_df = features_df.withColumn("segment", lit(0))
    else:
        kmeans = KMeans(
            k=n_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_CENTRE_TOLERANCE
        )
        clustered_df = (
            kmeans.setPredictionCol("segment").fit(features_df).transform(features_df)
        )
    centroids_df = clustered_df.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    distance = sqrt(
        total(zip_with("mix", "centre", lambda share, mean: F.pow(share - mean, 2)))
    )
    return clustered_df.join(LookupTable.of(centroids_df).frame, "segment").select(
        "branch", "revenue", "top_product", "segment", distance.alias("distance")
    )
