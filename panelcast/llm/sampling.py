"""Bounded, deterministic sampling of labelled documents for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from panelcast.llm.text_stats import compute_text_stats

MAX_EXAMPLES = 20_000
HASH_RANGE = 1 << 53
# Pre-sample twice the required rows before applying the exact limit, so that no task sorts more than that.
OVERSAMPLE_FACTOR = 2


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(HASH_RANGE)) / HASH_RANGE


def sample_labelled_features(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``good`` and the text statistics for at most ``max_examples`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``quality``. Values other than 0 and 1 are ignored, and a document with
    conflicting labels is treated as bad. Duplicate rows count once. The sample depends only on the ids, not on row
    order or partitioning.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good")
    )
    matched = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    rate = OVERSAMPLE_FACTOR * max_examples / max(1, matched.count())
    sampled = (
        matched.filter(hash_uniform("doc_id") < rate)
        .orderBy(hash_uniform("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sampled_docs = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    stats_df = (
        compute_text_stats(sampled_docs, "doc_id", "good")
        .select("row.*", "*")
        .drop("row")
        .distinct()
    )
    return stats_df.orderBy(*stats_df.columns).limit(max_examples)
