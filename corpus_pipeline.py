"""Pipeline from raw documents to token ids: two quality filters, deduplication, decontamination and byte-level BPE.

Each stage consumes the output of the previous one. The reference data (labels and benchmark) is read from the data
directory. Both quality models are trained on that directory's full ``documents`` table, because the first filter
removes the negative examples they need.

The first stage drops null, empty and very short texts. The third stage drops rows with a null id and deduplicates
by id. Extra columns pass through the filters unchanged, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import byte_bpe, decontamination, near_duplicates, queries
from panelcast.llm.tables import read_documents, read_table, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality check (including null and empty texts) or match a learned rule."""
    return queries.quality_rules(spark, sf_dir).keep(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the rule ensemble scores below 0.7. Null text is scored as an empty string."""
    return queries.quality_model(spark, sf_dir).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% five-word shingle overlap). Texts with no words are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows whose id is null or is contaminated by a benchmark passage. Texts with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (empty for null text), with digests of the ids and the decoded text."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        queries.tokenizer_file(queries.BYTE_RANKS)
    )
    return byte_bpe.round_trip(docs, vocabulary).select(
        "doc_id", *queries.digest_columns(), "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
