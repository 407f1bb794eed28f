"""Corpus table schemas, readers and preprocessing helpers shared by most operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from panelcast.sources.folders import HadoopFolder
from panelcast.workspace import create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to yield one input split per core."""
    documents = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        HadoopFolder(spark, f"{data_dir}/documents.parquet").size_in_bytes()
        >= parallelism * MIN_SPLIT_BYTES
    ):
        return documents
    return documents.repartition(parallelism, "doc_id")


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized, non-null ``text``."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``, dropping rows with a null id."""
    return texts(docs).filter(col("doc_id").isNotNull())


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch folder and read it back, so the result survives executor loss.

    Unlike a checkpoint, the table supports column pruning and provides size statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/table"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
