"""Schemas and readers for the input tables. A data directory contains one ``<name>.parquet`` per table."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

REVENUE_COLUMN_PATTERN = r"kinerja_(\d{4})"

EXPORT_ROWS_SCHEMA = (
    "source_row bigint, source_file string, loaded_at timestamp_ntz, "
    "reg string, nama_kcu string, nama_kantor string, categori_produk string, "
    "kinerja_2024 string, kinerja_2025 string, kinerja_2026 string"
)

SCHEMAS = {
    "export_rows": EXPORT_ROWS_SCHEMA,
    "resent_rows": f"{EXPORT_ROWS_SCHEMA}, revision int",
    "rollover_rows": f"{EXPORT_ROWS_SCHEMA}, kinerja_2027 string",
    "workbook_files": "file_path string, modified_at timestamp_ntz, content binary",
    "forecast_runs": "run_id bigint, origin_month date, horizon int, started_at timestamp_ntz, run_status string",
    "issued_forecasts": (
        "entry_id bigint, run_id bigint, target_month date, branch string, product string, forecast double"
    ),
    "forecast_lines": "line_id bigint, file_path string, line_text string",
    "report_requests": "request_id bigint, branch string, product string, start_date date, end_date date",
}


def get_revenue_columns(df: DataFrame) -> dict[int, str]:
    """Return the revenue column names in ``df``, keyed by year."""
    matches = (re.fullmatch(REVENUE_COLUMN_PATTERN, name) for name in df.columns)
    return {int(match[1]): match[0] for match in matches if match}


def get_table_schema(name: str, revenue_years: Iterable[int] = ()) -> str:
    """Return a table's DDL schema, extending export-row schemas with any missing columns for ``revenue_years``."""
    base_schema = SCHEMAS[name]
    revenue_columns = (
        [f"kinerja_{year} string" for year in sorted(revenue_years)]
        if base_schema.startswith(EXPORT_ROWS_SCHEMA)
        else []
    )
    return ", ".join(
        [
            base_schema,
            *(column for column in revenue_columns if column not in base_schema),
        ]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, plus any additional revenue columns found in its files."""
    path = f"{data_dir}/{name}.parquet"
    years = (
        get_revenue_columns(spark.read.parquet(path, mergeSchema=True))
        if SCHEMAS[name].startswith(EXPORT_ROWS_SCHEMA)
        else ()
    )
    return spark.read.schema(get_table_schema(name, years)).parquet(path)


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly export rows with enough partitions to parse them on all cores."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "export_rows"), "source_row"
    )


def ensure_min_partitions(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` to one partition per core if it has fewer; otherwise return it unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores, col(partition_key))


def repartition_to_core_multiple(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` to a multiple of the core count, for work that is far more expensive than a shuffle.

    Having one more partition than cores would add a second wave with a single task and double the runtime.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    return df.repartition(
        n_cores * max(1, math.ceil(n_partitions / n_cores)), col(partition_key)
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def read_parquet_paths(
    spark: SparkSession, schema: str | StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if there are no ``paths``."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )
