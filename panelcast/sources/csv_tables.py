"""CSV reader and writer that round-trip commas, quotes, surrounding whitespace, newlines and empty strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.amounts import MONEY_TYPE

MASTER_SCHEMA = f"branch string, product string, date date, revenue {MONEY_TYPE}"
FEATURE_SCHEMA = f"{MASTER_SCHEMA}, lag_1 {MONEY_TYPE}, lag_2 {MONEY_TYPE}, lag_3 {MONEY_TYPE}, rolling_mean_3 double, month int, year int"
FORECAST_SCHEMA = "date date, branch string, product string, forecast double"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Without an explicit nullValue, Spark also reads a quoted empty string as null.
# The sentinel is never written; an unquoted empty field is still read as null.
_NULL_SENTINEL = "\0null\0"


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with CSV part files, each with a header and optionally gzipped. Row order is preserved."""
    compression = "gzip" if compressed else None
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(
        path, mode="overwrite", compression=compression
    )


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read files written by :func:`write_csv`. Fails if a header or value does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS, lineSep="\n", multiLine="true", nullValue=_NULL_SENTINEL
        )
        .options(mode="FAILFAST", enforceSchema="false", dateFormat="yyyy-MM-dd")
        .csv(path)
    )
