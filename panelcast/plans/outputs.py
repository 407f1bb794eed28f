"""Output directory layout and helpers for reading and writing job outputs.

master_data/  engineered_data/  forecast_result/    published CSV tables
model/                                              saved models, one version per training run
training_progress/                                  trees fitted so far in the latest training run
reports/<name>/                                     error metrics and unseen series, as CSV
quarantine/<name>/                                  rejected records with their rejection reason
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelcast.errors import MissingOutputError
from panelcast.sources.csv_tables import (
    FEATURE_SCHEMA,
    FORECAST_SCHEMA,
    MASTER_SCHEMA,
    read_csv,
    write_csv,
)
from panelcast.sources.folders import HadoopFolder
from panelcast.workspace import create_scratch_folder

MASTER = "master_data"
FEATURES = "engineered_data"
FORECASTS = "forecast_result"
MODEL = "model"
PROGRESS = "training_progress"

_PUBLISHED_SCHEMAS = {
    MASTER: MASTER_SCHEMA,
    FEATURES: FEATURE_SCHEMA,
    FORECASTS: FORECAST_SCHEMA,
}


class Outputs:
    """Root directory for job outputs. Defaults to a scratch directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = HadoopFolder(
            spark, path or create_scratch_folder(spark, "outputs")
        )

    def path(self, name: str) -> str:
        return (self.folder / name).path

    @contextmanager
    def publishing(self, *names: str) -> Iterator[None]:
        """Commit the named CSV tables once the ``with`` block has written all of them.

        Overwriting a table removes its commit marker, so readers never see partial output from an unfinished run.
        """
        yield
        for name in names:
            (self.folder / name).commit()

    def published(self, name: str) -> DataFrame:
        """Read a committed CSV table with its declared schema."""
        if not (self.folder / name).is_committed():
            raise MissingOutputError(f"no finished run has published {self.path(name)}")
        return read_csv(self.spark, self.path(name), _PUBLISHED_SCHEMAS[name])

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads from it."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Overwrite a quarantine table with the rejected rows and return a DataFrame that reads from it."""
        return self.store(f"quarantine/{name}", rejected_df)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV report and return a DataFrame that reads from it."""
        path = self.path(f"reports/{name}")
        write_csv(df, path)
        return read_csv(self.spark, path, df.schema)
