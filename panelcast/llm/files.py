"""Read and write binary files on shared storage from Spark tasks.

Tasks access storage through ``pyarrow.fs``: a mounted directory, HDFS, S3 or GCS. Each output directory has a
*manifest*, a Parquet table that Spark commits after the last file is written. Readers open only the files it lists.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.errors import MissingOutputError
from panelcast.sources.files import resolve_filesystem
from panelcast.sources.folders import HadoopFolder

MANIFEST = "manifest"
WRITE_BUFFER_BYTES = 1 << 20


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks leave no partial file at ``uri``."""
    file_system, path = resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=WRITE_BUFFER_BYTES
    ) as sink:
        yield sink
    file_system.move(temp_path, path)


def commit_manifest(files: DataFrame, path: str) -> None:
    """Run the job that writes ``files`` and commit their manifest. Fails if the directory already has a manifest."""
    files.write.parquet(f"{path}/{MANIFEST}")
    HadoopFolder(files.sparkSession, path).commit()


def read_manifest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not HadoopFolder(spark, path).is_committed():
        raise MissingOutputError(f"nothing has been written completely to {path}")
    return spark.read.schema(schema).parquet(f"{path}/{MANIFEST}")


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a manifest to about one file per task, since each tiny row represents a large amount of work."""
    return files.repartitionByRange(max(1, files.count()), "file")
