"""List and read files on the executors through ``pyarrow.fs``. Supports mounted directories, HDFS, S3 and GCS.

Spark's file sources skip directories whose names start with ``_`` or ``.`` and never report empty files. In
manually populated directories, either behaviour could silently drop a month of data.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.sources.folders import HadoopFolder

LISTING_SCHEMA = "file_path string, n_bytes bigint"
BYTES_PER_TASK = 16 << 20

_LISTING_ARROW_SCHEMA = pa.schema({"file_path": pa.string(), "n_bytes": pa.int64()})


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a URI from :meth:`HadoopFolder.qualified` (with scheme, not URL-encoded)."""
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", uri, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under ``folder``, returning each one's relative ``file_path`` and ``n_bytes``.

    The first two directory levels are expanded one at a time and repartitioned across tasks. Each second-level
    directory is then listed recursively.
    """
    uri = HadoopFolder(spark, folder).qualified()

    def expand_directories(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each directory (null ``n_bytes``) with its direct children, or with all its files if ``recursive``."""
        file_system, root = resolve_filesystem(uri)

        def list_entries(path: str) -> Iterator[dict]:
            for entry in file_system.get_file_info(
                FileSelector(f"{root}/{path}", recursive=recursive)
            ):
                if entry.is_file or (
                    entry.type == FileType.Directory and not recursive
                ):
                    yield {
                        "file_path": entry.path[len(root) :].lstrip("/"),
                        "n_bytes": entry.size,
                    }

        for batch in batches:
            yield batch.drop_null().cast(_LISTING_ARROW_SCHEMA)
            for path in (
                batch["file_path"].filter(batch["n_bytes"].is_null()).to_pylist()
            ):
                yield pa.RecordBatch.from_pylist(
                    list(list_entries(path)), _LISTING_ARROW_SCHEMA
                )

    entries_df = create_single_file_listing(spark, "", None)
    for _ in range(2):
        expanded_df = entries_df.mapInArrow(
            partial(expand_directories, False), LISTING_SCHEMA
        )
        entries_df = expanded_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return entries_df.mapInArrow(partial(expand_directories, True), LISTING_SCHEMA)


def create_single_file_listing(
    spark: SparkSession, file_path: str, n_bytes: int | None
) -> DataFrame:
    """Create a file listing with a single row."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        lit(file_path).alias("file_path"), lit(n_bytes).cast("long").alias("n_bytes")
    )


def read_files(listing_df: DataFrame, folder: str, total_bytes: int = 0) -> DataFrame:
    """Read a batch or streaming listing into ``file_path`` and ``content``, scaling partitions to ``total_bytes``."""
    spark = listing_df.sparkSession
    uri = HadoopFolder(spark, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_filesystem(uri)
        for batch in batches:
            for path in batch["file_path"].to_pylist():
                with file_system.open_input_file(f"{root}/{path}") as input_file:
                    yield pa.record_batch(
                        {"file_path": [path], "content": [input_file.read()]}
                    )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / BYTES_PER_TASK)
    )
    return listing_df.repartition(num_partitions, "file_path").mapInArrow(
        read_partition, "file_path string, content binary"
    )
