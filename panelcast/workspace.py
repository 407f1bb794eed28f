"""Utilities for shared scratch storage, reliable checkpointing and concurrent Spark actions."""

from __future__ import annotations

import atexit
import gc
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelcast.errors import PanelcastError
from panelcast.sources.folders import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8


def get_shared_folder(spark: SparkSession) -> HadoopFolder:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if not path:
        if not sc.master.startswith("local"):
            raise PanelcastError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        path = _get_local_temp_folder()
    if not current_checkpoint_dir:
        sc.setCheckpointDir(path)
    return HadoopFolder(spark, path)


def _get_local_temp_folder() -> str:
    """Create a local temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="panelcast-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is kept until the application exits."""
    return (
        get_shared_folder(spark)
        .make_temporary_child(f"{prefix}-{uuid.uuid4().hex}")
        .path
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes unreferenced shuffle files.

    Spark detects them only when the driver runs a GC, which can be infrequent on a mostly idle driver.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
