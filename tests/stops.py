"""Fault injection: fail a job after a table's files are written but before they are committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.sources.folders import HadoopFolder


@contextmanager
def stop_before_commit(path_part: str) -> Iterator[None]:
    """Fail the commit of any folder whose path contains ``path_part``, and assert that the block raises."""
    original_commit = HadoopFolder.commit

    def commit_or_raise(folder: HadoopFolder) -> None:
        if path_part in folder.path:
            raise InterruptedError("stopped on purpose")
        original_commit(folder)

    expect_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped on purpose"
    )
    with patch.object(HadoopFolder, "commit", commit_or_raise), expect_failure:
        yield
