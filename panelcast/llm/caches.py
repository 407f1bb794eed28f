"""Caches that Python workers reuse across tasks. They affect performance only, never results."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark.sql import SparkSession

# A full word cache uses about 200 MB.
MAX_CACHE_ENTRIES = 1_200_000
MAX_CACHE_KEY_LENGTH = 48


class BoundedCache(dict):
    """A size-limited cache that memoizes a function of short strings.

    When full, it evicts the newest eighth of its entries, because a corpus's frequent words tend to be cached early.
    """

    def __init__(
        self, compute: Callable[[Any], Any], max_entries: int = MAX_CACHE_ENTRIES
    ) -> None:
        super().__init__()
        self._compute = compute
        self._max_entries = max_entries

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(self) >= self._max_entries:
            for _ in range(1 + len(self) // 8):
                self.popitem()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class WorkerSingleton:
    """An object built lazily once per worker from a broadcast vocabulary and reused across the job's tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
