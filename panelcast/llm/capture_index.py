"""Index all captures in a set of archives by URL key and capture time, using an external merge sort.

1. One task scans each archive and writes its captures as sorted *runs* of bounded length.
2. The captures are range-partitioned into partitions of bounded size. A boundary may fall inside a URL's history, so
   even a hot URL with a third of all captures is spread across tasks without causing skew.
3. Each task merges its slices of all runs with a loser tree and writes one index file.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.batches import lengths_to_offsets, segment_positions
from panelcast.llm.tables import materialize
from panelcast.llm.warc import CAPTURES_SCHEMA, list_archives, scan_archive
from panelcast.operators.joins import salted_join

RUN_LENGTH = 20_000
CAPTURES_PER_RANGE = 100_000
SORT_COLUMNS = ("url_key", "captured_at", "page_id", "file", "offset")
KEYED_SCHEMA = CAPTURES_SCHEMA.insert(0, pa.field("url_key", pa.string()))
RUNS_SCHEMA = pa.schema([*KEYED_SCHEMA, ("run", pa.string()), ("place", pa.int64())])
MERGED_SCHEMA = pa.schema(
    [*KEYED_SCHEMA, ("place", pa.int64()), ("place_in_history", pa.int64())]
)
HTTP_URL_PATTERN = r"https?://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
DEFAULT_PORTS = ("", "80", "443")


def url_key(url: str) -> str:
    """Return a SURT-style sort key that groups URLs by site.

    For example, ``https://www.Example.org/A?b=1&a=2#c`` becomes ``org,example)/a?a=2&b=1``. Anything other than an
    HTTP(S) URL is only lowercased.
    """
    url_match = re.fullmatch(HTTP_URL_PATTERN, url.lower(), re.DOTALL)
    if not url_match:
        return url.lower()
    host, port, path, query = url_match.groups("")
    host_key = ",".join(reversed(host.strip(".").split("."))) + (
        "" if port in DEFAULT_PORTS else f":{port}"
    )
    return f"{host_key}){path.rstrip('/') or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def merge_sorted(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge k sorted runs with a loser tree, using one comparison per level per item. Items must not be ``None``.

    Node i has children 2i and 2i + 1, and run r is leaf k + r. Each internal node stores the run that lost the
    comparison at that node, so advancing the winner only requires updating its path to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(heads)
    losers = [0] * k

    def precedes(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    def build_subtree(node: int) -> int:
        if node >= k:
            return node - k
        left = build_subtree(2 * node)
        right = build_subtree(2 * node + 1)
        winner, losers[node] = (right, left) if precedes(right, left) else (left, right)
        return winner

    winner = build_subtree(1) if k else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = k + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def build_index(
    spark: SparkSession,
    archive_path: str,
    index_path: str,
    run_length: int = RUN_LENGTH,
    captures_per_range: int = CAPTURES_PER_RANGE,
) -> None:
    """Index the archives under ``archive_path`` as globally sorted Parquet files.

    Ties on URL key and capture time are broken by page id, then by archive file and offset.
    """

    def generate_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
            captures = (
                {**row, "url_key": url_key(row["url"]), "payload": None}
                for row in scan_archive(**archive)
            )
            while run := sorted(
                islice(captures, run_length),
                key=lambda row: [row[name] for name in SORT_COLUMNS],
            ):
                run_id = f"{archive['file']}@{run[0]['offset']}"
                yield pa.RecordBatch.from_pylist(
                    [
                        {**row, "run": run_id, "place": position}
                        for position, row in enumerate(run)
                    ],
                    RUNS_SCHEMA,
                )

    runs = materialize(
        list_archives(spark, archive_path).mapInArrow(
            generate_sorted_runs, from_arrow_schema(RUNS_SCHEMA)
        ),
        "capture-runs",
    )
    n_ranges = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(runs.count() / captures_per_range),
    )
    run_slices = runs.repartitionByRange(n_ranges, *SORT_COLUMNS).sortWithinPartitions(
        "run", "place"
    )
    merged = run_slices.mapInArrow(_merge_range, from_arrow_schema(MERGED_SCHEMA))
    merged.withColumn("range", spark_partition_id()).write.parquet(index_path)


def read_capture_histories(spark: SparkSession, index_path: str) -> DataFrame:
    """Read the indexed captures with their global ``position`` and per-URL ``capture_number``, both 1-based."""
    index = spark.read.schema(
        from_arrow_schema(MERGED_SCHEMA).add("range", "integer")
    ).parquet(index_path)
    range_stats = index.groupBy("range").agg(
        count("*").alias("n_captures"),
        F.min("url_key").alias("first_key"),
        F.max(
            struct("url_key", (col("place_in_history") + 1).alias("n_captures"))
        ).alias("last"),
    )
    # These windows process one or two rows per range. Only a range's first URL key can continue from earlier ranges.
    bounds = array(
        struct(
            col("first_key").alias("url_key"), lit(0).cast("long").alias("n_captures")
        ),
        "last",
    )
    preceding_ranges = Window.orderBy("range").rangeBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        range_stats.withColumn("before", F.sum("n_captures").over(preceding_ranges))
        .select("range", "before", inline(bounds))
        .withColumn(
            "carried", F.sum("n_captures").over(preceding_ranges.partitionBy("url_key"))
        )
        .where(col("n_captures") == 0)
        .select("range", col("url_key").alias("first_key"), "before", "carried")
        .fillna(0)
    )
    history_offset = when(col("url_key") == col("first_key"), col("carried")).otherwise(
        0
    )
    return salted_join(index, offsets, ["range"], "place").select(
        *KEYED_SCHEMA.names,
        (col("before") + col("place") + 1).alias("position"),
        (history_offset + col("place_in_history") + 1).alias("capture_number"),
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    run_slices = pa.Table.from_batches(batch_list)
    sort_keys = list(
        zip(
            *(run_slices[name].to_pylist() for name in SORT_COLUMNS),
            range(len(run_slices)),
        )
    )
    runs = [
        sort_keys[start:stop]
        for start, stop in pairwise(lengths_to_offsets(_run_lengths(run_slices["run"])))
    ]
    merged = run_slices.select(KEYED_SCHEMA.names).take(
        [key[-1] for key in merge_sorted(runs)]
    )
    position_columns = [
        np.arange(len(merged)),
        segment_positions(_run_lengths(merged["url_key"])),
    ]
    yield from pa.table(
        [*merged.columns, *position_columns], names=MERGED_SCHEMA.names
    ).to_batches()


def _run_lengths(values: pa.ChunkedArray) -> np.ndarray:
    return np.diff(
        pc.run_end_encode(values.combine_chunks()).run_ends.to_numpy(), prepend=0
    )
