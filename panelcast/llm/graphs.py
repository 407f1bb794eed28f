"""Connected components of a document graph, contracted within each partition and then merged across partitions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.operators.components import connected_components

EDGES_SCHEMA = "doc_id long, other long"
LINKS_PER_TASK = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in the materialized ``edges`` to its ``component``, the lowest connected id, omitting roots.

    Each task first contracts a bounded partition to star graphs, so the distributed steps start with far fewer edges.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if edge_arrays:
            yield stars(*np.concatenate(edge_arrays, axis=1))

    partitioned = edges.select("doc_id", "other").repartition(
        max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    )
    return connected_components(
        partitioned.mapInArrow(contract_partition, EDGES_SCHEMA)
    ).toDF("doc_id", "component")


def stars(first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    """Contract edges to star graphs, with one edge from each non-root ``doc_id`` to its component's lowest id, ``other``."""
    ids, edges = np.unique(np.concatenate([first, second]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    is_non_root = parents != np.arange(len(ids))
    return pa.record_batch(
        {"doc_id": ids[is_non_root], "other": ids[parents[is_non_root]]}
    )
