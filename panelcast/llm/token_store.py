"""Store a corpus as a single stream of token ids, ordered by ``doc_id`` and sharded into compressed plane files.

Documents are range-partitioned and sorted. Each task tokenizes one partition and writes it as a *shard* in the
``planes`` format. The manifest has one row per shard and is used to derive global offsets in the stream.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from panelcast.llm import files
from panelcast.llm.batches import (
    binary_array,
    list_array,
    lengths_to_offsets,
    split_batches,
    chunk_ranges,
)
from panelcast.llm.caches import WorkerSingleton
from panelcast.llm.files import new_file, open_file
from panelcast.llm.planes import BlockLayout, ShardReader, write_shard
from panelcast.llm.tables import select_texts_with_id
from panelcast.llm.word_encoder import build_encoder
from panelcast.sources.folders import HadoopFolder

MANIFEST_SCHEMA = (
    "file string, first_doc long, last_doc long, n_docs long, n_tokens long"
)
IDS_PER_BATCH = 1 << 20
FULL_ID_RANGE = (-(1 << 63), (1 << 63) - 1)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    layout: BlockLayout = BlockLayout(),
    by_word: bool = False,
) -> None:
    """Tokenize each document without special tokens, append ``eos_id`` and write the token ids to ``path``.

    Null or empty text is stored as just ``eos_id``. Rows with a null id are dropped. Rows with duplicate ids are all
    stored, ordered deterministically by a hash of their text. Each non-empty shuffle partition produces one shard.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. It only needs to exist on the driver.
        by_word: Cache the token ids of each distinct word, which is several times faster. This is exact for
            tokenizers that drop whitespace and split on whitespace and before punctuation; others are rejected.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
    bytes_per_id = 2 if max_token_id < 1 << 16 else 4
    # Build the encoder on the driver only to fail fast on an unsupported tokenizer.
    build_encoder(definition, by_word)
    encoder = WorkerSingleton(docs.sparkSession, build_encoder, definition, by_word)
    folder = HadoopFolder(docs.sparkSession, path).qualified()
    eos_bytes = array("I", [eos_id]).tobytes()

    def tokenize_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encode = encoder.get()
        packed = [
            encode(text) + eos_bytes
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        lengths = np.array([len(ids) // len(eos_bytes) for ids in packed])
        return (
            batch["doc_id"].to_numpy(),
            lengths,
            np.frombuffer(b"".join(packed), np.uint32),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_batches = map(tokenize_batch, split_batches(batches))
        if (first_batch := next(token_batches, None)) is None:
            return
        filename = f"shard-{TaskContext.get().partitionId():08d}.planes"
        with new_file(f"{folder}/{filename}") as sink:
            doc_ids, lengths = write_shard(
                sink, chain([first_batch], token_batches), bytes_per_id, layout
            )
        summary = {
            "first_doc": doc_ids[0],
            "last_doc": doc_ids[-1],
            "n_docs": len(doc_ids),
            "n_tokens": lengths.sum(),
        }
        yield pa.RecordBatch.from_pylist([{"file": filename, **summary}])

    sort_keys = [col("doc_id"), col("tie_break")]
    keyed_df = select_texts_with_id(docs).withColumn("tie_break", xxhash64("text"))
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files.commit_manifest(sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA), path)


def read_tokens(
    spark: SparkSession,
    path: str,
    doc_ids: tuple[int, int] = FULL_ID_RANGE,
    packed: bool = False,
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start`` (token offset in the stream), ``n_tokens`` and ``ids``.

    Args:
        doc_ids: Inclusive range of document ids to read. Shards and blocks outside the range are skipped.
        packed: Return ``ids`` as little-endian uint32 bytes, ready for a data loader, instead of as an array.
    """
    folder = HadoopFolder(spark, path).qualified()
    min_doc_id, max_doc_id = doc_ids

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as source:
                yield from _read_shard_documents(
                    ShardReader(source), entry["start"], min_doc_id, max_doc_id, packed
                )

    # An unpartitioned window is safe here because it runs over one row per shard, not per document.
    preceding_shards = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shards_df = (
        files.read_manifest(spark, path, MANIFEST_SCHEMA)
        .withColumn("start", coalesce(F.sum("n_tokens").over(preceding_shards), lit(0)))
        .filter((col("last_doc") >= min_doc_id) & (col("first_doc") <= max_doc_id))
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return files.repartition_by_file(shards_df).mapInArrow(read_partition, schema)


def _read_shard_documents(
    shard: ShardReader, shard_start: int, min_doc_id: int, max_doc_id: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    start = np.searchsorted(shard.doc_ids, min_doc_id)
    stop = np.searchsorted(shard.doc_ids, max_doc_id, side="right")
    doc_ids = shard.doc_ids[start:stop]
    offsets = lengths_to_offsets(shard.lengths)[start : stop + 1]
    for lo, hi in chunk_ranges(np.diff(offsets), IDS_PER_BATCH):
        ids = shard.ids(offsets[lo], offsets[hi])
        bounds = offsets[lo : hi + 1] - offsets[lo]
        column = (
            binary_array(4 * bounds, ids.astype("<u4"))
            if packed
            else list_array(bounds, ids.astype(np.int32))
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[lo:hi],
                "start": shard_start + offsets[lo:hi],
                "n_tokens": np.diff(bounds),
                "ids": column,
            }
        )
