"""Shuffle-free byte-level BPE encoding and decoding of DataFrames.

Rows are processed independently, regardless of ``doc_id``. Null text encodes to no ids, and null ``ids`` decode to
an empty string. Letters and digits follow Unicode 16.0, as in tiktoken, whose token ids the encoder reproduces.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from panelcast.errors import InputError
from panelcast.llm.batches import (
    to_offsets_and_bytes,
    list_array,
    lengths_to_offsets,
    split_batches,
    chunk_ranges,
)
from panelcast.llm.caches import BoundedCache, WorkerSingleton
from panelcast.llm.tables import texts
from panelcast.llm.transducers import MergeTransducer, IncrementalUtf8Decoder

# Pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace. Merges apply within each piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits recognized by the ``regex`` package but not in Unicode 16.0. They are pre-tokenized as symbols.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEWER_CHARACTER = (
    "["
    + regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_CODE_POINTS)
    + "]"
)
IDS_PER_STEP = 4096
IDS_PER_BATCH = 1 << 20
MAX_CACHED_PIECES = 300_000
UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise InputError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file of ``<token in base64> <rank>`` lines. The file only needs to exist on the driver."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode documents into ``doc_id`` and token ``ids``. Special-token strings are treated as ordinary text."""
    codec = WorkerSingleton(
        docs.sparkSession, Codec, dict(vocabulary.ranks), vocabulary.pattern
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": codec.get().encode(batch["text"].to_pylist()),
                }
            )

    return texts(docs).mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into ``text``, keeping ``doc_id``. Null or unknown token ids and invalid UTF-8 become U+FFFD."""
    codec = WorkerSingleton(
        df.sparkSession, Codec, dict(vocabulary.ranks), vocabulary.pattern
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_ranges(
                batch["ids"].value_lengths().to_numpy(), IDS_PER_BATCH
            ):
                chunk = batch.slice(start, stop - start)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": codec.get().decode(chunk["ids"]),
                    }
                )

    ids = coalesce(col("ids").cast("array<long>"), F.array().cast("array<long>"))
    return df.select(col("doc_id").cast("long"), ids.alias("ids")).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` text in one pass, for verifying that encoding is lossless."""
    codec = WorkerSingleton(
        docs.sparkSession, Codec, dict(vocabulary.ranks), vocabulary.pattern
    )

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids = codec.get().encode(batch["text"].to_pylist())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "decoded": codec.get().decode(ids),
                }
            )

    return texts(docs).mapInArrow(
        round_trip_batches, "doc_id long, ids array<int>, decoded string"
    )


class Codec:
    """Encodes and decodes batches using the BPE merge transducer and an incremental UTF-8 decoder."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        transducer = MergeTransducer(ranks)
        self._pattern = regex.compile(pattern)
        self._packed_ids = BoundedCache(
            lambda piece: array("i", transducer.encode(piece.encode())).tobytes(),
            MAX_CACHED_PIECES,
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown_id = max(id_to_token) + 1
        self._tokens = pa.array(
            [
                id_to_token.get(rank, UNKNOWN_TOKEN)
                for rank in range(self._unknown_id + 1)
            ],
            pa.large_binary(),
        )

    def encode(self, batch: Sequence[str]) -> pa.ListArray:
        has_newer = pc.match_substring_regex(
            pa.array(batch, pa.large_string()), NEWER_CHARACTER
        ).to_pylist()
        packed = [
            b"".join(map(self._packed_ids.__getitem__, pieces))
            for pieces in map(self._pieces, batch, has_newer)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return list_array(
            lengths_to_offsets(np.array([len(row) // ids.itemsize for row in packed])),
            ids,
        )

    def decode(self, batch: pa.ListArray) -> pa.Array:
        ids = batch.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown_id), self._unknown_id, ids)
        token_offsets, data = to_offsets_and_bytes(self._tokens.take(ids))
        offsets = lengths_to_offsets(batch.value_lengths().to_numpy()).tolist()

        def decode_range(start: int, stop: int) -> Iterator[str]:
            decoder = IncrementalUtf8Decoder()
            for pos in range(start, stop, IDS_PER_STEP):
                yield decoder.feed(
                    data[
                        token_offsets[pos] : token_offsets[
                            min(pos + IDS_PER_STEP, stop)
                        ]
                    ].tobytes()
                )
            yield decoder.finish()

        return pa.array(
            [
                "".join(decode_range(start, stop))
                for start, stop in zip(offsets, offsets[1:])
            ],
            pa.string(),
        )

    def _pieces(self, text: str, has_newer: bool) -> list[str]:
        if not has_newer:
            return self._pattern.findall(text)
        masked_text = regex.sub(NEWER_CHARACTER, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]
