"""Shuffle large numbers of small records by packing them into one compressed payload per sender and destination.

The overhead of a Spark row far exceeds the size of an n-gram or a suffix. Packing amortizes it, but only while the
payloads are large: with as many destinations as senders, their number would grow quadratically with the corpus. Each
sender therefore emits at most about ``FAN_OUT`` payloads. With more destinations than that, it targets ranges of
destinations, and an additional shuffle stage repacks each range into narrower ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from panelcast.llm.batches import binary_array, to_offsets_and_bytes, lengths_to_offsets

PACKED_SCHEMA = "address long, parcel binary"
FAN_OUT = 512


@dataclass(frozen=True)
class PackedShuffle:
    """Shuffles records with the given ``schema``. ``to`` names the column that holds the zero-based destination id."""

    schema: pa.Schema
    to: str
    n_destinations: int

    def pack(self, records: pa.RecordBatch, sender_id: int) -> pa.Table:
        """Pack records into a table of compressed payloads with ``PACKED_SCHEMA``.

        Sender ids are zero-based. A record must keep the same sender id if its task is retried or recomputed.
        """
        return self._packed(records, sender_id, self._spans()[0])

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle the payloads and group them by destination. In the result, ``address`` is the destination id."""
        for span, next_span in pairwise(self._spans()):
            packed_df = self._relayed(packed_df, span, next_span)
        return self._grouped(packed_df)

    def unpack(self, packed: pa.Table) -> pa.RecordBatch:
        """Decompress and deserialize payloads into a single batch of records."""
        fixed_batches = []
        text_buffers = {name: [] for name in self._text_columns()}
        fixed_schema = pa.schema(
            dict(zip(self.schema.names, self.schema.types))
            | dict.fromkeys(text_buffers, pa.int32())
        )
        for payload in map(
            zstandard.ZstdDecompressor().decompress, packed["parcel"].to_pylist()
        ):
            sizes = np.frombuffer(payload, "<i8", len(text_buffers))
            reader = pa.BufferReader(payload)
            reader.seek(sizes.nbytes)
            fixed_batches.append(
                pa.ipc.read_record_batch(pa.ipc.read_message(reader), fixed_schema)
            )
            for chunks, size in zip(text_buffers.values(), sizes.tolist()):
                chunks.append(reader.read(size))
        fixed_batch = pa.concat_batches(fixed_batches)
        columns = dict(zip(fixed_schema.names, fixed_batch.columns))
        for name, chunks in text_buffers.items():
            values = binary_array(
                lengths_to_offsets(fixed_batch[name].to_numpy()),
                np.frombuffer(b"".join(chunks), np.uint8),
            )
            columns[name] = values.view(self.schema.field(name).type)
        return pa.record_batch(columns)

    def _text_columns(self) -> list[str]:
        """Return the string and binary columns, serialized as lengths and bytes since Arrow offsets compress poorly."""
        return [
            field.name
            for field in self.schema
            if field.type in (pa.string(), pa.binary())
        ]

    def _spans(self) -> list[int]:
        """Return the number of destinations that one payload covers at each shuffle stage."""
        spans = [math.ceil(self.n_destinations / FAN_OUT)]
        while spans[-1] > 1:
            spans.append(math.ceil(spans[-1] / FAN_OUT))
        return spans

    def _grouped(self, packed_df: DataFrame) -> GroupedData:
        return packed_df.repartition(self.n_destinations, "address").groupBy("address")

    def _relayed(self, packed_df: DataFrame, span: int, next_span: int) -> DataFrame:
        def repack(packed: pa.Table) -> pa.Table:
            return self._packed(
                self.unpack(packed), packed["address"][0].as_py() % span, next_span
            )

        return self._grouped(packed_df).applyInArrow(repack, PACKED_SCHEMA)

    def _packed(self, records: pa.RecordBatch, sender_id: int, span: int) -> pa.Table:
        """Pack records into one payload per range of ``span`` destinations.

        Each range is salted by sender across ``span`` addresses, so no address receives more than a destination would.
        """
        range_ids = records[self.to].to_numpy() // span
        order = np.argsort(range_ids, kind="stable")
        records, compress = (
            records.take(order).cast(self.schema),
            zstandard.ZstdCompressor(level=1).compress,
        )
        text_buffers = {
            name: to_offsets_and_bytes(records[name]) for name in self._text_columns()
        }
        lengths = {
            name: np.diff(offsets).astype(np.int32)
            for name, (offsets, _) in text_buffers.items()
        }
        fixed_batch = pa.record_batch(
            dict(zip(self.schema.names, records.columns)) | lengths
        )

        def build_payload(start: int, stop: int) -> bytes:
            chunks = [
                data[offsets[start] : offsets[stop]]
                for offsets, data in text_buffers.values()
            ]
            return compress(
                b"".join(
                    [
                        np.array(list(map(len, chunks)), "<i8"),
                        fixed_batch[start:stop].serialize(),
                        *chunks,
                    ]
                )
            )

        unique_range_ids, starts = np.unique(range_ids[order], return_index=True)
        payloads = [
            build_payload(*bounds)
            for bounds in pairwise([*starts.tolist(), len(records)])
        ]
        addresses = unique_range_ids.astype(np.int64) * span + sender_id % span
        return pa.table(
            {"address": addresses, "parcel": pa.array(payloads, pa.binary())}
        )
