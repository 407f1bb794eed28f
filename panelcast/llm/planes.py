"""A file format for token ids: fixed-size blocks, transposed into byte or bit planes that are compressed separately.

A plane holds the same byte, or the same bit, of every id in a block. The high-order planes of token ids vary
little, so they compress far better separately than interleaved with the low-order ones. A file contains, in order:

* the zstandard frames of all planes of all blocks;
* the document table: one frame with the document ids followed by the document lengths, as int64;
* the chunk index: the start offset of each plane's frame and the end offset of the last one, as int64;
* the footer, packed with ``FOOTER_FORMAT``.

All numbers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from panelcast.llm.batches import lengths_to_offsets

MAGIC = b"IDPLANE1"
# Fields: total ids, ids per block, bytes per id, bits per plane, document table offset, index offset, magic bytes.
FOOTER_FORMAT = "<qqBBqq8s"


@dataclass(frozen=True)
class BlockLayout:
    """Block size and compression settings.

    Attributes:
        block_ids: Number of ids per block, the unit of random access. Only a file's last block can be shorter.
        plane_bits: 8 for byte planes or 1 for bit planes.
        level: The zstandard compression level.
    """

    block_ids: int = 1 << 17
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("planes have 1 or 8 bits, and blocks at least one id")


def to_planes(token_ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose token ids into one row of bytes per plane, least significant plane first."""
    planes = token_ids.view(np.uint8).reshape(len(token_ids), token_ids.itemsize).T
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    return np.ascontiguousarray(planes)


def from_planes(
    planes: Sequence[np.ndarray], plane_bits: int, n_ids: int
) -> np.ndarray:
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(np.stack(planes), axis=1, count=n_ids),
            axis=0,
            bitorder="little",
        )
    return np.stack(planes, axis=1).view(f"<u{len(planes)}").ravel()


def write_shard(
    sink: pa.NativeFile,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    id_bytes: int,
    layout: BlockLayout,
) -> tuple[np.ndarray, np.ndarray]:
    """Stream ``(doc_ids, lengths, token_ids)`` batches into a file, and return all document ids and lengths."""
    compressor = zstandard.ZstdCompressor(level=layout.level, write_checksum=True)
    frame_sizes, doc_table_chunks = [], []

    def write_blocks(token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), layout.block_ids):
            for plane in to_planes(
                token_ids[start : start + layout.block_ids], layout.plane_bits
            ):
                frame_sizes.append(sink.write(compressor.compress(plane)))

    buffer = np.empty(0, f"<u{id_bytes}")
    for doc_ids, lengths, token_ids in batches:
        doc_table_chunks.append(np.stack([doc_ids, lengths]))
        buffer = np.concatenate([buffer, token_ids.astype(buffer.dtype)])
        n_to_flush = len(buffer) - len(buffer) % layout.block_ids
        write_blocks(buffer[:n_to_flush])
        buffer = buffer[n_to_flush:]
    write_blocks(buffer)

    doc_table = np.concatenate(doc_table_chunks, axis=1).astype("<i8")
    index = lengths_to_offsets(np.array(frame_sizes, np.int64))
    index_start = index[-1] + sink.write(compressor.compress(doc_table.tobytes()))
    sink.write(index.astype("<i8").tobytes())
    metadata = (doc_table[1].sum(), layout.block_ids, id_bytes, layout.plane_bits)
    sink.write(struct.pack(FOOTER_FORMAT, *metadata, index[-1], index_start, MAGIC))
    return doc_table[0], doc_table[1]


class ShardReader:
    """Reads a shard file, exposing its ``doc_ids`` and ``lengths`` and providing random access to its token ids."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompress = zstandard.ZstdDecompressor().decompress
        footer_start = source.size() - struct.calcsize(FOOTER_FORMAT)
        if footer_start < 0 or not (
            footer := self._read(footer_start, source.size())
        ).endswith(MAGIC):
            raise ValueError("not a complete file of id planes")
        *metadata, table_start, index_start, _ = struct.unpack(FOOTER_FORMAT, footer)
        self._n_ids, self._block_ids, id_bytes, self._plane_bits = metadata
        self._n_planes = 8 * id_bytes // self._plane_bits
        self._index = np.frombuffer(self._read(index_start, footer_start), "<i8")
        doc_table = self._decompress(self._read(table_start, index_start))
        self.doc_ids, self.lengths = np.frombuffer(doc_table, "<i8").reshape(2, -1)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        first_block = start // self._block_ids
        last_block = (stop - 1) // self._block_ids
        token_ids = np.concatenate(
            [
                self._block(block_index)
                for block_index in range(first_block, last_block + 1)
            ]
        )
        return token_ids[
            start - first_block * self._block_ids : stop - first_block * self._block_ids
        ]

    def _block(self, block_index: int) -> np.ndarray:
        offsets = self._index[
            block_index * self._n_planes : (block_index + 1) * self._n_planes + 1
        ]
        frames = self._read(offsets[0], offsets[-1])
        planes = [
            np.frombuffer(self._decompress(frames[start:stop]), np.uint8)
            for start, stop in pairwise(offsets - offsets[0])
        ]
        return from_planes(
            planes,
            self._plane_bits,
            min(self._block_ids, self._n_ids - block_index * self._block_ids),
        )

    def _read(self, start: int, stop: int) -> bytes:
        return self._source.read_at(stop - start, start)
