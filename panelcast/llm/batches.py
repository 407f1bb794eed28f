"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
ROW_OVERHEAD = 64
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of a row of segments starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of a row of segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """For each element of a row of segments, its place in its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def chunk_ranges(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut rows into ``(start, stop)`` stretches that exceed ``budget`` by one row's size at most."""
    cuts = (
        np.flatnonzero(
            np.diff(np.cumsum(sizes + ROW_OVERHEAD, dtype=np.int64) // budget)
        )
        + 1
    )
    return pairwise([0, *cuts.tolist(), len(sizes)] if len(sizes) else [])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``SLICE_BYTES`` of text, which bounds a task's working memory."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data`` as one value between every two offsets, without a copy."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the joined bytes of text or binary values; the reverse of ``binary_array``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the joined code points of some texts."""
    offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
    return offsets, np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each ordered pair of hashes."""
    mixed = (first * ODD_MULTIPLIER + second) * ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def normalize_texts(
    texts: pa.Array, kept_ascii: str = string.ascii_lowercase + string.digits
) -> pa.Array:
    """Texts in lower case, with a space for each symbol, punctuation mark or control character."""
    table = np.array(
        [byte if byte > 127 or chr(byte) in kept_ascii else 32 for byte in range(256)],
        np.uint8,
    )
    offsets, data = to_offsets_and_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return binary_array(offsets, table[data]).view(pa.string())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, as separated by ASCII white space.

    Attributes:
        vocabulary: The distinct words.
        codes: Each word of each text, as a place in ``vocabulary``.
        offsets: Where each text starts in ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        lists = pc.ascii_split_whitespace(texts)
        pieces = lists.flatten()
        is_word = pc.binary_length(pieces).to_numpy() > 0
        encoded = pieces.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash in place of each code, equal for equal words in any batch."""
        return hash_texts(self.vocabulary)[self.codes]
