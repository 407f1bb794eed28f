"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member to allow random access by offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

VERSION = "WARC/1.1"
HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_CHUNK_BYTES = 1 << 20
INFLATE_CHUNK_BYTES = 1 << 13


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record's header fields and content block."""

    fields: Mapping[str, str]
    block: bytes

    def compressed(self, level: int) -> bytes:
        headers = format_headers(
            VERSION, {**self.fields, "Content-Length": len(self.block)}
        )
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        return (
            compressor.compress(headers + self.block + HEADER_TERMINATOR)
            + compressor.flush()
        )

    @classmethod
    def parse(cls, data: bytes) -> WarcRecord:
        fields, body = parse_headers(data)
        if (
            not data.startswith(b"WARC/")
            or body[int(fields["Content-Length"]) :] != HEADER_TERMINATOR
        ):
            raise ValueError("a gzip member does not hold exactly one WARC record")
        return cls(fields, body[: -len(HEADER_TERMINATOR)])


def format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the headers of a WARC record or HTTP message, including the terminating blank line."""
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + HEADER_TERMINATOR
    )


def parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse WARC or HTTP headers, returning the header fields and the remaining bytes."""
    headers, _, body = data.partition(HEADER_TERMINATOR)
    lines = (line.partition(":") for line in headers.decode().split("\r\n")[1:])
    return {name: value.strip(" \t") for name, _, value in lines}, body


def read_records(source: pa.NativeFile) -> Iterator[tuple[int, int, WarcRecord]]:
    """Stream (offset, compressed length, record) tuples from an archive, keeping one record in memory at a time."""
    offset = position = 0
    decompressor = zlib.decompressobj(GZIP_WBITS)
    record_parts = []
    while buffer := memoryview(source.read(READ_CHUNK_BYTES)):
        while buffer:
            chunk = buffer[:INFLATE_CHUNK_BYTES]
            record_parts.append(decompressor.decompress(chunk))
            n_consumed = len(chunk) - len(decompressor.unused_data)
            buffer = buffer[n_consumed:]
            position = position + n_consumed
            if decompressor.eof:
                yield offset, position - offset, WarcRecord.parse(
                    b"".join(record_parts)
                )
                offset = position
                decompressor = zlib.decompressobj(GZIP_WBITS)
                record_parts = []
    if position > offset:
        raise ValueError(f"the archive ends inside the record at offset {offset}")
