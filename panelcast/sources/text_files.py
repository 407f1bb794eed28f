"""Read externally produced text and CSV files, regardless of file name, directory depth or column order.

Spark's built-in readers skip names that start with ``_`` or ``.``, treat ``[`` in a path as a glob, match columns
across files by position, and read a whole file in one task if its fields may contain newlines. Here the executors
list the files and read them in fixed-size *splits*, so that a single large file uses the whole cluster.

A split reads from its first record boundary up to the first record boundary after its end. In a CSV file a newline
is a record boundary only after an even number of quotes, so a first pass counts the quotes in every split.
"""

from __future__ import annotations

import codecs
import csv
import gzip
import io
import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    lit,
    make_valid_utf8,
    raise_error,
    sequence,
    size,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import FractionalType, StructField, StructType

from panelcast.errors import InputError
from panelcast.functions.months import extract_file_name
from panelcast.sources.files import (
    BYTES_PER_TASK,
    list_files,
    resolve_filesystem,
    create_single_file_listing,
)
from panelcast.sources.folders import COMMIT_MARKER, HadoopFolder
from panelcast.workspace import checkpointed

PIECE_BYTES = 8 << 20
# An unclosed quote would turn the rest of a file into one record, so reject the file once a record exceeds this size.
MAX_RECORD_BYTES = 64 << 20
DELIMITERS = ",;\t|"

_SCAN_BYTES = 1 << 16
_GZIP_MAGIC = b"\x1f\x8b"
# Sidecar files from Hadoop writers: empty marker files, and checksum files identified by their magic bytes.
_MARKER_FILES = ("_SUCCESS", COMMIT_MARKER)
_CHECKSUM_MAGIC = b"crc\0"


@dataclass(frozen=True)
class TextFileSource:
    """A read-only source for a single UTF-8 file or all files under a directory.

    ``file_path`` is relative to the directory, or just the file name for a single file. Hadoop marker and checksum
    files are skipped. Gzip files are detected by magic bytes; they are not splittable, so one task streams each file.
    """

    root: str
    pieces: DataFrame
    n_files: int
    n_tasks: int

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TextFileSource:
        """Create a source from the file or directory at ``path``. Raise ``InputError`` if it does not exist."""
        location = HadoopFolder(spark, path)
        if not location.exists():
            raise InputError(f"{path} does not exist")
        if location.is_file():
            root, _, name = location.qualified().rpartition("/")
            files_df = create_single_file_listing(spark, name, location.size_in_bytes())
        else:
            is_marker = extract_file_name(col("file_path")).isin(*_MARKER_FILES) & (
                col("n_bytes") == 0
            )
            root = location.qualified()
            files_df = checkpointed(list_files(spark, path).filter(~is_marker))
        n_files, n_bytes = files_df.agg(
            count("*"), zeroifnull(F.sum("n_bytes"))
        ).first()
        start_offsets = sequence(
            lit(0), greatest(col("n_bytes") - 1, lit(0)), lit(PIECE_BYTES)
        )
        splits_df = files_df.select("file_path", explode(start_offsets).alias("start"))
        n_tasks = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_bytes / BYTES_PER_TASK)
        )
        return cls(
            root,
            splits_df.withColumn("stop", col("start") + PIECE_BYTES),
            n_files,
            n_tasks,
        )

    def lines(self) -> DataFrame:
        """Return the ``file_path`` and ``line_text`` of every non-empty line. Quotes are treated as literal text."""

        def read_lines(split: _FileSplit | _GzipSplit, _: dict) -> Iterator[dict]:
            for data in split.records():
                yield {
                    "line": pa.array(list(filter(None, data.splitlines())), pa.binary())
                }

        lines_df = self._map(self.pieces, read_lines, "line binary")
        return lines_df.select(
            "file_path", make_valid_utf8(col("line").cast("string")).alias("line_text")
        )

    def table(self, schema: str) -> DataFrame:
        """Return ``file_path`` and the ``schema`` columns of every CSV record, matched by name to each file's header.

        The delimiter is detected per file as the one in ``DELIMITERS`` that matches the most columns. Numbers in
        semicolon-delimited files may use a decimal comma, as spreadsheets in many locales do.

        Extra columns are ignored. An unquoted empty field is null; a quoted one is an empty string. A missing column
        raises immediately, while a type mismatch or a malformed record fails the job that reads it. All of these
        errors include the file path.
        """
        fields = StructType.fromDDL(schema)
        column_names = fields.names

        def scan_metadata(split: _FileSplit | _GzipSplit, row: dict) -> Iterator[dict]:
            delimiter, header = (
                (None, None)
                if row["start"]
                else _parse_header(split.first_record(), column_names)
            )
            yield {
                "start": [row["start"]],
                "stop": [row["stop"]],
                "n_quotes": [split.n_quotes()],
                "delimiter": pa.array([delimiter], pa.string()),
                "header": pa.array([header], pa.list_(pa.string())),
            }

        def parse_split(split: _FileSplit | _GzipSplit, row: dict) -> Iterator[dict]:
            for chunk_index, data in enumerate(
                split.records((row["n_before"], row["n_before"] + row["n_quotes"]))
            ):
                records = _parse_csv_records(
                    data, row["header"], row["delimiter"], column_names
                ).slice(0 if row["start"] or chunk_index else 1)
                yield {
                    "_delimiter": pa.repeat(row["delimiter"], len(records)),
                    **dict(zip(column_names, records.columns)),
                }

        metadata_schema = "start long, stop long, n_quotes long, delimiter string, header array<string>"
        file_window = Window.partitionBy("file_path").orderBy("start")
        header_columns = {
            name: first(name).over(file_window) for name in ("delimiter", "header")
        }
        n_quotes_before = F.sum("n_quotes").over(file_window) - col("n_quotes")
        splits_df = checkpointed(
            self._map(self.pieces, scan_metadata, metadata_schema).withColumns(
                {**header_columns, "n_before": n_quotes_before}
            )
        )
        missing_columns_df = splits_df.select(
            "file_path", array_except(lit(column_names), "header").alias("absent")
        )
        if (
            invalid_file := missing_columns_df.filter(size("absent") > 0)
            .orderBy("file_path")
            .first()
        ):
            raise InputError(
                f"{self.root}/{invalid_file.file_path} lacks the columns {', '.join(invalid_file.absent)}"
            )
        raw_df = self._map(
            splits_df,
            parse_split,
            ", ".join(f"{name} string" for name in ("_delimiter", *column_names)),
        )
        return raw_df.select("file_path", *map(_cast_field, fields))

    def _map(
        self,
        splits_df: DataFrame,
        read_split: Callable[..., Iterator[dict]],
        columns: str,
    ) -> DataFrame:
        """Call ``read_split`` with each split and its ``splits_df`` row, returning ``file_path`` and ``columns``."""
        root = self.root

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, folder = resolve_filesystem(f"{root}/")
            for row in (row for batch in batches for row in batch.to_pylist()):
                with file_system.open_input_file(
                    f"{folder}/{row['file_path']}"
                ) as source:
                    split = _open_split(source, row["start"], row["stop"])
                    try:
                        for table in map(
                            pa.table, read_split(split, row) if split else ()
                        ):
                            paths = pa.repeat(row["file_path"], len(table))
                            yield from table.add_column(
                                0, "file_path", paths
                            ).to_batches()
                    except (
                        ValueError,
                        EOFError,
                        csv.Error,
                        gzip.BadGzipFile,
                        zlib.error,
                    ) as error:
                        raise InputError(
                            f"{root}/{row['file_path']} cannot be read: {error}"
                        ) from None

        return splits_df.repartition(self.n_tasks, "file_path", "start").mapInArrow(
            read_partition, f"file_path string, {columns}"
        )


def _open_split(
    source: pa.NativeFile, start: int, stop: int
) -> _FileSplit | _GzipSplit | None:
    """Return a reader for the split, or None to skip it. The first split of a gzip file covers the whole file."""
    magic = source.read_at(len(_CHECKSUM_MAGIC), 0)
    if magic.startswith(_GZIP_MAGIC):
        return None if start else _GzipSplit(source)
    return (
        None
        if magic == _CHECKSUM_MAGIC
        else _FileSplit(source, start, min(stop, source.size()))
    )


@dataclass(frozen=True)
class _FileSplit:
    """The byte range ``[start, stop)`` of an open file."""

    source: pa.NativeFile
    start: int
    stop: int

    def n_quotes(self) -> int:
        return self._between(self.start, self.stop).count(b'"')

    def first_record(self) -> bytes:
        """Return the first record of the file."""
        return self._between(0, self._next_record(0, 0))

    def records(
        self, n_quotes: tuple[int | None, int | None] = (None, None)
    ) -> Iterator[bytes]:
        """Yield the split's complete records. For CSV, pass the quote counts before ``start`` and ``stop``."""
        first_offset = self._next_record(self.start, n_quotes[0]) if self.start else 0
        yield self._between(first_offset, self._next_record(self.stop, n_quotes[1]))

    def _between(self, start: int, stop: int) -> bytes:
        data = self.source.read_at(stop - start, start)
        return data if start else data.removeprefix(codecs.BOM_UTF8)

    def _next_record(self, start: int, n_quotes: int | None) -> int:
        """Return the offset just past the first record terminator at or after ``start``, or the end of the file."""
        offset = start
        while data := self.source.read_at(_SCAN_BYTES, offset):
            record_ends = _find_record_ends(data, n_quotes)
            if len(record_ends):
                return offset + int(record_ends[0]) + 1
            offset += len(data)
            if n_quotes is not None:
                _check_record_size(offset - start)
                n_quotes += data.count(b'"')
        return offset


@dataclass(frozen=True)
class _GzipSplit:
    """A whole gzip file as a single split, decompressed about ``PIECE_BYTES`` at a time."""

    source: pa.NativeFile

    def n_quotes(self) -> int:
        """Return 0, since there is no later split that needs the quote count."""
        return 0

    def first_record(self) -> bytes:
        data = next(self.records((0, 0)))
        return data[: min(_find_record_ends(data, 0)[:1], default=len(data))]

    def records(
        self, n_quotes: tuple[int | None, int | None] = (None, None)
    ) -> Iterator[bytes]:
        """Yield the decompressed content in chunks of complete records."""
        self.source.seek(0)
        with gzip.GzipFile(fileobj=self.source, mode="rb") as gzip_file:
            buffer = gzip_file.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
            while data := gzip_file.read(PIECE_BYTES):
                buffer += data
                if len(record_ends := _find_record_ends(buffer, n_quotes[0])):
                    yield buffer[: record_ends[-1] + 1]
                    buffer = buffer[record_ends[-1] + 1 :]
                elif n_quotes[0] is not None:
                    _check_record_size(len(buffer))
            yield buffer


def _check_record_size(n_bytes: int) -> None:
    if n_bytes > MAX_RECORD_BYTES:
        raise ValueError(
            f"a record has not ended after {MAX_RECORD_BYTES} bytes; a quote may not be closed"
        )


def _parse_header(record: bytes, required_columns: list[str]) -> tuple[str, list[str]]:
    """Return the first delimiter that matches the most ``required_columns``, and the header fields it produces."""
    text = record.decode(errors="replace")
    candidates = [
        (
            delimiter,
            next(csv.reader(io.StringIO(text, newline=""), delimiter=delimiter), []),
        )
        for delimiter in DELIMITERS
    ]
    return max(
        candidates,
        key=lambda candidate: len(set(required_columns).intersection(candidate[1])),
    )


def _find_record_ends(data: bytes, n_quotes: int | None) -> np.ndarray:
    """Return the newline offsets, excluding quoted ones if ``n_quotes`` (the quote count before ``data``) is given."""
    byte_values = np.frombuffer(data, np.uint8)
    newline_offsets = np.flatnonzero(
        (byte_values == ord("\n")) | (byte_values == ord("\r"))
    )
    if n_quotes is None:
        return newline_offsets
    return newline_offsets[
        (
            n_quotes
            + np.searchsorted(np.flatnonzero(byte_values == ord('"')), newline_offsets)
        )
        % 2
        == 0
    ]


def _parse_csv_records(
    data: bytes, header: list[str], delimiter: str, required_columns: list[str]
) -> pa.Table:
    """Parse complete CSV records and return ``required_columns`` as strings."""
    # The leading newline stops the parser from treating U+FEFF in the first field as a byte order mark.
    data = b"\n" + data + b"\n"
    byte_values = np.frombuffer(data, np.uint8)
    quote_offsets = np.flatnonzero(byte_values == ord('"'))
    if (
        len(quote_offsets) % 2
        or not np.isin(
            byte_values[quote_offsets[::2] - 1], list(f'{delimiter}"\r\n'.encode())
        ).all()
    ):
        raise ValueError(
            "a quote is not closed, or stands inside a field that is not quoted"
        )
    return arrow_csv.read_csv(
        pa.BufferReader(data),
        arrow_csv.ReadOptions(
            column_names=header, block_size=len(data), use_threads=False
        ),
        arrow_csv.ParseOptions(delimiter=delimiter, newlines_in_values=True),
        arrow_csv.ConvertOptions(
            include_columns=required_columns,
            column_types=dict.fromkeys(required_columns, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )


def _cast_field(field: StructField) -> Column:
    raw = normalized = col(field.name)
    if isinstance(field.dataType, FractionalType):
        normalized = when(col("_delimiter") == ";", translate(raw, ",", ".")).otherwise(
            raw
        )
    value = normalized.try_cast(field.dataType)
    error_message = concat(
        "file_path",
        lit(f" has a {field.name} that is no {field.dataType.simpleString()}: "),
        raw,
    )
    return (
        when(value.isNull() & (raw != ""), raise_error(error_message))
        .otherwise(value)
        .alias(field.name)
    )
