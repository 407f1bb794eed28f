"""Tests for reading external text files in splits. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from panelcast.errors import InputError
from panelcast.sources import text_files
from panelcast.sources.csv_tables import write_csv
from panelcast.sources.text_files import TextFileSource
from tests.samples import collect_sorted_rows, write_files

SCHEMA = "number int, name string"


@pytest.mark.parametrize("piece_bytes", [7, 64, 1 << 20])
def test_records_and_lines_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, piece_bytes
):
    rng = random.Random(0)
    tokens = ['"', ",", "\n", "\r", "\r\n", " ", "é", "\ufeff", "x", "x" * 30]
    rows = [
        ("".join(rng.choices(tokens, k=rng.randint(1, 8))), number)
        for number in range(150)
    ]
    files = {}
    for name, line_ending in {"unix": "\n", "dos": "\r\n"}.items():
        records = []
        for row in [("name", "number"), *rows]:
            csv.writer(buffer := io.StringIO()).writerow(row)
            records.append(buffer.getvalue().removesuffix("\r\n"))
        files[name] = line_ending.join(records).encode()
    plain_contents = files | {"marked": files["dos"], "packed": files["unix"]}
    files |= {
        "marked": "\ufeff".encode() + files["dos"],
        "packed": gzip.compress(files["unix"]),
    }

    monkeypatch.setattr(text_files, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(text_files, "_SCAN_BYTES", 16)
    source = TextFileSource.at(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(source.table(SCHEMA)) == sorted(
        (file, number, name) for file in files for name, number in rows
    )
    expected_lines = [
        (file, line.decode())
        for file, content in plain_contents.items()
        for line in content.splitlines()
        if line
    ]
    assert collect_sorted_rows(source.lines()) == sorted(expected_lines)


def test_large_file_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "PIECE_BYTES", 1 << 12)
    monkeypatch.setattr(text_files, "BYTES_PER_TASK", 1 << 12)
    folder = write_files(
        tmp_path, {"all.csv": b"number,name\n" + b'1,"two\nlines"\n' * 3_000}
    )
    partition_counts = collect_sorted_rows(
        TextFileSource.at(spark, f"{folder}/all.csv")
        .table(SCHEMA)
        .groupBy(spark_partition_id())
        .count()
    )
    assert (
        sum(count for _, count in partition_counts) == 3_000
        and max(count for _, count in partition_counts) < 1_500
    )


def test_gzip_file_is_decompressed_in_chunks(monkeypatch):
    monkeypatch.setattr(text_files, "PIECE_BYTES", 1000)
    header = b"number,name\n"
    record = b'1,"two\nlines"\n'
    multi_member_gzip = gzip.compress(
        "\ufeff".encode() + header + record * 3_000
    ) + gzip.compress(record * 2_000)
    split = text_files._GzipSplit(pa.BufferReader(multi_member_gzip))
    chunks = list(split.records((0, 0)))
    assert (
        b"".join(chunks) == header + record * 5_000
        and split.first_record() == header.strip()
    )
    assert all(
        len(chunk) < 1000 + len(record) and chunk.count(b'"') % 2 == 0
        for chunk in chunks
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_unclosed_quote_fails_at_max_record_size(monkeypatch, pack):
    for name, size in {
        "PIECE_BYTES": 100,
        "_SCAN_BYTES": 100,
        "MAX_RECORD_BYTES": 1000,
    }.items():
        monkeypatch.setattr(text_files, name, size)
    source = pa.BufferReader(pack(b'number,name\n1,5" disk\n' + b"2,tape\n" * 10_000))
    with pytest.raises(ValueError, match="has not ended after 1000 bytes"):
        list(text_files._open_split(source, 0, 100).records((0, 1)))


def test_delimiter_is_detected_per_file_and_semicolons_allow_decimal_commas(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "PIECE_BYTES", 16)
    files = {
        "bars": b'name|amount\n"a,b;c"|1.5\nd|',
        "commas": b'amount,x;y;z,name\n1.5,,"a,b;c"\n,,d',
        "packed": gzip.compress(b'name;amount\n"a,b;c";1,5\nd;'),
        "semicolons": b'"name";"amount"\r\n"a,b;c";1,5\r\nd;\r\n',
        "tabs": b"amount\tname\n1.5\ta,b;c\n\td",
    }
    df = TextFileSource.at(spark, write_files(tmp_path, files)).table(
        "name string, amount double"
    )
    assert collect_sorted_rows(df) == [
        (file, *row) for file in files for row in [("a,b;c", 1.5), ("d", None)]
    ]


def test_reading_spark_output_skips_metadata_files(spark, tmp_path):
    rows = [(1, ""), (2, None), (None, " a ")]
    write_csv(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "table"))
    assert (
        collect_sorted_rows(
            TextFileSource.at(spark, str(tmp_path / "table"))
            .table(SCHEMA)
            .drop("file_path")
        )
        == rows
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"", "lacks the columns number, name"),
        (b"number\n1", "lacks the columns name"),
        (b"number,name\none,a", "has a number that is no int: one"),
        (b"number,name\n1,a,b", "cannot be read"),
        (b'number,name\n1,5" disk\n2,3" disk', "cannot be read: a quote"),
        pytest.param(
            gzip.compress(b"number,name\n" + b"1,a\n" * 99)[:-9],
            "cannot be read",
            id="cut-off gzip",
        ),
    ],
)
def test_error_message_includes_malformed_file_path(
    spark, tmp_path, content, complaint
):
    folder = write_files(
        tmp_path, {"good.csv": b"name,number\na,1", "sub/_bad.csv": content}
    )
    with pytest.raises(
        (InputError, PySparkException), match=f"sub/_bad.csv {complaint}"
    ):
        TextFileSource.at(spark, folder).table(SCHEMA).collect()
