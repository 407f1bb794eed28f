"""Read and write web pages as WARC archives, deduplicating large payloads.

Each task writes one archive. Among pages with the same payload, the one with the highest ``page_id`` is written as a
``response`` record and the others as ``revisit`` records that reference it.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    sha2,
    struct,
    timestamp_add,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm import files
from panelcast.llm.batches import ROW_OVERHEAD, SLICE_BYTES, split_batches
from panelcast.llm.files import new_file, open_file
from panelcast.llm.tables import materialize, sanitize_text
from panelcast.llm.warc_records import (
    WarcRecord,
    format_headers,
    parse_headers,
    read_records,
)
from panelcast.operators.joins import salted_join
from panelcast.sources.folders import HadoopFolder

MIN_REVISIT_BYTES = 1000
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int = 3,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Rows with a null id are dropped. Duplicate rows each get a record, all of the same type.

    Args:
        time_column: Column holding the capture timestamp. If omitted or null, the Unix epoch is used.
        min_revisit_bytes: Smaller payloads are not deduplicated, because a revisit record would save no space.
    """
    url = sanitize_text("url")
    captures_df = (
        pages.where(col("page_id").isNotNull()).select(
            col("page_id").cast("long"),
            when(url == "", UNKNOWN_URL).otherwise(url).alias("url"),
            _format_utc_timestamp(col(time_column) if time_column else lit(None)).alias(
                "captured_at"
            ),
            sanitize_text("html").cast("binary").alias("payload"),
        )
        # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
        .withColumn("identity", unhex(sha2("payload", 256)))
    )
    revisits_df = materialize(
        _find_revisits(captures_df.where(F.length("payload") >= min_revisit_bytes)),
        "revisits",
    )
    folder = HadoopFolder(pages.sparkSession, path).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():08d}.warc.gz"
        with new_file(f"{folder}/{filename}") as sink:
            records = chain(
                [_info_record(filename, first_row["captured_at"])],
                map(_build_page_record, chain([first_row], rows)),
            )
            sizes = [sink.write(record.compressed(gzip_level)) for record in records]
        yield pa.record_batch(
            {"file": [filename], "n_records": [len(sizes) - 1], "n_bytes": [sum(sizes)]}
        )

    records_df = captures_df.join(revisits_df, ["page_id", "identity"], "left").drop(
        "identity"
    )
    files.commit_manifest(records_df.mapInArrow(write_partition, MANIFEST_SCHEMA), path)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` and ``uri`` of each archive under ``path``, one archive per partition."""
    manifest_df = files.read_manifest(spark, path, MANIFEST_SCHEMA)
    uri = concat(lit(f"{HadoopFolder(spark, path).qualified()}/"), "file")
    return files.repartition_by_file(manifest_df.select("file", uri.alias("uri")))


def scan_archive(file: str, uri: str) -> Iterator[dict[str, Any]]:
    """Yield an archive's ``CAPTURES_SCHEMA`` rows with their stored ``payload``, raising on a digest mismatch."""
    with open_file(uri) as source:
        for offset, length, record in read_records(source):
            record_type = record.fields["WARC-Type"]
            if record_type not in ("response", "revisit"):
                continue
            http_headers, payload = parse_headers(record.block)
            digest = record.fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if (
                record_type == "response"
                and hashlib.sha1(payload).hexdigest() != digest
            ):
                raise ValueError(
                    f"the payload at offset {offset} of {file} does not match its digest"
                )
            yield {
                "page_id": int(record.fields["X-Page-ID"]),
                "url": record.fields["WARC-Target-URI"],
                "captured_at": record.fields["WARC-Date"],
                "record_type": record_type,
                "refers_to": (
                    int(record.fields["X-Refers-To-Page-ID"])
                    if record_type == "revisit"
                    else None
                ),
                "payload_digest": digest,
                "payload_bytes": (
                    int(http_headers["Content-Length"])
                    if record_type == "revisit"
                    else len(payload)
                ),
                "file": file,
                "offset": offset,
                "length": length,
                "payload": payload,
            }


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page_id``, ``url``, ``captured_at`` and ``html`` per record, resolving revisits to the original html."""
    schema = CAPTURES_SCHEMA.append(pa.field("payload", pa.binary()))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in scan_archive(**archive):
                rows.append(row)
                if (
                    batch_bytes := batch_bytes + len(row["payload"]) + ROW_OVERHEAD
                ) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    records_df = list_archives(spark, path).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )
    responses_df = records_df.where(col("record_type") == "response")
    revisits_df = materialize(
        records_df.where(col("record_type") == "revisit").drop("payload"),
        "revisit-records",
    )
    join_keys = ["refers_to", "payload_digest"]
    originals_df = responses_df.select(
        col("page_id").alias("refers_to"), "payload_digest", "payload"
    )
    referenced_df = originals_df.join(
        revisits_df.select(*join_keys).distinct(), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    pages_df = responses_df.unionByName(
        salted_join(revisits_df, referenced_df, join_keys, "page_id")
    )
    return pages_df.select(
        "page_id", "url", "captured_at", col("payload").cast("string").alias("html")
    )


def _format_utc_timestamp(timestamp: Column) -> Column:
    utc_time = timestamp_add(
        "SECOND",
        unix_seconds(timestamp.cast("timestamp")),
        lit("1970").cast("timestamp_ntz"),
    )
    return coalesce(
        concat(replace(utc_time.cast("string"), lit(" "), lit("T")), lit("Z")),
        lit(UNKNOWN_TIME),
    )


def _find_revisits(captures_df: DataFrame) -> DataFrame:
    """Return the ``original`` for each (``page_id``, ``identity``) that shares its payload with a higher page id."""
    metadata_df = materialize(captures_df.drop("payload"), "payloads")
    originals_df = (
        metadata_df.groupBy("identity")
        .agg(
            F.max(struct("page_id", "url", "captured_at")).alias("original"),
            F.min("page_id").alias("lowest"),
        )
        .where(col("lowest") < col("original.page_id"))
    )
    duplicates_df = salted_join(
        metadata_df.select("page_id", "identity").distinct(),
        originals_df,
        ["identity"],
        "page_id",
    )
    return duplicates_df.where(col("page_id") < col("original.page_id")).drop("lowest")


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _info_record(filename: str, date: str) -> WarcRecord:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return WarcRecord(
        fields, b"software: panelcast\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict[str, Any]) -> WarcRecord:
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha1(payload).hexdigest()
    http_headers = format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["captured_at"], digest
        ),
        "WARC-Date": page["captured_at"],
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Page-ID": str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return WarcRecord(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], original["captured_at"], digest
        ),
        "WARC-Refers-To-Target-URI": quote(original["url"], safe=string.punctuation),
        "WARC-Refers-To-Date": original["captured_at"],
        "X-Refers-To-Page-ID": str(original["page_id"]),
        "WARC-Truncated": "length",
    }
    return WarcRecord(fields | revisit_fields, http_headers)
