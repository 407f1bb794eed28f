"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import datetime, timezone
from hashlib import sha1

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import capture_index, queries, warc
from panelcast.llm.sql import ARCHIVED_RECORDS
from panelcast.llm.warc_records import WarcRecord, read_records
from tests.comparison import assert_tables_equal
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
SHARED_HTML = "é" * 500
EDGE_CASE_PAGES = [
    (1, "http://example.org/a", SHARED_HTML),
    (9, "https://www.example.org/a/#top", SHARED_HTML),
    (-4, None, SHARED_HTML),
    (2, "", "x" * 999),
    (3, "http://example.org/line\r\nWARC-Type: revisit é", "x" * 999),
    (5, "http://example.org/null", None),
    (6, "http://example.org/empty", ""),
    (7, "http://example.org/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (8, "http://example.org/long", generate_text(0, 400_000)),
    (1, "http://example.org/a", SHARED_HTML),
    (9, "https://www.example.org/a/#top", SHARED_HTML),
]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=12))
def test_merge_sorted_handles_any_number_of_runs(runs):
    assert list(capture_index.merge_sorted(runs)) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/A?b=1&a=2#c", "org,example)/a?a=2&b=1"),
        ("http://example.org:80", "org,example)/"),
        ("http://someone@m.example.org:8080/x/", "org,example,m:8080)/x"),
        ("About:Blank", "about:blank"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert capture_index.url_key(url) == key


def test_truncated_archive_raises():
    data = WarcRecord({"WARC-Type": "resource"}, b"content").compressed(1) * 2
    assert [offset for offset, _, _ in read_records(pa.BufferReader(data))] == [
        0,
        len(data) // 2,
    ]
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(pa.BufferReader(data[:-1])))


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, nothing_is_small
):
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [*EDGE_CASE_PAGES, (None, "http://example.org", "no id")], PAGES_SCHEMA
        )
    )
    warc.write_archives(pages, str(tmp_path))
    restored = warc.read_pages(spark, str(tmp_path)).collect()
    assert sorted((row.page_id, row.html) for row in restored) == sorted(
        (page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES
    )
    urls = {row.page_id: row.url for row in restored}
    assert (urls[-4], urls[3]) == (
        "about:blank",
        "http://example.org/line%0D%0AWARC-Type:%20revisit%20%C3%A9",
    )

    archives = [path.read_bytes() for path in tmp_path.glob("*.warc.gz")]
    assert (
        sum(gzip.decompress(data).count(SHARED_HTML.encode()) for data in archives) == 2
    )
    headers = [
        record.fields
        for data in archives
        for _, _, record in read_records(pa.BufferReader(data))
    ]
    response_ids = {
        header["WARC-Record-ID"] for header in headers if header.get("X-Page-ID") == "9"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } == response_ids


def test_capture_histories_are_sorted_across_runs_and_ranges(
    spark, tmp_path, nothing_is_small
):
    def make_page(page_id):
        url = (
            "http://hot.example.org/"
            if page_id % 2
            else f"http://site{page_id % 7}.example.org/{page_id % 3}"
        )
        return (
            page_id,
            url,
            f"page {page_id}",
            (
                datetime(2026, 1, 1 + page_id * 11 % 28, 23, tzinfo=timezone.utc)
                if page_id
                else None
            ),
        )

    rows = [make_page(page_id) for page_id in range(200)]
    warc.write_archives(
        spark.createDataFrame(rows, f"{PAGES_SCHEMA}, seen timestamp"),
        f"{tmp_path}/warc",
        "seen",
    )
    capture_index.build_index(
        spark,
        f"{tmp_path}/warc",
        f"{tmp_path}/index",
        run_length=7,
        captures_per_range=20,
    )

    keys = [
        (
            capture_index.url_key(url),
            f"{seen_at:%FT%TZ}" if seen_at else warc.UNKNOWN_TIME,
            page_id,
        )
        for page_id, url, _, seen_at in rows
    ]
    expected, capture_counts = [], Counter()
    for position, key in enumerate(sorted(keys), 1):
        capture_counts[key[0]] += 1
        expected.append((position, *key, capture_counts[key[0]]))
    histories = capture_index.read_capture_histories(spark, f"{tmp_path}/index")
    actual = histories.select(
        "position", "url_key", "captured_at", "page_id", "capture_number"
    ).collect()
    assert sorted(map(tuple, actual)) == expected

    index_rows = [
        row
        for path in sorted(tmp_path.glob("index/*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]
    assert [row["page_id"] for row in index_rows] == [row[3] for row in expected]
    entry = index_rows[50]
    gzip_member = (tmp_path / "warc" / entry["file"]).read_bytes()[entry["offset"] :][
        : entry["length"]
    ]
    assert gzip.decompress(gzip_member).endswith(
        f"page {entry['page_id']}\r\n\r\n".encode()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archived_captures_match_sql(spark, tmp_path, rows):
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).toArrow()
    pq.write_table(pages, tmp_path / "pages.parquet")
    with duckdb.connect() as connection:
        connection.register("pages", pages)
        expected = pa.table(connection.sql(ARCHIVED_RECORDS))
    captures = queries.archived_captures(spark, str(tmp_path))
    assert_tables_equal(captures.select(*expected.column_names).toArrow(), expected)


def test_archived_captures_match_python_reference(spark, tmp_path):
    bodies = [None, "", "é" * 499, "é" * 500, "x" * 999, generate_text(0, 400)]
    pages = [
        (page_id, f"https://example.org/{page_id % 4}", bodies[page_id % len(bodies)])
        for page_id in range(20)
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        record = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id < canonical_id
            else ("response", None)
        )
        expected.append((page_id, len(payload), sha1(payload).hexdigest(), *record))
    assert (
        sorted(
            row[:5] for row in queries.archived_captures(spark, str(tmp_path)).collect()
        )
        == expected
    )
