from __future__ import annotations

import random
import string
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from panelcast.errors import InputError, MissingOutputError
from panelcast.llm import queries
from panelcast.llm.planes import BlockLayout, ShardReader, to_planes, write_shard
from panelcast.llm.token_store import read_tokens, write_tokens
from panelcast.llm.word_encoder import (
    TRAILING_PUNCTUATION,
    PLAIN_LETTERS,
    build_encoder,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def expected_stream(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    encoded_docs = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, encoded_docs)
    ]


def serialize_shard(ids: np.ndarray, layout: BlockLayout) -> bytes:
    sink = pa.BufferOutputStream()
    batches = [
        (np.array([i]), np.array([len(chunk)]), chunk)
        for i, chunk in enumerate(np.array_split(ids, 3))
    ]
    write_shard(sink, batches, ids.itemsize, layout)
    return sink.getvalue().to_pybytes()


def test_to_planes_splits_ids_by_byte_or_bit_position():
    ids = np.array([0x0102, 0x0301], "<u2")
    assert to_planes(ids, 8).tolist() == [[2, 1], [1, 3]]
    assert to_planes(ids, 1).ravel().tolist() == [
        0x40,
        0x80,
        0,
        0,
        0,
        0,
        0,
        0,
        0xC0,
        0x40,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
@pytest.mark.parametrize("n_ids", [3, 100, 1003])
def test_shard_round_trips_id_ranges(plane_bits, dtype, n_ids):
    ids = (
        np.random.default_rng(0)
        .integers(np.iinfo(dtype).max, size=n_ids, endpoint=True)
        .astype(dtype)
    )
    shard = ShardReader(
        pa.BufferReader(serialize_shard(ids, BlockLayout(50, plane_bits)))
    )
    for start, stop in ((0, n_ids), (1, 2), (n_ids // 2, n_ids), (n_ids - 1, n_ids)):
        assert shard.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_corruption_is_detected_and_isolated_to_its_block():
    # The file is corrupted on purpose.
    data = bytearray(serialize_shard(np.arange(200, dtype="<u2"), BlockLayout(100)))
    data[20] ^= 1
    shard = ShardReader(pa.BufferReader(bytes(data)))
    assert shard.ids(100, 200).tolist() == list(range(100, 200))
    with pytest.raises(zstandard.ZstdError):
        shard.ids(0, 1)
    with pytest.raises(ValueError, match="not a complete file"):
        ShardReader(pa.BufferReader(bytes(data[:-1])))


def test_by_word_encoding_matches_full_text_encoding_or_raises():
    word_level_json, byte_level_json = (
        Path(queries.tokenizer_file(name)).read_text()
        for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    )
    with pytest.raises(InputError, match="word by word"):
        build_encoder(byte_level_json, by_word=True)
    encode_by_word = build_encoder(word_level_json, by_word=True)
    encode_full_text = build_encoder(word_level_json, by_word=False)
    edge_cases = [
        "'s",
        "'",
        "<|endoftext|>",
        "\u030c",
        "İ",
        "Σ",
        "1",
        "\xa0",
        "\x1c",
        "-",
    ]
    fragments = [
        *PLAIN_LETTERS,
        *TRAILING_PUNCTUATION * 3,
        *string.whitespace * 6,
        *edge_cases,
    ]
    text = "".join(random.Random(0).choices(fragments, k=200_000)).encode()
    assert encode_by_word(text) == encode_full_text(text)


@pytest.mark.parametrize(
    ("tokenizer", "by_word", "plane_bits"),
    [("word_bpe_49k.json", True, 8), ("byte_bpe_50k.json", False, 1)],
)
def test_edge_case_documents_round_trip_in_id_order(
    spark, tmp_path, nothing_is_small, tokenizer, by_word, plane_bits
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)], -3),
        (50, "twice"),
        (50, "twice"),
        (2**63 - 1, "last"),
    ]
    path = str(tmp_path / "a folder%20name")
    docs_df = make_documents_df(spark, [(None, "no id"), *reversed(rows)])
    write_tokens(
        docs_df,
        path,
        queries.tokenizer_file(tokenizer),
        2,
        BlockLayout(1000, plane_bits),
        by_word,
    )
    expected = expected_stream(rows, tokenizer)
    assert len(list(tmp_path.glob("*/*.planes"))) > 1
    assert sorted(map(tuple, read_tokens(spark, path).collect())) == expected
    assert (
        sorted(map(tuple, read_tokens(spark, path, doc_ids=(1, 4)).collect()))
        == expected[4:8]
    )


def test_uncommitted_store_raises_and_empty_input_round_trips(spark, tmp_path):
    with pytest.raises(MissingOutputError):
        read_tokens(spark, str(tmp_path))
    write_tokens(
        make_documents_df(spark, []),
        str(tmp_path),
        queries.tokenizer_file(queries.WORD_TOKENIZER),
        2,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_stored_checksums_match_tokenizer_output(spark, small_tables):
    table = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    stream = expected_stream(
        list(zip(table["doc_id"], table["text"])), queries.WORD_TOKENIZER
    )
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *metadata, ids in stream
    ]
    assert (
        sorted(
            map(tuple, queries.stored_token_checksums(spark, small_tables).collect())
        )
        == expected
    )
