"""Score documents by the cross-entropy difference between a target and a background language model.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). The two interpolated n-gram
models share the same order, smoothing and vocabulary, and the background counts are scaled to the size of the
target. Every n-gram in every document is counted, and neither model is ever collected on a single node:

1. Documents are hash-partitioned into *blocks* of a few megabytes. Each block pre-aggregates its n-gram counts, so
   even the most frequent n-gram is emitted once per block, and sends them to the *shards* that own their hashes.
2. Each shard sums the counts and responds to each block with the totals, in request order.
3. Each block scores its documents with leave-one-out counts, so that no document benefits from predicting itself.

Requests and responses are packed with :mod:`parcels`, which bounds the number of rows a block or shard shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from panelcast.llm.batches import (
    TokenizedTexts,
    binary_array,
    to_offsets_and_bytes,
    combined,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    split_batches,
)
from panelcast.llm.parcels import PACKED_SCHEMA, PackedShuffle
from panelcast.llm.tables import select_texts_with_id

# An n-gram is identified by its shard plus five more bytes of its hash. The shard count grows with the corpus, so the
# collision rate stays at about one n-gram in three million at any scale. Colliding n-grams share their counts.
KEY_BYTES = 5
# Hashes of the empty n-gram, whose count is the total number of tokens, and of the document boundary token.
EMPTY = np.uint64(0)
BOUNDARY = np.uint64(0xB0D1CE5EED5CA1E5)
SCORES_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_entropy double, background_entropy double"

_RESPONSE_SCHEMA = pa.schema(
    {"block": pa.int32(), "shard": pa.int32(), "counts": pa.binary()}
)
_REQUEST_SCHEMA = _RESPONSE_SCHEMA.append(pa.field("keys", pa.binary()))
_SYMBOL_PATTERN = r"[^\pL\pM\pN\x20\x09-\x0D]"


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    Attributes:
        order: Maximum n-gram length.
        prior: Smoothing strength. Each order is estimated as ``(count + prior * lower order) / (context count + prior)``,
            and unigrams use add-one smoothing over the shared vocabulary. Even after scaling, the background covers
            more rare n-grams than the target; a strong prior keeps that from dominating the scores.
        block_bytes: Approximate bytes of text per block. Affects only speed and memory use.
    """

    order: int = 2
    prior: float = 10_000.0
    block_bytes: int = 4 << 20


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``in_target``, ``n_tokens``, both cross-entropies (bits per token) and ``score``.

    ``score`` is the target cross-entropy minus the background cross-entropy; lower means more similar to the target.
    The background is all of ``docs``; the target is the subset whose ``doc_id`` is in ``target_ids``. Tokens are
    lowercased alphanumeric runs, individual symbols, and an end token, which is the only token of a null or blank text.
    Rows with a null id are dropped, and duplicate rows count as separate documents. If the target is empty, every
    score is 0. Extra columns are ignored, and each text must fit in task memory.
    """
    corpus = select_texts_with_id(docs)
    n_bytes = corpus.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    vocabulary_size = _count_distinct_words(corpus) + 1
    to_shards = PackedShuffle(_REQUEST_SCHEMA, "shard", n_blocks)
    to_blocks = PackedShuffle(_RESPONSE_SCHEMA, "block", n_blocks)

    def build_requests(rows: pa.Table) -> pa.Table:
        block_id = rows["block"][0].as_py()
        return to_shards.pack(
            _NgramBlock(rows, settings.order).requests(block_id, n_shards=n_blocks),
            block_id,
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        return to_blocks.pack(
            _sum_shard_counts(to_shards.unpack(requests)),
            requests["address"][0].as_py(),
        )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        totals = _unpack_counts(to_blocks.unpack(responses).sort_by("shard")["counts"])
        return _NgramBlock(rows, settings.order).scores(
            totals, vocabulary_size, settings.prior
        )

    target_markers = target_ids.select(
        col("doc_id").cast("long"), lit(None).cast("string").alias("text")
    ).dropna("all")
    block = pmod(xxhash64("doc_id"), lit(n_blocks))
    request_blocks, scoring_blocks = (
        corpus.union(target_markers.distinct())
        .withColumn("block", block)
        .repartition(n_blocks, "block")
        .groupBy("block")
        for _ in range(2)
    )
    responses = to_shards.deliver(
        request_blocks.applyInArrow(build_requests, PACKED_SCHEMA)
    ).applyInArrow(build_responses, PACKED_SCHEMA)
    scores = scoring_blocks.cogroup(to_blocks.deliver(responses)).applyInArrow(
        score_block, SCORES_SCHEMA
    )
    return scores.withColumn("score", col("target_entropy") - col("background_entropy"))


def _tokens(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _SYMBOL_PATTERN, r" \0 ")
    )


def _count_distinct_words(corpus: DataFrame) -> int:
    def extract_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch({"word": _tokens(batch["text"]).vocabulary})

    return (
        corpus.mapInArrow(extract_vocabulary, "word string")
        .filter(col("word") != "")
        .distinct()
        .count()
    )


class _NgramBlock:
    """The n-grams of one block. Rows with null text are not documents; they flag their id as part of the target."""

    def __init__(self, rows: pa.Table, order: int) -> None:
        documents = rows.filter(rows["text"].is_valid())
        self.doc_ids = documents["doc_id"].to_numpy()
        self.in_target = np.isin(
            self.doc_ids, rows["doc_id"].filter(rows["text"].is_null()).to_numpy()
        )
        tokenized = _tokens(documents["text"].combine_chunks())
        self.n_tokens = tokenized.lengths + 1
        self.owners = segment_ids(self.n_tokens).astype(np.int32)
        self.firsts = lengths_to_offsets(self.n_tokens)[:-1]

        token_hashes = np.insert(tokenized.hashes(), tokenized.offsets[1:], BOUNDARY)
        ngram_hashes = [token_hashes]
        for length in range(1, order):
            ngram_hashes.append(
                combined(
                    self._before(ngram_hashes[-1], BOUNDARY) + np.uint64(length),
                    token_hashes,
                )
            )
        # ``self.grams[n][i]`` is the index in ``keys`` of the (n + 1)-gram ending at token i. ``EMPTY`` has index 0.
        self.keys, key_indices = np.unique(
            np.concatenate([[EMPTY], *ngram_hashes]), return_inverse=True
        )
        self.grams = key_indices[1:].astype(np.int32).reshape(order, -1)

    def requests(self, block_id: int, n_shards: int) -> pa.RecordBatch:
        """Build one request row per shard, with its keys and their target and background counts in this block."""
        model_ngrams = (self.grams[:, self.in_target[self.owners]], self.grams)
        counts = np.stack(
            [
                np.bincount(ngrams.ravel(), minlength=len(self.keys))
                for ngrams in model_ngrams
            ],
            axis=1,
        )
        counts[0] = [ngrams.shape[1] for ngrams in model_ngrams]
        high_bits = (self.keys >> np.uint64(8 * KEY_BYTES)).astype(np.int64)
        shards, shard_sizes = np.unique(
            high_bits * n_shards >> 64 - 8 * KEY_BYTES, return_counts=True
        )
        bounds = lengths_to_offsets(shard_sizes)
        keys = binary_array(
            KEY_BYTES * bounds,
            self.keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES],
        )
        columns = [
            np.full(len(shards), block_id),
            shards,
            _pack_counts(bounds, counts),
            keys,
        ]
        return pa.record_batch(columns, _REQUEST_SCHEMA.names)

    def scores(
        self, totals: np.ndarray, vocabulary_size: int, prior: float
    ) -> pa.Table:
        """Score the documents, given the corpus-wide target and background counts for each entry in ``keys``."""
        doc_counts_by_order = [
            self._count_in_own_document(ngrams) for ngrams in self.grams
        ]
        model_masks = (self.in_target, np.ones_like(self.in_target))
        corpus_sizes = [
            totals[0, model] - doc_mask * self.n_tokens
            for model, doc_mask in enumerate(model_masks)
        ]
        entropies = []
        for model, (doc_mask, corpus_size) in enumerate(zip(model_masks, corpus_sizes)):
            scale = (corpus_sizes[0] / np.maximum(corpus_size, 1))[self.owners]
            token_mask = doc_mask[self.owners]
            n_documents = (
                totals[self.grams[0, self.firsts + self.n_tokens - 1], model] - doc_mask
            )
            probs = 1 / vocabulary_size
            context_counts = corpus_size[self.owners]
            for ngrams, doc_counts, weight in zip(
                self.grams, doc_counts_by_order, chain([vocabulary_size], repeat(prior))
            ):
                counts = totals[ngrams, model] - token_mask * doc_counts
                probs = (scale * counts + weight * probs) / (
                    scale * context_counts + weight
                )
                context_counts = self._before(counts, n_documents)
            entropies.append(
                np.bincount(self.owners, -np.log2(probs), len(self.doc_ids))
                / self.n_tokens
            )
        names = [
            "doc_id",
            "in_target",
            "n_tokens",
            "target_entropy",
            "background_entropy",
        ]
        return pa.table(
            [self.doc_ids, self.in_target, self.n_tokens, *entropies], names=names
        )

    def _before(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        lagged = np.roll(values, 1)
        lagged[self.firsts] = fill_value
        return lagged

    def _count_in_own_document(self, ngrams: np.ndarray) -> np.ndarray:
        doc_ngram_keys = self.owners.astype(np.int64) << 32 | ngrams
        _, key_indices, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts.astype(np.int32)[key_indices]


def _sum_shard_counts(requests: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each request's counts with the per-key totals across all requests to this shard."""
    bounds, data = to_offsets_and_bytes(requests["keys"])
    keys = (
        np.pad(data.reshape(-1, KEY_BYTES), ((0, 0), (0, 8 - KEY_BYTES)))
        .view("<u8")
        .ravel()
    )
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.stack(
        [
            np.bincount(key_indices, counts)
            for counts in _unpack_counts(requests["counts"]).T
        ],
        axis=1,
    )
    packed_totals = _pack_counts(
        bounds // KEY_BYTES, totals.astype(np.int64)[key_indices]
    )
    return requests.select(["block", "shard"]).append_column("counts", packed_totals)


def _pack_counts(bounds: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Encode count pairs as base-128 varints, one binary value per ``bounds`` interval. Most counts take one byte."""
    byte_lengths = (
        np.searchsorted(128 ** np.arange(1, 9), counts.ravel(), side="right") + 1
    )
    offsets = lengths_to_offsets(byte_lengths)
    data = (
        np.repeat(counts.ravel(), byte_lengths) >> 7 * segment_positions(byte_lengths)
    ).astype(np.uint8) | 0x80
    data[offsets[1:] - 1] &= 0x7F
    return binary_array(offsets[2 * bounds], data)


def _unpack_counts(packed: pa.Array) -> np.ndarray:
    data = to_offsets_and_bytes(packed)[1]
    offsets = np.r_[0, np.flatnonzero(data < 0x80) + 1]
    digits = (data & 0x7F).astype(np.int64) << 7 * segment_positions(np.diff(offsets))
    return np.add.reduceat(digits, offsets[:-1]).reshape(-1, 2)
