"""Detect benchmark contamination in training documents, allowing for word substitutions.

A *spaced seed* is the hash of the words at the 1 positions of a fixed mask, such as ``1011111``; words at the 0
positions are ignored (Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined with benchmark seeds.
Each hit gives a candidate alignment of an item with a document, which is then verified word by word.

Text repeated across the benchmark, such as an instruction before every question, would align each of those items
with every document containing it. Its seeds are hot join keys (*crowded*), so both sides replace them with seeds from
*wide* masks, which span an entire overlap. A wide seed that is still hot is *common*, and a document span covered by
common seeds is a *passage*. Passages are deduplicated across documents and compared with the items only once.

An item that is too short for the masks has a single seed, the hash of all its words, and is matched exactly.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and line breaks. In scripts
written without spaces, each character is a word. Null and blank texts never match, and each text must fit in a
single task. Documents and items with a null id are dropped; rows that share an id are all searched and get the same
result. Items with identical words are deduplicated, keeping the lowest id. Extra columns are ignored.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bit_or,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelcast.llm.batches import (
    ODD_MULTIPLIER,
    TokenizedTexts,
    to_offsets_and_bytes,
    combined,
    normalize_texts,
    list_array,
    lengths_to_offsets,
    segment_positions,
    split_batches,
)
from panelcast.llm.tables import select_texts_with_id, materialize
from panelcast.operators.joins import salted_join

logger = logging.getLogger(__name__)

# Bound the Bloom filter to 1-32 MiB regardless of benchmark size. False positives only send more seeds to the join.
MIN_FILTER_BITS = 1 << 23
MAX_FILTER_BITS = 1 << 28
BLOOM_BITS_PER_SEED = 256
BLOOM_NUM_HASHES = 4
PASS_NONE = np.zeros(1, np.uint64)
PASS_ALL = ~np.zeros(1, np.uint64)
SEEDED_SCHEMA = (
    "doc_id long, words array<long>, seeds array<struct<seed: long, place: long>>,"
    " passages array<struct<start: long, text: string>>"
)

# Scripts written without spaces between words. All their characters have a UTF-8 leading byte of 0xE0 or higher.
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Khmer", "Lao", "Myanmar", "Thai")
# Items with fewer words than this match many texts by chance, so they trigger a warning.
MIN_INFORMATIVE_WORDS = 4

_UNSPACED_CHARACTER = (
    "[" + "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS) + r"]\pM*"
)
_PLAIN, _WIDE, _WHOLE = range(3)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalized = normalize_texts(texts)
    if to_offsets_and_bytes(normalized)[1].max(initial=0) >= 0xE0:
        normalized = pc.replace_substring_regex(
            normalized, _UNSPACED_CHARACTER, r" \0 "
        )
    return TokenizedTexts.of(normalized)


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class MatchSettings:
    """Overlap thresholds and the seed masks that guarantee every overlap is found.

    Attributes:
        window, substitutions: An overlap is ``window`` words of an item, of which at most ``substitutions`` differ
            in the document. Shorter items are compared in full with proportionally fewer substitutions: by default
            one for 8 to 11 words and two for 12. Words past either end of the document count as mismatches.
        min_words: Items shorter than this must match exactly.
        masks: Spaced seed masks, validated to give a hit for every placement of substitutions at every item length.
        crowd: A seed is hot (crowded) if it occurs more than this many times in the benchmark.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1011111", "1110010101", "1111101", "11100111")
    crowd: int = 64

    def __post_init__(self) -> None:
        if any(mask != mask.strip("0") for mask in self.masks):
            raise ValueError("a mask must begin and end with 1")
        for length in reversed(self._lengths()):
            placements = [
                {shift + pos for pos in _mask_positions(mask)}
                for mask in self.masks
                for shift in range(length - len(mask) + 1)
            ]
            for substituted in combinations(
                range(length), length - self.needed(length)
            ):
                if not any(
                    placement.isdisjoint(substituted) for placement in placements
                ):
                    raise ValueError(
                        f"no mask survives substitutions at {substituted} of {length} words"
                    )

    def needed(self, n_words: int) -> int:
        """Return the number of matching words required for an overlap with an item of this length."""
        length = min(n_words, self.window)
        if length in self.short_lengths():
            return length
        return length - min(
            self.substitutions, self.substitutions * (length + 1) // self.window
        )

    def wide_masks(self) -> list[str]:
        """Return one mask per arrangement of matching words in an overlap, including items shorter than the window."""
        layouts = {
            (0, *rest)
            for n in self._lengths()
            for rest in combinations(range(1, n), self.needed(n) - 1)
        }
        return [
            "".join(str(int(pos in ones)) for pos in range(ones[-1] + 1))
            for ones in sorted(layouts)
        ]

    def short_lengths(self) -> range:
        """Return the item lengths that require an exact match."""
        return range(1, min(self.min_words, self.window))

    def _lengths(self) -> range:
        return range(self.short_lengths().stop, self.window + 1)


class _SeedFilter(NamedTuple):
    """Filters and limits that control which seeds are emitted for a text.

    Attributes:
        sought, crowded, common: Bloom filters of the seeds to keep, replace with wide seeds, and merge into passages.
        reach: Common seeds that start this far apart cannot belong to one item, so a passage may split between them.
        short_lengths: The distinct lengths of the benchmark's exact-match items.
    """

    sought: np.ndarray = PASS_ALL
    crowded: np.ndarray = PASS_NONE
    common: np.ndarray = PASS_NONE
    reach: int = sys.maxsize
    short_lengths: tuple[int, ...] = ()


class _SearchResult(NamedTuple):
    """Seeded ``items``, candidate documents (``suspects``), any ``common`` seeds, and other seeds' ``direct`` overlaps."""

    items: DataFrame
    suspects: DataFrame
    common: DataFrame | None
    direct: DataFrame


def overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per overlap between a document and an item of ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``first_word`` and ``last_word`` (the overlap's zero-based positions in
    the document), and ``n_matched``, the number of words in that span that match the item. Text shared by many items
    produces a row for each of them; ``flag_contaminated`` and ``drop_contaminated`` avoid this fan-out.
    """
    items = _prepare_items(benchmark, settings)
    return _find_all_overlaps(select_texts_with_id(docs), items, settings)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, overlapping item count ``n_items`` and longest overlap, if any.

    Ties for the longest overlap are broken by highest ``item_id``, then by latest position in the document.
    """
    search = _search_overlaps(docs, benchmark, settings)
    if search.common is None:
        stats = search.direct.groupBy("doc_id").agg(
            count_distinct("item_id").alias("n_items"), _longest_overlap()
        )
    else:
        stats = _aggregate_with_passages(search, settings)
    results = (
        select_texts_with_id(docs)
        .select("doc_id")
        .join(stats, "doc_id", "left")
        .fillna(0, "n_items")
    )
    return results.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "longest.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that overlap no benchmark item, with their columns unchanged."""
    search = _search_overlaps(docs, benchmark, settings)
    contaminated = search.direct.select("doc_id")
    if search.common is not None:
        # A wide seed hit is already a complete overlap, so there is no need to look up which items have the seed.
        seeds = search.suspects.select("doc_id", inline("seeds"))
        contaminated = contaminated.union(
            seeds.join(search.common, "seed", "left_semi").select("doc_id")
        )
    contaminated = materialize(contaminated.distinct(), "contaminated")
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    return docs_with_id.join(
        contaminated, docs_with_id["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def _search_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> _SearchResult:
    """Compute seeds for both sides and align documents with items on all but the common seeds."""
    items = _prepare_items(benchmark, settings)
    item_seeds = target_seeds = _explode_item_seeds(items)
    seed_filter = _SeedFilter()
    common_seeds = None
    hot_seeds = _find_hot_seeds(item_seeds, settings)
    if not hot_seeds.isEmpty():
        seed_filter = seed_filter._replace(crowded=_build_bloom_filter(hot_seeds))
        widened_seeds = _explode_item_seeds(
            _deduplicate_items(_seed_items(benchmark, settings, seed_filter))
        )
        common_seeds = materialize(
            _find_hot_seeds(widened_seeds, settings), "common-seeds"
        )
        seed_filter = seed_filter._replace(common=_build_bloom_filter(common_seeds))
        passages = _seed_items(benchmark, settings, seed_filter).select(
            inline("passages")
        )
        seed_filter = seed_filter._replace(
            reach=passages.agg(F.max(size(split("text", " ")))).first()[0] or 0
        )
        # Keep the replaced seeds in the filter, because they determine where wide masks are applied in a document.
        item_seeds = widened_seeds.join(common_seeds, "seed", "left_anti")
        target_seeds = target_seeds.union(widened_seeds)
    candidates = _find_candidate_docs(
        select_texts_with_id(docs),
        items,
        settings,
        seed_filter._replace(sought=_build_bloom_filter(target_seeds)),
    )
    return _SearchResult(
        items,
        candidates,
        common_seeds,
        _match_candidates(candidates, items, item_seeds, settings),
    )


def _aggregate_with_passages(
    search: _SearchResult, settings: MatchSettings
) -> DataFrame:
    """Compute ``n_items`` and the ``longest`` overlap per ``doc_id`` across its direct and passage overlaps.

    An overlap that extends past a passage has a non-common seed, so it appears in full among the direct overlaps.
    Items are counted once per distinct set of passages in a document, identified by the ``mix`` column.
    """
    doc_passages = search.suspects.select("doc_id", inline("passages")).withColumn(
        "passage", xxhash64("text")
    )
    passages = doc_passages.select(col("passage").alias("doc_id"), "text").distinct()
    matches = _find_all_overlaps(passages, search.items, settings).withColumnRenamed(
        "doc_id", "passage"
    )
    passage_overlaps = materialize(matches, "passage-overlaps")
    direct = materialize(search.direct, "direct-overlaps")

    passage_sets = doc_passages.groupBy("doc_id").agg(
        sort_array(collect_set("passage")).alias("passages")
    )
    passage_sets = materialize(
        passage_sets.withColumn("mix", xxhash64("passages")), "mixes"
    )
    set_members = passage_sets.select(
        "mix", explode("passages").alias("passage")
    ).distinct()
    set_items = (
        salted_join(set_members, passage_overlaps, ["passage"], "mix")
        .select("mix", "item_id")
        .distinct()
    )
    passage_item_counts = passage_sets.join(
        set_items.groupBy("mix").count(), "mix"
    ).select("doc_id", "count")
    direct_only = direct.join(passage_sets, "doc_id", "left").join(
        set_items, ["mix", "item_id"], "left_anti"
    )
    counts = passage_item_counts.union(
        direct_only.groupBy("doc_id").agg(count_distinct("item_id"))
    )

    longest_per_passage = (
        passage_overlaps.groupBy("passage")
        .agg(_longest_overlap())
        .select("passage", "longest.*")
    )
    doc_positions = {
        name: col(name) + col("start") for name in ("first_word", "last_word")
    }
    indirect = (
        doc_passages.join(longest_per_passage, "passage")
        .withColumns(doc_positions)
        .select(direct.columns)
    )
    longest = direct.union(indirect).groupBy("doc_id").agg(_longest_overlap())
    return (
        counts.groupBy("doc_id")
        .agg(F.sum("count").alias("n_items"))
        .join(longest, "doc_id")
    )


def _longest_overlap() -> Column:
    return F.max(struct("n_matched", "item_id", "first_word", "last_word")).alias(
        "longest"
    )


def _find_all_overlaps(
    corpus: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    item_seeds = _explode_item_seeds(items)
    candidates = _find_candidate_docs(
        corpus, items, settings, _SeedFilter(_build_bloom_filter(item_seeds))
    )
    return _match_candidates(candidates, items, item_seeds, settings)


def _match_candidates(
    candidates: DataFrame,
    items: DataFrame,
    item_seeds: DataFrame,
    settings: MatchSettings,
) -> DataFrame:
    """Join the candidate documents with ``item_seeds`` and return the verified overlaps."""
    doc_keys = ["doc_id", "doc_key"]
    hits = salted_join(
        candidates.select(*doc_keys, inline("seeds")), item_seeds, ["seed"], "doc_id"
    )
    alignments = hits.select(
        *doc_keys, "item_key", (col("place") - col("item_place")).alias("shift")
    ).distinct()
    item_words = items.select("item_key", "item_id", col("words").alias("item_words"))
    aligned = salted_join(alignments, item_words, ["item_key"], "doc_id")
    return _verify_alignments(
        aligned.join(candidates.select(*doc_keys, "words"), doc_keys), settings
    ).distinct()


def _find_candidate_docs(
    corpus: DataFrame,
    items: DataFrame,
    settings: MatchSettings,
    seed_filter: _SeedFilter,
) -> DataFrame:
    length = size("words")
    (lengths,) = (
        items.filter(length < settings.short_lengths().stop)
        .agg(collect_set(length))
        .first()
    )
    seeded = _seed_texts(
        corpus, settings, seed_filter._replace(short_lengths=tuple(sorted(lengths)))
    )
    return materialize(seeded.withColumn("doc_key", xxhash64("words")), "suspects")


def _prepare_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the deduplicated benchmark items with their plain (not widened) seeds."""
    items = _deduplicate_items(_seed_items(benchmark, settings, _SeedFilter()))
    if n_short := items.filter(size("words") < MIN_INFORMATIVE_WORDS).count():
        logger.warning(
            "%d benchmark items have under %d words and may flag texts by chance",
            n_short,
            MIN_INFORMATIVE_WORDS,
        )
    return items


def _seed_items(
    benchmark: DataFrame, settings: MatchSettings, seed_filter: _SeedFilter
) -> DataFrame:
    item_texts = select_texts_with_id(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    )
    return _seed_texts(item_texts, settings, seed_filter, as_items=True)


def _deduplicate_items(seeded: DataFrame) -> DataFrame:
    """Return the lowest ``item_id``, the ``item_key``, ``words`` and ``seeds`` for each distinct word sequence."""
    items = seeded.groupBy("words", "seeds").agg(F.min("doc_id").alias("item_id"))
    return materialize(items.withColumn("item_key", xxhash64("words")), "benchmark")


def _explode_item_seeds(items: DataFrame) -> DataFrame:
    return items.select("item_key", inline("seeds")).withColumnRenamed(
        "place", "item_place"
    )


def _find_hot_seeds(item_seeds: DataFrame, settings: MatchSettings) -> DataFrame:
    return (
        item_seeds.groupBy("seed")
        .count()
        .filter(col("count") > settings.crowd)
        .select("seed")
    )


def _seed_texts(
    corpus: DataFrame,
    settings: MatchSettings,
    seed_filter: _SeedFilter,
    as_items: bool = False,
) -> DataFrame:
    """Return the hashed ``words``, ``seeds`` and ``passages`` of each text with a seed that passes the filter."""
    broadcast_filter = corpus.sparkSession.sparkContext.broadcast(tuple(seed_filter))

    def seed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_filter = _SeedFilter(*broadcast_filter.value)
        for batch in split_batches(batches):
            words = _tokenize(batch["text"])
            hashes = words.hashes()
            (text_indices, positions, seeds), spans = _compute_seeds(
                hashes, words.offsets, settings, seed_filter, as_items
            )
            order = np.argsort(text_indices, kind="stable")
            rows, counts = np.unique(text_indices, return_counts=True)
            seed_structs = pa.StructArray.from_arrays(
                [seeds[order], positions[order]], ["seed", "place"]
            )
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "words": list_array(words.offsets, hashes.view(np.int64)).take(rows),
                "seeds": list_array(lengths_to_offsets(counts), seed_structs),
                "passages": _extract_passages(words, spans, seed_filter.reach).take(
                    rows
                ),
            }
            yield pa.record_batch(columns)

    return corpus.mapInArrow(seed_partition, SEEDED_SCHEMA)


def _compute_seeds(
    hashes: np.ndarray,
    offsets: np.ndarray,
    settings: MatchSettings,
    seed_filter: _SeedFilter,
    as_items: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds as three rows (text index, position, hash) and the span of the widest common seed at each word."""
    padded = np.pad(hashes, (0, max(settings.window, *map(len, settings.masks))))
    word_indices = np.arange(len(hashes))

    def apply_mask(
        mask: str, selection: slice | np.ndarray, kind: int = _PLAIN
    ) -> np.ndarray:
        starts = word_indices[selection]
        seeds = np.full(
            len(starts), xxhash.xxh3_64_intdigest(mask.encode(), kind), np.uint64
        )
        for shift in _mask_positions(mask):
            seeds *= ODD_MULTIPLIER
            seeds ^= padded[shift:][selection]
        passed = _probe_bloom_filter(seeds, seed_filter.sought)
        starts = starts[passed]
        seeds = seeds[passed].view(np.int64)
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        return np.stack([text_indices, starts - offsets[text_indices], seeds])[
            :, starts + len(mask) <= offsets[text_indices + 1]
        ]

    seed_chunks = []
    needs_wide_seed = np.zeros(len(hashes), bool)
    for mask in settings.masks:
        text_indices, positions, seeds = hits = apply_mask(mask, slice(len(hashes)))
        hot = _probe_bloom_filter(seeds.astype(np.uint64), seed_filter.crowded)
        for lookback in range(settings.window - len(mask) + 1):
            needs_wide_seed[
                offsets[text_indices[hot]] + np.maximum(positions[hot] - lookback, 0)
            ] = True
        seed_chunks.append(np.delete(hits, hot, axis=1))

    for length in settings.short_lengths() if as_items else seed_filter.short_lengths:
        exact_starts = (
            offsets[:-1][np.diff(offsets) == length] if as_items else slice(len(hashes))
        )
        seed_chunks.append(apply_mask("1" * length, exact_starts, _WHOLE))

    wide_starts = np.flatnonzero(needs_wide_seed)
    spans = np.zeros(len(hashes), np.int32)
    min_matches = (
        np.array([settings.needed(n_words) for n_words in np.diff(offsets)])
        if as_items
        else None
    )
    for mask in sorted(settings.wide_masks(), key=len) if len(wide_starts) else ():
        hits = apply_mask(mask, wide_starts, _WIDE)
        if as_items:
            hits = hits[:, min_matches[hits[0]] == mask.count("1")]
        hot = _probe_bloom_filter(hits[2].astype(np.uint64), seed_filter.common)
        text_indices, positions, seeds = common_hits = hits[:, hot]
        spans[offsets[text_indices] + positions] = len(mask)
        # The spans already record every position of a common seed, so the seeds can be deduplicated per text.
        unique_indices = np.unique(
            combined(text_indices.astype(np.uint64), seeds.astype(np.uint64)),
            return_index=True,
        )[1]
        seed_chunks += [np.delete(hits, hot, axis=1), common_hits[:, unique_indices]]
    return np.hstack(seed_chunks), spans


def _extract_passages(
    words: TokenizedTexts, spans: np.ndarray, split_distance: int
) -> pa.ListArray:
    """Return the ``start`` and ``text`` of each run of common seeds per text, including any words between the seeds."""
    starts = np.flatnonzero(spans)
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    boundaries = np.flatnonzero(
        (np.diff(text_indices, prepend=-1) > 0)
        | (np.diff(starts, prepend=0) >= split_distance)
    )
    passage_starts = starts[boundaries]
    text_indices = text_indices[boundaries]
    lengths = np.maximum.reduceat(starts + spans[starts], boundaries) - passage_starts
    passage_words = words.vocabulary.take(
        words.codes[np.repeat(passage_starts, lengths) + segment_positions(lengths)]
    )
    texts = pc.binary_join(list_array(lengths_to_offsets(lengths), passage_words), " ")
    passages = pa.StructArray.from_arrays(
        [passage_starts - words.offsets[text_indices], texts], ["start", "text"]
    )
    return list_array(
        lengths_to_offsets(np.bincount(text_indices, minlength=len(words.lengths))),
        passages,
    )


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    indices = np.arange(len(seeds))
    for probe in range(BLOOM_NUM_HASHES):
        bit = ((seeds >> 32) + probe * (seeds & 0xFFFFFFFF)) & (
            64 * len(bloom_filter) - 1
        )
        passed = np.flatnonzero(bloom_filter[bit >> 6] >> (bit & 63) & 1)
        indices, seeds = indices[passed], seeds[passed]
    return indices


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of these seeds, so that most corpus seeds can be dropped before the shuffle."""
    target_bits = 1 << (BLOOM_BITS_PER_SEED * item_seeds.count()).bit_length()
    n_bits = min(max(target_bits, MIN_FILTER_BITS), MAX_FILTER_BITS)
    high = shiftrightunsigned("seed", 32)
    low = col("seed").bitwiseAND(0xFFFFFFFF)
    probes = array(
        *((high + probe * low) % n_bits for probe in range(BLOOM_NUM_HASHES))
    )
    nonzero_blocks = (
        item_seeds.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("place"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.uint64)
    bloom_filter[nonzero_blocks["place"].to_numpy()] = (
        nonzero_blocks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _verify_alignments(aligned: DataFrame, settings: MatchSettings) -> DataFrame:
    """Compare each item with the aligned document words and keep the windows with enough matching words."""
    shift = col("shift")
    item_words = col("item_words")
    matched_positions = col("equal")
    # Carry forward only the words aligned with the item, so the cost per alignment is independent of document length.
    doc_slice = F.slice(
        "words", (greatest(shift, lit(0)) + 1).cast("int"), size(item_words)
    )
    aligned = aligned.select(
        "doc_id",
        "item_id",
        item_words,
        shift,
        explode(array(doc_slice)).alias("covered"),
    )
    overhang = least(shift, lit(0)).cast("int")
    positions = transform(
        item_words,
        lambda word, i: when(word == get("covered", overhang + i), shift + i),
    )
    min_matches_by_length = lit(
        [settings.needed(n_words) for n_words in range(settings.window + 1)]
    )
    min_matches = get(
        min_matches_by_length, least(size(item_words), lit(settings.window))
    )
    windows = zip_with(
        matched_positions,
        F.slice(matched_positions, min_matches, size(matched_positions)),
        lambda first, last: when(last - first < settings.window, array(first, last)),
    )
    endpoints = flatten(array_compact(windows))
    # Single-row generators stop the optimizer from inlining each step into the next and recomputing it for every word.
    compared = aligned.select(
        "doc_id",
        "item_id",
        "item_words",
        explode(array(array_compact(positions))).alias("equal"),
    )
    span = struct(
        array_min(endpoints).alias("first_word"),
        array_max(endpoints).alias("last_word"),
    )
    spans = compared.select("doc_id", "item_id", "equal", inline(array(span))).dropna(
        subset="first_word"
    )
    n_matched = size(
        F.filter(
            matched_positions,
            lambda pos: pos.between(col("first_word"), col("last_word")),
        )
    )
    return spans.select(
        "doc_id",
        "item_id",
        "first_word",
        "last_word",
        n_matched.cast("long").alias("n_matched"),
    )
