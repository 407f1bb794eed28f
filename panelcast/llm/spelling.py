"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

The vocabulary is never collected to the driver. A single edit leaves either the first or the second half of the shorter
word intact, so words are assigned to *blocks* keyed by length and by each half. The words in an oversized block share
that half, so the block is split again on the halves of the remainder. Spark sorts the blocks, and :mod:`edit_scan`
finds the pairs at edit distance 1 within each. The blocking key is stored in the ``list`` column.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from panelcast.llm.edit_scan import SortedWordLists
from panelcast.llm.tables import materialize, texts, sanitize_text
from panelcast.operators.joins import LookupTable, salted_join

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
WORDS_PER_SCAN = 50_000

_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


@dataclass(frozen=True)
class VariantSettings:
    """Thresholds for filtering the vocabulary and identifying spelling variants.

    Attributes:
        min_length, min_count: Minimum length in code points and minimum number of occurrences of a word.
        dominance: Minimum ratio of the preferred spelling's count to the variant's count. Must be greater than 1.
        list_words: Target maximum block size. Larger blocks are split again as long as their words differ in more
            than two positions. Affects only performance.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: int = 2
    list_words: int = 1024

    def __post_init__(self) -> None:
        if self.dominance <= 1 or self.min_length < 1:
            raise ValueError("dominance must be above 1 and min_length at least 1")


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in each row's text, with A-Z lowercased.

    Null texts produce no rows, duplicate rows are all counted, and extra columns are ignored. Each text must fit in a
    single task's memory.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    matches = explode_outer(regexp_extract_all(lowercased, lit(pattern), 0))
    return texts(docs).select("doc_id", matches.alias("word")).dropna(subset="word")


def group_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return one row per distinct ``word`` in ``occurrences`` that meets the minimum length and count.

    Two words are *neighbours* if they differ by the insertion, deletion or substitution of one code point. Output
    columns:

    - ``word``: The word itself.
    - ``form``: Its most frequent neighbour (ties go to the lexicographically smallest) if that neighbour meets the
      ``dominance`` ratio, otherwise null.
    - ``root``: The word reached by following ``form`` transitively.
    - ``n``: Number of occurrences of the word.
    - ``n_near``: Number of neighbours.
    - ``form_n``: Number of occurrences of ``form``.

    Each input row counts as one occurrence. Null words and extra columns are ignored, and empty input gives no rows.
    """
    grouped = occurrences.filter(length("word") >= settings.min_length).groupBy(
        sanitize_text("word").alias("word")
    )
    vocabulary = materialize(
        grouped.agg(count("*").alias("n")).filter(col("n") >= settings.min_count),
        "vocabulary",
    )
    pairs = near_pairs(vocabulary, settings)
    swapped_cols = [
        col(old).alias(new)
        for old, new in zip(("other", "other_n", "word", "n"), pairs.columns)
    ]
    neighbour_stats = (
        pairs.select(inline(array(struct("*"), struct(*swapped_cols))))
        .unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            count_distinct("other").alias("n_near"),
            F.min(
                struct((-zeroifnull("other_n")).alias("rank"), "other", "other_n")
            ).alias("best"),
        )
    )
    form = when(col("best.other_n") >= settings.dominance * col("n"), col("best"))
    forms_df = neighbour_stats.withColumns(
        {"form": form["other"], "form_n": form["other_n"]}
    ).drop("best")
    forms_df = materialize(forms_df, "forms")
    with_roots = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_pairs(
    vocabulary: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return all word pairs at edit distance 1, with the smaller word first. The result may contain duplicates.

    ``vocabulary`` has one row per distinct ``word``, with its count ``n``.
    """

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _rebatch_by_list(batches):
            pairs = SortedWordLists(
                blocks["word"].to_pylist(), blocks["list"].to_numpy()
            ).near_pairs()
            # Drop pairs where both words have ``extra`` set: they are also compared in the blocks for their own length.
            pairs = pairs[:, ~blocks["extra"].to_numpy()[pairs].all(axis=0)]
            columns = [
                blocks[name].take(indices)
                for indices in pairs
                for name in ("word", "n")
            ]
            yield from pa.table(
                columns, names=["word", "n", "other", "other_n"]
            ).to_batches()

    keyed = _assign_blocking_keys(vocabulary, settings.list_words).select(
        "list", "word", "n", "extra"
    )
    n_tasks = max(
        vocabulary.sparkSession.sparkContext.defaultParallelism,
        vocabulary.count() // WORDS_PER_SCAN,
    )
    return (
        keyed.repartition(n_tasks, "list")
        .sortWithinPartitions("list", "word")
        .mapInArrow(find_pairs, _PAIRS_SCHEMA)
    )


def _assign_blocking_keys(vocabulary: DataFrame, list_words: int) -> DataFrame:
    """Replicate each word across blocking keys (``list``) so that any two words at edit distance 1 share a key.

    Each word is emitted with ``extra`` 0 as the shorter word of a pair, and with ``extra`` 1 as the longer. Words in a
    block share their first ``head`` and last ``tail`` code points, and the shorter words have ``open`` code points
    in between.
    """
    head = col("head")
    tail = col("tail")
    middle_len = col("open")
    first_half = shiftright(middle_len, 1)
    second_half = middle_len - shiftright(middle_len, 1)
    halves = [
        (head + first_half, tail, second_half),
        (head, tail + second_half, first_half),
    ]
    splits = array(
        *(
            struct(*half).cast("struct<head: int, tail: int, open: int>")
            for half in halves
        )
    )
    block_key = xxhash64(middle_len, head, left("word", head), right("word", tail))

    pending = vocabulary.select("word", "n", explode(lit([0, 1])).alias("extra"))
    pending = pending.withColumns(
        {"head": lit(0), "tail": lit(0), "open": length("word") - col("extra")}
    )
    finished_dfs = []
    while True:
        keyed = materialize(
            pending.select("word", "n", "extra", inline(splits)).withColumn(
                "list", block_key
            ),
            "lists",
        )
        oversized = LookupTable.of(
            keyed.filter(middle_len > 1)
            .groupBy("list")
            .count()
            .filter(col("count") > list_words)
        )
        if oversized.frame.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, keyed)
        with_counts = oversized.attach(keyed, ["list"], spread_by="word")
        is_oversized = col("count").isNotNull() & (middle_len > 1)
        finished_dfs.append(with_counts.filter(~is_oversized).drop("count"))
        pending = with_counts.filter(is_oversized)


def _rebatch_by_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``list`` into tables of about ``WORDS_PER_SCAN`` rows, never splitting a block."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= WORDS_PER_SCAN:
            table = pa.Table.from_batches(buffered)
            if last_block_start := int(
                np.searchsorted(table["list"].to_numpy(), table["list"][-1].as_py())
            ):
                yield table.slice(0, last_block_start)
                buffered = table.slice(last_block_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a ``form`` by pointer jumping.

    Counts grow geometrically along a chain, so chains are short and acyclic.
    """
    roots = forms_df.dropna(subset="form").select("word", col("form").alias("root"))
    while True:
        joined = materialize(
            salted_join(roots, roots.toDF("root", "next"), ["root"], "word", "left"),
            "roots",
        )
        if joined.dropna(subset="next").isEmpty():
            return roots
        roots = joined.select("word", coalesce("next", "root").alias("root"))
