"""Document-level text statistics as native Spark expressions, and threshold conditions on them."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from panelcast.llm.tables import sanitize_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Ratio name -> (numerator, denominator). A ratio is 0 when its denominator is 0.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}
FEATURES = ("n_words", *RATIOS)


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above`` is set, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def all_of(conditions: Sequence[Condition]) -> Column:
    return reduce(
        operator.and_, (condition.column() for condition in conditions), lit(True)
    )


def format_conditions(conditions: Sequence[Condition]) -> str:
    return " and ".join(map(str, conditions))


def compute_text_stats(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute the counts below and the ``RATIOS`` for each row, keeping ``passthrough_cols`` in the ``row`` struct.

    * ``n_words``, ``n_distinct_words`` and ``word_chars``, the number of code points in words;
    * ``n_non_letters``, ``n_capitals``, ``n_digits`` and ``n_symbols``, counted over those code points;
    * ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line;
    * ``n_repeat_words``, the words covered by a word trigram that occurs more than once in the text.

    All values are 0 for null or blank text. Requires no shuffle and takes O(n log n) time for a text of n words.
    """
    words, word_chars, lines, non_letters = (
        col(name) for name in ("words", "letters", "lines", "others")
    )
    tokenized_df = (
        docs.select(
            struct(*passthrough_cols).alias("row"), sanitize_text().alias("text")
        )
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("letters", concat_ws("", words))
        .withColumn("others", regexp_replace(word_chars, r"\p{L}+", ""))
        .withColumn("windows", _sorted_windows(words))
    )
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(word_chars),
        "n_non_letters": length(non_letters),
        "n_capitals": length(regexp_replace(word_chars, r"\P{Lu}+", "")),
        "n_digits": regexp_count(non_letters, lit(r"\p{N}")),
        "n_symbols": regexp_count(non_letters, lit(SYMBOL_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    # A single-row generator stops the optimizer from inlining these expressions into every downstream filter and rule.
    count_cols = inline(
        array(
            struct(*(count.cast("long").alias(name) for name, count in counts.items()))
        )
    )
    ratios = {
        name: col(num) / greatest(col(denom), lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return tokenized_df.select("row", count_cols).withColumns(ratios)


def _sorted_windows(words: Column) -> Column:
    """Return each sliding window as a struct of its words and start index, sorted so that duplicates are adjacent."""
    n_windows = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    shifted = [F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WINDOW)]
    return sort_array(
        arrays_zip(*shifted, F.slice(sequence(lit(0), n_windows), 1, n_windows))
    )


def _count_repeated_words(windows: Column) -> Column:
    def get_starts_if_equal(left: Column, right: Column) -> Column:
        is_equal = reduce(
            operator.and_,
            (left[str(i)] == right[str(i)] for i in reversed(range(REPEAT_WINDOW))),
        )
        return when(
            is_equal, array(left[str(REPEAT_WINDOW)], right[str(REPEAT_WINDOW)])
        )

    start_pairs = zip_with(
        windows, F.slice(windows, 2, size(windows)), get_starts_if_equal
    )
    starts = array_distinct(flatten(array_compact(start_pairs)))
    positions = transform(
        starts,
        lambda start: array(*(start + offset for offset in range(REPEAT_WINDOW))),
    )
    return size(array_distinct(flatten(positions)))
