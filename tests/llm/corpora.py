"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row words part block grove seed score kept n_words text_key tie_break weight lot speaker payload".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One TWO",
    "  leading and trailing  \n\n",
    "no break spaces \x1c\x1d\x85 and \x00 controls",
    "ÉCOLE école école ́ ΟΔΟΣ İstanbul ǅ 漢字かな 👩‍👩‍👧 🇳🇿",
    "it's they'LL 'd 12345 ½ ²³ 3.14 #*$%&|<> <|endoftext|> a<|startoftext|>b",
    "a" * 3000,
    "la " * 2000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko mi ra tu len sho vi da pel nu ge"
) -> str:
    """Generate lines of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, n_words, 12)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the words at ``positions`` with unique tokens that start with ``prefix``."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}x{position}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that could collide with internal names."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def make_labelled_corpus(
    spark: SparkSession, doc_ids: range
) -> tuple[DataFrame, DataFrame]:
    """Create documents and quality labels: one in six has symbol noise, one in six is uppercase, the rest are clean."""
    corruptions = {0: lambda text: text.replace(" ", " ## "), 1: str.upper}
    rows = [
        (
            doc_id,
            corruptions.get(doc_id % 6, str)(generate_text(doc_id, 60 + doc_id % 50)),
        )
        for doc_id in doc_ids
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 6 > 1)) for doc_id in doc_ids],
        "doc_id long, quality int",
    )
    return make_documents_df(spark, rows), labels_df
