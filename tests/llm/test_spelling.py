"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries, spelling
from panelcast.llm.edit_scan import SortedWordLists
from panelcast.llm.spelling import (
    VariantSettings,
    group_variants,
    extract_word_occurrences,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def extract_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-z\u00c0-\u00ff]+", text or "")
    ]


def reference_variants(words, min_length=5, min_count=3):
    """Compute the expected ``group_variants`` rows by enumerating every single-character edit of each word."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet, neighbors = {"", *"".join(counts)}, {}
    for word in counts:
        edit_ops = product(range(len(word) + 1), alphabet, (0, 1))
        edits = (
            word[:pos] + inserted + word[pos + n_deleted :]
            for pos, inserted, n_deleted in edit_ops
        )
        neighbors[word] = {edit for edit in edits if edit in counts} - {word}
    top_neighbor = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
        if candidates
    }
    forms = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


def generate_words(seed, count, letters="abé🍵"):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(count)}
    )


@pytest.mark.parametrize("letters", ["a", "ab", "abé🍵"])
def test_near_pairs_match_brute_force_edit_distance(letters):
    word_lists = [
        generate_words(seed, count, letters) for seed, count in enumerate((200, 1, 100))
    ]
    list_ids, words = zip(
        *(
            (list_id, word)
            for list_id, word_list in enumerate(word_lists)
            for word in word_list
        )
    )
    expected = [
        (i, j)
        for i, j in combinations(range(len(words)), 2)
        if list_ids[i] == list_ids[j] and edit_distance(words[i], words[j]) == 1
    ]
    assert (
        sorted(
            map(
                tuple,
                SortedWordLists(words, np.array(list_ids)).near_pairs().T.tolist(),
            )
        )
        == expected
    )


def test_scan_skips_shared_prefixes_and_prunes_non_matching_ranges():
    def measure_rows_per_word(prefix):
        words = [prefix + "".join(letters) for letters in product("abcd", repeat=6)]
        word_lists = SortedWordLists(words, np.zeros(len(words)))
        assert word_lists.near_pairs().shape == (2, len(words) * 6 * 3 // 2)
        return word_lists.n_rows_filled / len(words)

    assert measure_rows_per_word("") == measure_rows_per_word("x" * 50) < 200


@pytest.mark.parametrize(
    "list_words", [1024, 4], ids=["halves", "dealt again and again"]
)
def test_group_variants_matches_brute_force(
    spark, nothing_is_small, monkeypatch, list_words
):
    monkeypatch.setattr(spelling, "WORDS_PER_SCAN", 300)
    rng = random.Random(0)
    words = [
        word for word in generate_words(0, 1500) for _ in range(2 ** rng.randint(0, 5))
    ]
    words_df = with_conflicting_columns(
        spark.createDataFrame([(word,) for word in [*words, None, ""]], "word string")
    )
    actual = group_variants(
        words_df, VariantSettings(min_length=1, min_count=2, list_words=list_words)
    ).collect()
    assert sorted(map(tuple, actual)) == reference_variants(words, 1, 2)
    assert any(row.form and row.root != row.form for row in actual)


def test_common_prefix_does_not_skew_blocking_keys(spark):
    words = [
        ("sameopening" + "".join(letters), 3) for letters in product("abcdef", repeat=5)
    ]
    keyed_df = spelling._assign_blocking_keys(
        spark.createDataFrame(words, "word string, n long"), list_words=100
    )
    assert keyed_df.groupBy("list").count().agg(F.max("count")).first()[0] <= 100


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        "Colour colour,COLOUR 4colour colour×x color color-color colour colour",
        "a" * 2999 + "b ",
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[-1])]
    actual = group_variants(
        extract_word_occurrences(make_documents_df(spark, rows))
    ).collect()
    assert sorted(map(tuple, actual)) == reference_variants(
        [word for _, text in rows for word in extract_words(text)]
    )
    assert ("color", "colour", "colour", 3, 1, 6) in actual
    assert (
        group_variants(extract_word_occurrences(make_documents_df(spark, []))).collect()
        == []
    )


def test_spelling_variants_query_matches_brute_force(spark, medium_tables):
    texts = pq.read_table(f"{medium_tables}/documents.parquet")["text"].to_pylist()
    actual = queries.spelling_variants(spark, medium_tables).collect()
    assert sorted(map(tuple, actual)) == reference_variants(
        [word for text in texts for word in extract_words(text)]
    )
