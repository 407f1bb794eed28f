from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.llm import graphs, near_duplicates, queries
from panelcast.llm.lsh_forest import ForestSettings
from panelcast.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_duplicate_groups,
)
from panelcast.llm.shingles import ExactShingleSets, hash_shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_duplicate_groups(rows, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
            and right_id not in groups[left_id]
        ):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    )


def make_edge_case_corpus():
    """Build a shuffled corpus of hard cases for near-duplicate detection.

    It contains edge-case texts, a transitive chain of near duplicates, a large cluster with variants
    on both sides of the similarity threshold, and texts that share boilerplate.
    """
    rng = random.Random(0)
    cluster_base = generate_text(1, 100)
    chain_base = generate_text(2, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two",
        generate_text(3, 20_000),
        replace_words(generate_text(3, 20_000), range(0, 20_000, 90), "l"),
    ]
    texts += [
        replace_words(chain_base, range(0, 6 * step, 2), "c") for step in range(12)
    ]
    texts += [
        replace_words(
            cluster_base, rng.sample(range(100), rng.randint(0, 9)), "abc"[i % 3]
        )
        for i in range(250)
    ]
    texts += [
        generate_text(4, 40) + " " + generate_text(100 + i, rng.randint(3, 30))
        for i in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_sets_match_brute_force(width):
    texts = [text or "" for _, text in make_edge_case_corpus()[:60]]
    expected_sets = [shingle_set(text, width) for text in texts]
    exact_sets = ExactShingleSets.of(pa.array(texts), width)
    assert (
        exact_sets.sizes.tolist()
        == [*map(len, hash_shingle_sets(pa.array(texts), width))]
        == [*map(len, expected_sets)]
    )
    assert exact_sets.paired_overlaps().tolist() == [
        len(left & right) for left, right in zip(expected_sets, expected_sets[30:])
    ]
    left_mask = np.arange(60) < 20
    assert exact_sets.overlaps(left_mask, ~left_mask).tolist() == [
        [len(left & right) for right in expected_sets[20:]]
        for left in expected_sets[:20]
    ]


def test_neighbours_include_pairs_at_threshold_and_exclude_unrelated_sets(
    spark, nothing_is_small
):
    forest = ForestSettings()
    hashes = np.random.default_rng(0).integers(2**63, size=(1000, 50), dtype=np.uint64)
    signatures = forest.signatures(
        [subset for row in hashes for subset in (row[:45], row[5:])]
    )
    neighbours = forest.neighbours(
        spark.createDataFrame(enumerate(signatures), "doc_id long, signature binary")
    ).collect()
    assert {frozenset(row[:2]) for row in neighbours} == {
        frozenset((i, i + 1)) for i in range(0, 2000, 2)
    }
    assert len(neighbours) == pytest.approx(
        1000 * forest.trees * 0.8**forest.min_depth, rel=0.05
    )
    assert {row.depth for row in neighbours} == set(range(5, 14))
    assert forest.miss_probability(0.8) < 1e-5


def test_region_spanning_multiple_tasks_forms_one_connected_component(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", 200)
    signatures = spark.createDataFrame(
        [(doc_id, b"same label") for doc_id in range(300)],
        "doc_id long, signature binary",
    )
    neighbours = ForestSettings(trees=1).neighbours(signatures)
    assert neighbours.count() < 320
    assert sorted(map(tuple, graphs.components(neighbours).collect())) == [
        (doc_id, 0) for doc_id in range(1, 300)
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(),
        SimilaritySettings(2, block_bytes=20_000, block_docs=20),
        SimilaritySettings(2, neighbours=0, block_docs=100),
    ],
    ids=["default", "small tiles", "regions alone"],
)
def test_duplicate_groups_match_brute_force(spark, similarity):
    rows = make_edge_case_corpus()
    actual = find_duplicate_groups(make_documents_df(spark, rows), similarity).collect()
    assert sorted(map(tuple, actual)) == reference_duplicate_groups(
        rows, similarity.shingle_words
    )


def make_boilerplate_texts(count):
    """Build texts from 20 of 40 shared phrases each, so that all are similar but none are near duplicates."""
    rng = random.Random(0)
    phrases = [generate_text(seed, 8) for seed in range(40)]
    return [" ".join(rng.sample(phrases, 20)) for _ in range(count)]


def test_regions_split_only_when_over_capacity_excluding_known_group(spark):
    forest = ForestSettings(trees=4, min_depth=2, capacity=30)
    shingle_sets = hash_shingle_sets(pa.array(make_boilerplate_texts(400)), 2)
    rows = [
        (i, i, signature) for i, signature in enumerate(forest.signatures(shingle_sets))
    ]
    rows += [(1000 + i, 1000 + max(i - 90, 0), b"%016d" % i) for i in range(100)]
    rows += [(2000 + i, 2000 + i, b"the same in full") for i in range(100)]
    regions = forest.regions(
        spark.createDataFrame(rows, "doc_id long, part long, signature binary")
    )
    sizes = (
        regions.groupBy("region", "n_main")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("lowest"))
        .collect()
    )
    assert max(row.n - row.n_main for row in sizes) <= 30
    assert {(row.n, row.n_main) for row in sizes if row.lowest == 1000} >= {(100, 91)}
    assert sum(row.n for row in sizes if row.lowest >= 2000) == 4 * 100


def test_finds_near_duplicates_at_deeper_levels_without_shuffling_boilerplate_texts(
    spark, monkeypatch, caplog
):
    pages = make_boilerplate_texts(3000)
    captured_tiles = []
    original_tiles = near_duplicates._tiles
    near_copies = [replace_words(page, range(5, 160, 30), "e") for page in pages[:100]]
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args))
        or captured_tiles[-1],
    )
    with caplog.at_level("INFO", "panelcast.llm"):
        similarity = SimilaritySettings(
            2, forest=ForestSettings(capacity=32), neighbours=0
        )
        duplicates = find_duplicate_groups(
            make_documents_df(spark, enumerate(pages + near_copies)), similarity
        ).filter("not kept")
    assert {row.doc_id: row.component_id for row in duplicates.collect()} == {
        3000 + i: i for i in range(100)
    }
    assert caplog.records[-1].args[0] > ForestSettings.min_depth
    assert {row.doc_id for row in captured_tiles[0].collect()} == {
        *range(100),
        *range(3000, 3100),
    }


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d"),
        (2, "a b c d e"),
        (2, "a b c d e"),
        (7, "p q r"),
        (8, "p q r s"),
        (None, "no id"),
    ]
    docs = make_documents_df(
        spark, [*rows, (10, None), (11, None), (12, "one text"), (12, "another")]
    )
    deduplicated = drop_near_duplicates(docs, SimilaritySettings(shingle_words=1))
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 7, 8, 10, 11, 12]


def test_empty_table_has_no_groups(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_duplicate_groups_match_brute_force_on_fixture_tables(spark, small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet").to_pydict()
    actual = queries.word_pair_duplicates(spark, small_tables).collect()
    assert sorted(map(tuple, actual)) == reference_duplicate_groups(
        zip(table["doc_id"], table["text"]), 2
    )
