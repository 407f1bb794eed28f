from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import avg, col, when

from panelcast.llm import decision_list, queries, rule_ensemble
from panelcast.llm.lasso import fit_lasso_logistic, sigmoid
from panelcast.llm.sampling import sample_labelled_features
from panelcast.llm.sql import TEXT_COUNTS
from panelcast.llm.tables import read_table
from panelcast.llm.text_stats import FEATURES, RATIOS, Condition, compute_text_stats
from tests.comparison import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labelled_corpus,
    generate_text,
)


def assert_counts_match_sql(verdicts, docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = pa.table(connection.sql(TEXT_COUNTS))
    assert_tables_equal(verdicts.select(*expected.column_names).toArrow(), expected)


def test_counts_match_hand_computed_example(spark):
    row = compute_text_stats(
        make_documents_df(spark, [(1, "a b c\n\n \na b c\nÉ9 #x a b\n \n")]), "doc_id"
    ).first()
    assert (row.n_words, row.n_distinct_words, row.word_chars, row.n_repeat_words) == (
        10,
        5,
        12,
        6,
    )
    assert (
        row.n_lines,
        row.n_dup_lines,
        row.n_symbols,
        row.n_digits,
        row.n_capitals,
    ) == (3, 1, 1, 1, 1)


def test_edge_case_counts_match_sql(spark):
    docs = make_documents_df(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a a a a",
                "a b a b a c",
                generate_text(0, 60_000, "ba ko mi"),
            ]
        ),
    )
    assert_counts_match_sql(decision_list.DecisionList(()).judge(docs), docs)


def test_base_filter_boundary_values(spark):
    unique_words = [f"w{i}" for i in range(50)]
    word_lists = [
        unique_words[:49],
        unique_words,
        ["r"] * 25 + unique_words[:25],
        ["r"] * 26 + unique_words[:25],
    ]
    verdicts = decision_list.DecisionList(()).judge(
        make_documents_df(spark, enumerate(map(" ".join, word_lists)))
    )
    assert [row.kept for row in verdicts.collect()] == [False, True, True, False]


def test_sequential_covering_learns_one_rule_per_defect_type(spark):
    model = decision_list.fit_decision_list(*make_labelled_corpus(spark, range(240)))
    assert 1 < len(model.rules) < 4
    test_docs, _ = make_labelled_corpus(spark, range(1200, 1260))
    filtered_docs = model.keep(test_docs)
    assert filtered_docs.schema == test_docs.schema
    assert [row.doc_id for row in filtered_docs.collect()] == [
        doc_id for doc_id in range(1200, 1260) if doc_id % 6 > 1
    ]
    plan = filtered_docs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array") == 1


def test_sequential_covering_learns_conjunction_and_prunes_noise(spark):
    def make_text(doc_id):
        words = generate_text(doc_id, 80)
        return (words.upper() if doc_id % 2 else words) + (
            " 12345678" * 9 if doc_id % 4 > 1 else ""
        )

    # Bad documents are both uppercase and digit-heavy; every 25th label is flipped to add noise.
    labels = [
        (doc_id, int((doc_id % 4 != 3) != (doc_id % 25 == 0))) for doc_id in range(600)
    ]
    docs = make_documents_df(
        spark, ((doc_id, make_text(doc_id)) for doc_id in range(600))
    )
    model = decision_list.fit_decision_list(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), min_support=5
    )
    assert [len(rule) for rule in model.rules] == [2]
    assert all(row.kept == (row.doc_id % 4 != 3) for row in model.judge(docs).collect())


def test_rejected_by_reports_first_matching_rule(spark):
    model = decision_list.DecisionList(
        ((Condition("n_words", True, 70),), (Condition("n_words", True, 60),))
    )
    docs = make_documents_df(
        spark,
        [
            (None, generate_text(0, 80)),
            (1, generate_text(0, 65)),
            (1, generate_text(0, 60)),
            (2, None),
        ],
    )
    verdicts = [
        (row.doc_id, row.rejected_by, row.kept) for row in model.judge(docs).collect()
    ]
    assert verdicts == [
        (None, "n_words > 70", False),
        (1, "n_words > 60", False),
        (1, None, True),
        (2, None, False),
    ]


def test_sample_is_bounded_and_uses_only_valid_labels(spark):
    docs, labels = make_labelled_corpus(spark, range(100))
    sample = sample_labelled_features(docs, labels, 10).collect()
    assert len(sample) == 10
    assert (
        sample
        == sample_labelled_features(
            docs.union(docs).repartition(3), labels.repartition(5), 10
        ).collect()
    )
    dirty_labels = spark.createDataFrame(
        [(1, 1), (1, 0), (2, None), (3, 7), (None, 1), (4, 1), (999, 1)], labels.schema
    )
    assert [
        (row.doc_id, row.good)
        for row in sample_labelled_features(docs, dirty_labels, 10).collect()
    ] == [(1, False), (4, True)]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    inputs = rng.random((30, 3000)) < 0.4
    labels = (
        rng.random(3000) < sigmoid(3.0 * inputs[4] - 2.0 * inputs[9] - 0.5)
    ).astype(float)
    intercept, weights = fit_lasso_logistic(inputs, labels, penalty=0.02)
    gradients = inputs @ (sigmoid(intercept + weights @ inputs) - labels) / 3000
    assert np.flatnonzero(weights).tolist() == [4, 9]
    assert gradients[[4, 9]] == pytest.approx([-0.02, 0.02], abs=1e-3)
    assert np.abs(gradients).max() < 0.021


def test_compiled_rules_capture_feature_interaction_on_held_out_rows(spark):
    features = np.random.default_rng(1).random((3000, len(FEATURES)))
    is_good = ~((features[:, 1] > 0.6) & (features[:, 3] <= 0.5))
    model = rule_ensemble.fit_from_features(
        features[:2000], is_good[:2000].astype(float), rule_ensemble.EnsembleSettings()
    )
    assert len(model.rules) < 15
    assert {condition.feature for condition in model.rules[0][0]} == {
        FEATURES[1],
        FEATURES[3],
    }
    scores = (
        spark.createDataFrame(features[2000:].tolist(), list(FEATURES))
        .select(model.probability())
        .collect()
    )
    assert np.mean((np.ravel(scores) >= 0.7) == is_good[2000:]) > 0.99


def test_ensemble_scores_every_edge_case_row(spark):
    model = rule_ensemble.fit(*make_labelled_corpus(spark, range(240)))
    test_docs, _ = make_labelled_corpus(spark, range(1200, 1260))
    assert (
        model.keep(test_docs).collect() == test_docs.filter("doc_id % 6 > 1").collect()
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    scores = model.score(make_documents_df(spark, rows)).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in rows]
    assert (
        all(0 <= row.score <= 1 for row in scores)
        and scores[0].score == scores[1].score
    )


def test_models_fit_on_empty_data_reject_nothing(spark):
    empty_corpus = make_labelled_corpus(spark, range(0))
    rule_list = decision_list.fit_decision_list(*empty_corpus)
    ensemble = rule_ensemble.fit(*empty_corpus)
    assert (
        rule_list.judge(empty_corpus[0]).collect()
        == ensemble.score(empty_corpus[0]).collect()
        == []
    )
    assert (
        ensemble.keep(
            rule_list.keep(make_documents_df(spark, [(1, generate_text(1, 60))]))
        ).count()
        == 1
    )


def test_verdict_counts_and_accuracy_on_fixture_tables(spark, medium_tables):
    verdicts = queries.quality_verdicts(spark, medium_tables)
    assert_counts_match_sql(verdicts, read_table(spark, medium_tables, "documents"))
    labelled = verdicts.filter("not base_failed").join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    assert (
        labelled.agg(avg((col("kept") == (col("quality") == 1)).cast("int"))).first()[0]
        > 0.98
    )


def test_held_out_recall_on_fixture_tables(spark, medium_tables):
    scores = queries.quality_scores(spark, medium_tables).filter("held_out")
    held_out = scores.join(read_table(spark, medium_tables, "labels"), "doc_id")
    recalls = (
        held_out.groupBy("quality")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.9 for _, recall in recalls)


def reference_statistics(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    chars = "".join(words)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    char_classes = {
        "n_non_letters": r"\PL",
        "n_capitals": r"\p{Lu}",
        "n_digits": r"\pN",
        "n_symbols": "[#*$%&|<>]",
    }
    counts = {
        name: len(regex.findall(pattern, chars))
        for name, pattern in char_classes.items()
    } | {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": len(chars),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }
    return counts | {
        name: counts[numerator] / max(counts[denominator], 1)
        for name, (numerator, denominator) in RATIOS.items()
    }


def satisfies_rule(stats, rule):
    return all(
        (stats[condition.feature] > condition.threshold) == condition.above
        for condition in rule
    )


def test_verdicts_and_scores_match_python_reference(spark, medium_tables):
    rules = queries.quality_rules(spark, medium_tables).rules
    model = queries.quality_model(spark, medium_tables)
    results = queries.quality_verdicts(spark, medium_tables).join(
        queries.quality_scores(spark, medium_tables), "doc_id"
    )
    docs = read_table(spark, medium_tables, "documents")
    rows = results.join(docs, "doc_id").collect()
    assert rules and model.rules and len(rows) == docs.count()
    for row in rows:
        stats = reference_statistics(row.text)
        assert all(
            row[name] == stats[name] for name in stats.keys() & row.asDict().keys()
        )
        passes_base_filter = (
            stats["n_words"] >= 50 and 2 * stats["n_repeat_words"] <= stats["n_words"]
        )
        assert row.kept == (
            passes_base_filter
            and not any(satisfies_rule(stats, rule) for rule in rules)
        )
        log_odds = model.intercept + sum(
            weight for rule, weight in model.rules if satisfies_rule(stats, rule)
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_grow_rule_matches_exhaustive_threshold_search(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(1, 20, (400, len(FEATURES))).astype(float)
    is_bad = ((features[:, 2] > 12) & (features[:, 5] <= 9)) ^ (rng.random(400) < 0.05)
    examples = spark.createDataFrame(
        pa.table({"good": ~is_bad, **dict(zip(FEATURES, features.T))})
    )
    covered, rule = np.ones(400, bool), decision_list._grow_rule(
        examples, max_conditions=2
    )
    for condition in rule:
        candidates = [
            covered & ((column > threshold) == above)
            for column in features.T
            for threshold in range(20)
            for above in (0, 1)
        ]
        candidates = [mask for mask in candidates if is_bad[mask].any()]
        gains = [
            is_bad[mask].sum() * np.log2(is_bad[mask].mean() / is_bad[covered].mean())
            for mask in candidates
        ]
        covered = covered & (
            (features[:, FEATURES.index(condition.feature)] > condition.threshold)
            == condition.above
        )
        assert (covered == candidates[np.argmax(gains)]).all()
    assert len(rule) == 2


def test_held_out_labels_do_not_affect_scores(spark, small_tables, tmp_path):
    flipped = when(queries.in_fold(2, 4), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, small_tables, "labels").withColumn(
        "quality", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_tables, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected, actual = (
        queries.quality_scores(spark, data_dir).collect()
        for data_dir in (small_tables, str(tmp_path))
    )
    assert sorted(expected) == sorted(actual)
