from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from panelcast.llm import language, queries
from panelcast.llm.byte_network import ByteNetwork
from panelcast.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"forth": "abc def ghi", "back": "cba fed ihg"}
FAST_SETTINGS = language.NetworkSettings(steps=80, max_examples=40)


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (generate_text(seed, 60, SYLLABLES[lang]), lang)
        for lang, n in (("forth", 200), ("back", 5))
        for seed in range(n)
    ]
    return make_labelled_df(
        spark, [*rows, (None, "silent"), ("123", "digits"), ("words", None)]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = ByteNetwork.untrained((2, 3), 4, 3, seed=0)
    network = ByteNetwork(
        tuple(bank.astype(float) for bank in untrained.filters),
        untrained.dense.astype(float),
        np.zeros(3),
    )
    windows = rng.integers(97, 104, (6, 12), dtype=np.uint8)
    labels = np.arange(6) % 3

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weight, gradient in zip(network.weights, network.gradients(windows, labels)):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=weight.shape)
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_windows_overlap_and_cover_the_whole_text():
    settings = language.NetworkSettings(window=6, widths=(3,))
    windows, text_indices = language.extract_windows(
        pa.array(["ABCDEFGH,1k", "", "uvwxyz"]), settings
    )
    assert [bytes(window) for window in windows] == [
        b"abcdef",
        b"efgh  ",
        b"  k   ",
        b"      ",
        b"uvwxyz",
    ]
    assert text_indices.tolist() == [0, 0, 0, 1, 2]


def test_identify_uses_full_text_and_returns_undetermined_without_letters(
    spark, examples
):
    model = language.train(examples, FAST_SETTINGS)
    assert model.languages == ("back", "forth")
    mostly_back = generate_text(900, 2000, SYLLABLES["forth"]) + generate_text(
        901, 30_000, SYLLABLES["back"]
    )
    rows = [
        (None, generate_text(902, 5, SYLLABLES["forth"]).upper()),
        (1, mostly_back),
        (1, "12 ?! ½"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    predictions = model.identify(make_documents_df(spark, rows)).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [row.lang_pred for row in predictions[:6]] == [
        "forth",
        "back",
        "und",
        "und",
        "und",
        "und",
    ]
    assert all(row.lang_pred != "und" for row in predictions[6:])
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_windows_are_sampled_uniformly():
    settings = language.NetworkSettings(window=2, widths=(1,))
    text = "aabbccddeeffgghhiijj"
    sampled = language.sample_windows(
        pa.array([text] * 10), np.full(10, 3), np.arange(10) / 10 + 0.05, settings
    )
    assert Counter(b"".join(sampled.to_pylist()).decode()) == Counter(text * 3)
    all_windows = language.sample_windows(
        pa.array([text]), np.array([99]), np.array([0.9]), settings
    )
    assert all_windows.to_pylist() == [text.encode()]


def test_training_learns_from_the_end_of_long_texts(spark):
    rows = [
        (
            generate_text(0, 1500, "mno pqr") + generate_text(1, 200, SYLLABLES[lang]),
            lang,
        )
        for lang in SYLLABLES
    ]
    model = language.train(make_labelled_df(spark, rows), FAST_SETTINGS)
    predictions = model.identify(
        make_documents_df(
            spark, [(0, generate_text(2, 50, SYLLABLES[lang])) for lang in SYLLABLES]
        )
    ).collect()
    assert [row.lang_pred for row in predictions] == list(SYLLABLES) and all(
        row.score > 0.9 for row in predictions
    )


def test_predictions_match_reference_convolution(spark, examples):
    model = language.train(examples, FAST_SETTINGS)
    network = model.network
    window_size = FAST_SETTINGS.window

    def reference_probabilities(text):
        data = re.sub(rb"[^a-z]", b" ", text.lower().encode())
        votes = 0
        for start in range(0, max(len(data) - 4, 1), window_size - 4):
            window = data[start : start + window_size].ljust(window_size)
            pooled = [
                np.max(
                    [
                        sum(
                            bank[offset, window[pos + offset]]
                            for offset in range(len(bank))
                        )
                        for pos in positions
                    ],
                    axis=0,
                )
                for bank in network.filters
                for positions in [range(window_size - len(bank) + 1)]
            ]
            exp_logits = np.exp(
                (
                    np.maximum(np.concatenate(pooled), 0) @ network.dense + network.bias
                ).astype(float)
            )
            votes += (
                exp_logits / exp_logits.sum() * (1 + window_size - window.count(b" "))
            )
        return votes / votes.sum()

    texts = [generate_text(i, 1 + 9 * i, "abc fed ghi cba") for i in range(8)]
    for text, row in zip(
        texts, model.identify(make_documents_df(spark, enumerate(texts))).collect()
    ):
        probs = reference_probabilities(text)
        assert (row.lang_pred, row.score) == (
            model.languages[probs.argmax()],
            pytest.approx(probs.max(), abs=1e-4),
        )


def test_held_out_labels_do_not_affect_predictions(spark, small_tables, tmp_path):
    relabelled = when(queries.in_fold(1, 3), "other").otherwise(col("lang"))
    docs = read_table(spark, small_tables, "documents").withColumn("lang", relabelled)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected, actual = (
        queries.document_languages(spark, data_dir).collect()
        for data_dir in (small_tables, str(tmp_path))
    )
    assert sorted(expected) == sorted(actual)


def test_training_does_not_depend_on_row_order(examples):
    first, second = (
        language.train(df, FAST_SETTINGS) for df in (examples, examples.repartition(5))
    )
    assert all(map(np.array_equal, first.network.weights, second.network.weights))


def test_empty_training_set_and_empty_input(spark):
    model = language.train(make_labelled_df(spark, []))
    assert [
        tuple(row)
        for row in model.identify(make_documents_df(spark, [(1, "words")])).collect()
    ] == [(1, "und", 0.0)]
    assert model.identify(make_documents_df(spark, [])).collect() == []


def test_held_out_recall_on_fixture_tables(spark, medium_tables):
    predictions = queries.document_languages(spark, medium_tables).filter("held_out")
    held_out = predictions.join(read_table(spark, medium_tables, "documents"), "doc_id")
    recalls = (
        held_out.groupBy("lang")
        .agg(avg((col("lang") == col("lang_pred")).cast("int")))
        .collect()
    )
    assert len(recalls) == 4 and all(recall > 0.95 for _, recall in recalls)
