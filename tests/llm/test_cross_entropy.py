from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex

from panelcast.llm import parcels, queries
from panelcast.llm.batches import normalize_texts
from panelcast.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text

END_MARKER = b"<end>"


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


def reference_scores(rows, target_ids, order, prior):
    """Compute leave-one-out scores by retraining the target and background models for each document."""
    texts = pc.utf8_lower(pa.array([text or "" for _, text in rows])).to_pylist()
    tokens = [
        [*regex.findall(r"[\pL\pM\pN]+|[^ \t-\r]", text), END_MARKER] for text in texts
    ]
    vocab_size = len({token for doc_tokens in tokens for token in doc_tokens})

    def extract_ngrams(doc_tokens):
        padded = [END_MARKER, *doc_tokens]
        return [
            [((n, *padded[max(0, pos - n) : pos]), padded[pos]) for n in range(order)]
            for pos in range(1, len(padded))
        ]

    doc_counts = [
        Counter(ngram for ngrams in extract_ngrams(doc_tokens) for ngram in ngrams)
        for doc_tokens in tokens
    ]
    results = []
    for i, (doc_id, _) in enumerate(rows):
        background = [j for j in range(len(rows)) if j != i]
        train_sets = [[j for j in background if rows[j][0] in target_ids], background]
        sizes = [sum(len(tokens[j]) for j in train_set) for train_set in train_sets]
        entropies = []
        for train_set, size in zip(train_sets, sizes):
            ngram_counts = Counter()
            context_counts = Counter()
            scale = sizes[0] / size
            bits = 0.0
            for j in train_set:
                ngram_counts.update(doc_counts[j])
            for (context, _), count in ngram_counts.items():
                context_counts[context] += count
            for ngrams in extract_ngrams(tokens[i]):
                prob = 1 / vocab_size
                for ngram, weight in zip(ngrams, [vocab_size] + [prior] * order):
                    prob = (scale * ngram_counts[ngram] + weight * prob) / (
                        scale * context_counts[ngram[0]] + weight
                    )
                bits -= math.log2(prob)
            entropies.append(bits / len(tokens[i]))
        results.append(
            (
                doc_id,
                doc_id in target_ids,
                len(tokens[i]),
                *entropies,
                entropies[0] - entropies[1],
            )
        )
    return sorted(results)


def test_normalization_keeps_letters_and_digits():
    assert normalize_texts(pa.array(["It’s “Élan”, No.7—ok?"])).to_pylist() == [
        "it s  élan   no 7 ok "
    ]


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (2, 1000), (3, 20_000)])
def test_scores_match_leave_one_out_reference(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(parcels, "FAN_OUT", 16)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(99, 8000, "ba ko"),
        *(generate_text(seed, 80, "ba ko mi") for seed in range(12)),
    ]
    rows = [*enumerate(texts), (14, texts[14])]
    target_ids = {0, 3, 10, 13, 14, 15}
    settings = NgramSettings(order, prior=5.0, block_bytes=block_bytes)
    docs = make_documents_df(spark, [*rows, (None, "no id")])
    scores = cross_entropy_difference(
        docs, ids(spark, [*target_ids, 3, None, *range(1000, 1050)]), settings
    )
    actual = np.array(sorted(map(tuple, scores.collect())), float)
    np.testing.assert_allclose(
        actual,
        np.array(reference_scores(rows, target_ids, order, 5.0), float),
        atol=1e-9,
    )


def test_in_domain_documents_outside_target_score_lowest(spark):
    docs = make_documents_df(
        spark,
        (
            (i, generate_text(i, 200, "ba ko mi" if i % 4 == 0 else "ba tu ra"))
            for i in range(120)
        ),
    )
    scores = (
        cross_entropy_difference(docs, ids(spark, range(0, 60, 4)))
        .where("not in_target")
        .collect()
    )
    assert all((row.score < 0) == (row.doc_id % 4 == 0) for row in scores)


def test_empty_target_and_empty_table(spark):
    scores = cross_entropy_difference(
        make_documents_df(spark, [(1, "a b"), (2, "a c")]), ids(spark, [])
    )
    assert [row.score for row in scores.collect()] == [0, 0]
    assert (
        cross_entropy_difference(
            make_documents_df(spark, []), ids(spark, [1])
        ).collect()
        == []
    )


def test_every_document_gets_a_finite_score(spark, small_tables):
    scores = queries.target_likeness(spark, small_tables).toArrow()
    assert (
        scores.num_rows
        == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    )
    assert np.isfinite(scores["score"]).all()


def test_bad_documents_score_higher_than_held_out_good_documents(spark, medium_tables):
    docs, labels = (
        spark.read.parquet(f"{medium_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scores = cross_entropy_difference(
        docs, labels.where("quality = 1 and doc_id % 2 = 0")
    ).where("not in_target")
    labelled = scores.join(labels, "doc_id").toPandas()
    bad_scores, good_scores = (
        labelled.score[labelled.quality == quality].to_numpy() for quality in (0, 1)
    )
    assert (bad_scores[:, None] > good_scores).mean() > 0.9 and abs(
        good_scores.mean()
    ) < 0.25
