from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size

import corpus_pipeline
from panelcast.llm.tables import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    make_labelled_corpus,
    generate_text,
)

ITEM_TEXT = generate_text(5000, 30)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs, labels = make_labelled_corpus(spark, range(240))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    spark.createDataFrame([(0, ITEM_TEXT)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    original = generate_text(1000, 300)
    clean = {
        100: original,
        101: generate_text(1001, 80),
        102: generate_text(1002, 20_000),
    }
    low_quality = {
        110: generate_text(1003, 80).upper(),
        111: generate_text(1004, 80).replace(" ", " ## "),
    }
    duplicates = {120: original, 121: replace_words(original, [7, 150], "e")}
    contaminated = {
        130: f"{generate_text(1005, 80)} {replace_words(ITEM_TEXT, [10, 20], 'e')}"
    }
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(clean | low_quality | duplicates | contaminated).items(),
        (101, clean[101]),
        (None, generate_text(1006, 80)),
    ]
    docs = make_documents_df(spark, rows)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs.collect())
    assert ids_by_stage == {
        "quality_rules": [0, 100, 101, 101, 102, 120, 121, 130],
        "quality_classifier": [0, 100, 101, 101, 102, 120, 121, 130],
        "near_dedup": [100, 101, 102, 130],
        "decontamination": [100, 101, 102],
    }
    encoded = corpus_pipeline.encode_tokens(spark, docs, data_dir).collect()
    assert {row.doc_id: row.decoded_sha256 for row in encoded} == {
        doc_id: sha256(text.encode()).hexdigest() for doc_id, text in clean.items()
    }
    assert corpus_pipeline.apply_quality_classifier(
        spark, make_documents_df(spark, low_quality.items()), data_dir
    ).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, data_dir, name, stage):
    assert (
        materialize(
            stage(spark, make_documents_df(spark, []), data_dir), name
        ).collect()
        == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_treat_null_text_as_empty(spark, data_dir, name, stage):
    docs = make_documents_df(spark, enumerate([None, "", None, generate_text(0, 80)]))
    output_ids = sorted(row.doc_id for row in stage(spark, docs, data_dir).collect())
    assert output_ids == [0, 1, 2, 3] or (name, output_ids) == (
        "quality_classifier",
        [3],
    )


def test_end_to_end_run_encodes_high_quality_documents(spark, data_dir):
    encoded = corpus_pipeline.run(spark, data_dir).filter(
        size("ids") == col("n_tokens")
    )
    assert sorted(row.doc_id for row in encoded.collect()) == [
        doc_id for doc_id in range(240) if doc_id % 6 > 1
    ]
