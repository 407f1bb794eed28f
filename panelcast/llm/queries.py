"""Predefined corpus queries over a data directory. Each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from panelcast.errors import InputError
from panelcast.llm import (
    byte_bpe,
    canonical_urls,
    capture_index,
    chat,
    collocations,
    cross_entropy,
    decision_list,
    decontamination,
    language,
    near_duplicates,
    rule_ensemble,
    spelling,
    token_store,
    url_filter,
    warc,
)
from panelcast.llm.tables import read_documents, read_table
from panelcast.workspace import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2
PHRASES_PER_LANGUAGE = 2000

# Allowlist and blocklist of the crawl policy. Each entry is a host followed by a path prefix.
ALLOWED_SITES = ("org/", "com/fr/")
BLOCKED_SITES = ("example.org/es/", "example.org/en/1", "com/de/")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row belongs to ``fold``. Uses the CRC32 of ``doc_id`` so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def stored_token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, read them back, and return each one's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens")
    tokenizer = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer,
        END_OF_DOCUMENT,
        by_word=True,
    )
    tokens_df = token_store.read_tokens(spark, path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation as a training example from each participant's perspective."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def quality_model(spark: SparkSession, data_dir: str) -> rule_ensemble.RuleEnsemble:
    """Fit the rule ensemble on a data directory, holding out a quarter of the labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(2, 4))
    return rule_ensemble.fit(read_documents(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it is in the holdout set."""
    scores = quality_model(spark, data_dir).score(read_documents(spark, data_dir))
    predicted = (col("score") >= rule_ensemble.KEEP_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and index WARC archives, then return each page's record and its position in its URL's capture history."""
    crawl_dir = create_scratch_folder(spark, "crawl")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{crawl_dir}/archives")
    capture_index.build_index(spark, f"{crawl_dir}/archives", f"{crawl_dir}/index")
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    history_cols = ["url_key", "captured_at", "position", "capture_number"]
    return capture_index.read_capture_histories(spark, f"{crawl_dir}/index").select(
        *record_cols, *history_cols
    )


def word_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 80% of their word bigrams."""
    settings = near_duplicates.SimilaritySettings(shingle_words=2)
    return near_duplicates.find_duplicate_groups(
        read_documents(spark, data_dir), settings
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it is in the third held out of training."""
    model = language.train(
        read_table(spark, data_dir, "documents").filter(~in_fold(1, 3))
    )
    predictions = model.identify(read_documents(spark, data_dir))
    return predictions.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "lang_pred", "score"
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the cross-entropy difference between the documents labelled good and the whole corpus."""
    target = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    return cross_entropy.cross_entropy_difference(
        read_table(spark, data_dir, "documents"), target
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, and where."""
    return decontamination.flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> decision_list.DecisionList:
    """Fit a decision list to the labels in a data directory."""
    return decision_list.fit_decision_list(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the quality rules, and which learned rule rejects it."""
    results_df = quality_rules(spark, data_dir).judge(read_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def round_trip_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        tokenizer_file(BYTE_RANKS, tokenizer_dir)
    )
    return byte_bpe.round_trip(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", *digest_columns()
    )


def digest_columns() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of a round trip's ``ids`` and ``decoded`` text."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed by the longest matching site rule, falling back to the page blocklist.

    Site rules match the raw URL. The page blocklist matches the canonical URL, so it also catches equivalent forms.
    """
    page_filter = url_filter.UrlFilter(
        url_filter.unwanted_page_rules(), canonical=canonical_urls.resolved
    )
    site_filter = url_filter.UrlFilter(
        url_filter.build_site_rules(ALLOWED_SITES, BLOCKED_SITES), otherwise=page_filter
    )
    return site_filter.judge(read_table(spark, data_dir, "pages"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the more frequent spelling that it is a variant of, if any."""
    return spelling.group_variants(
        spelling.extract_word_occurrences(read_documents(spark, data_dir))
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 strongest collocations of two to four words in each language."""
    return collocations.find_collocations(
        read_documents(spark, data_dir), top=PHRASES_PER_LANGUAGE
    )
