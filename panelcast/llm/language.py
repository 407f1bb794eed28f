"""Language identification with a convolutional network over fixed-length byte windows.

Each text is split into overlapping windows that cover all of it. The network is trained on windows sampled from the
full texts of a bounded sample of rows, and is shipped in the task closure. A text's prediction is the average over all
its windows, weighted by letter count. Extra columns are ignored, and each text must fit in a task's memory.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, lit

from panelcast.errors import InputError
from panelcast.llm.batches import (
    binary_array,
    to_offsets_and_bytes,
    normalize_texts,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    split_batches,
)
from panelcast.llm.byte_network import WINDOWS_PER_STEP, ByteNetwork
from panelcast.llm.sampling import OVERSAMPLE_FACTOR, hash_uniform
from panelcast.llm.tables import texts, sanitize_text
from panelcast.operators.joins import LookupTable
from panelcast.operators.ranking import top_n_per_group

UNDETERMINED_LANG = "und"
SPACE = ord(" ")
LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        max_examples: Maximum number of labelled documents to sample, split equally across languages.
        window: Window size in bytes.
        widths, filters: Convolution filter widths, and the number of filters per width.
    """

    max_examples: int = 12_000
    window: int = 96
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    steps: int = 400
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteNetwork
    settings: NetworkSettings

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for every row, regardless of its id.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        """

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                probs = (
                    self._chances(batch["text"])
                    * batch["has_letter"].to_numpy(zero_copy_only=False)[:, None]
                )
                probs = np.pad(probs, ((0, 0), (1, 0)))
                predictions = pa.array([UNDETERMINED_LANG, *self.languages]).take(
                    probs.argmax(axis=1)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": predictions,
                        "score": probs.max(axis=1),
                    }
                )

        texts_df = texts(docs).withColumn(
            "has_letter", col("text").rlike(LETTER_PATTERN)
        )
        return texts_df.mapInArrow(
            predict_batches, "doc_id long, lang_pred string, score double"
        )

    def _chances(self, text_array: pa.Array) -> np.ndarray:
        scores = np.zeros((len(text_array), len(self.languages)))
        if self.languages:
            windows, text_indices = extract_windows(text_array, self.settings)
            weights = 1 + np.count_nonzero(windows != SPACE, axis=1)
            np.add.at(
                scores,
                text_indices,
                self.network.probabilities(windows) * weights[:, None],
            )
        return scores / scores.sum(axis=1, keepdims=True)


def train(
    labelled_df: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> LanguageModel:
    """Train on the rows of ``labelled_df`` that have a non-null ``lang`` and at least one letter in ``text``."""
    sample = _balanced_sample(labelled_df, settings)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    languages = tuple(labels.dictionary.to_pylist())
    network = ByteNetwork.untrained(
        settings.widths, settings.filters, len(languages), settings.seed
    )
    if languages:
        offsets, data = to_offsets_and_bytes(sample["windows"].combine_chunks())
        windows = data.reshape(-1, settings.window)
        text_indices = segment_ids(np.diff(offsets) // settings.window)
        network.train(
            windows,
            labels.indices.to_numpy()[text_indices],
            settings.steps,
            settings.rate,
            settings.seed,
        )
    return LanguageModel(languages, network, settings)


def extract_windows(
    text_array: pa.Array, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into one or more windows, and return the windows and the source text index of each.

    Texts are normalized to lowercase letters. Windows overlap so that every filter is applied at every position, and
    the last window of each text is padded with spaces.
    """
    offsets, data = to_offsets_and_bytes(
        normalize_texts(text_array, string.ascii_lowercase)
    )
    overlap = max(settings.widths) - 1
    stride = settings.window - overlap
    n_windows = np.maximum(1, -((overlap - np.diff(offsets)) // stride))
    text_indices = segment_ids(n_windows)
    starts = offsets[text_indices] + stride * segment_positions(n_windows)
    windows = sliding_window_view(np.pad(data, (0, settings.window)), settings.window)[
        starts
    ]
    windows[
        np.arange(settings.window) >= (offsets[text_indices + 1] - starts)[:, None]
    ] = SPACE
    return windows, text_indices


def sample_windows(
    text_array: pa.Array,
    n_draws: np.ndarray,
    phases: np.ndarray,
    settings: NetworkSettings,
) -> pa.Array:
    """Sample up to ``n_draws`` evenly spaced windows from each text and return their concatenated bytes.

    If ``phases`` is uniform between 0 and 1, all windows of a text are equally likely to be sampled.
    """
    windows, text_indices = extract_windows(text_array, settings)
    n_windows = np.bincount(text_indices)
    counts = np.minimum(n_draws, n_windows)
    rows = segment_ids(counts)
    positions = (
        segment_positions(counts) * n_windows[rows]
        + (phases * n_windows).astype(np.int64)[rows]
    ) // counts[rows]
    return binary_array(
        settings.window * lengths_to_offsets(counts),
        windows[lengths_to_offsets(n_windows)[rows] + positions],
    )


def _balanced_sample(labelled_df: DataFrame, settings: NetworkSettings) -> pa.Table:
    """Collect ``lang`` and ``windows`` for a sample of at most ``max_examples`` rows, stratified by language.

    Selection and order depend only on row content. Windows are sampled from the full texts on the executors, with
    each text contributing its share of the windows needed for training.
    """

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            windows = sample_windows(
                batch["text"],
                batch["n_draws"].to_numpy(),
                batch["phase"].to_numpy(),
                settings,
            )
            yield batch.select(["lang", "lot"]).append_column("windows", windows)

    texts_df = labelled_df.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    valid_df = texts_df.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    ).withColumn("lot", hash_uniform("text"))
    lang_stats = LookupTable.of(
        valid_df.groupBy("lang").agg(
            count("*").alias("n_rows"), F.min("lot").alias("lowest_lot")
        )
    )
    if lang_stats.local is None or lang_stats.local.num_rows > settings.max_examples:
        raise InputError("lang has too many different values to be a language")
    quota = settings.max_examples // max(1, lang_stats.local.num_rows)
    sample_fraction = greatest(OVERSAMPLE_FACTOR * quota / col("n_rows"), "lowest_lot")
    draws_per_language = (
        settings.steps * WINDOWS_PER_STEP / max(1, lang_stats.local.num_rows)
    )
    sampling_cols = {
        "n_draws": ceil(draws_per_language / least("n_rows", lit(quota))),
        "phase": hash_uniform("lot"),
    }
    sampled_df = (
        valid_df.join(lang_stats.frame, "lang")
        .filter(col("lot") <= sample_fraction)
        .withColumns(sampling_cols)
    )
    windows_df = sampled_df.mapInArrow(
        sample_batches, "lang string, lot double, windows binary"
    ).distinct()
    sort_keys = [("lang", "ascending"), ("position", "ascending")]
    return (
        top_n_per_group(windows_df, ["lang"], ["lot", "windows"], quota)
        .toArrow()
        .sort_by(sort_keys)
    )
