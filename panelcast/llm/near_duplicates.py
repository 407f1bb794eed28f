"""Near-duplicate detection: an LSH forest generates candidates, and every edge is verified on the full shingle sets.

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. Each remaining document is compared with its longest-prefix neighbours in the forest. This connects most of a
   group, however large, with a few comparisons per document.
3. The search then widens to the forest's *regions* (LSH buckets), each as shallow as its capacity allows. Within a
   region, documents that are not yet connected are prefiltered by their sketches. Only the texts of those that pass
   are fetched and compared, in tiles of bounded size that each return a spanning set of edges.

Region capacity bounds the work per document and tree, so the total cost is linear in the corpus size. There are no
false positives. An edge is missed if its documents share no region (:meth:`ForestSettings.miss_probability`) or,
just as rarely, fail the prefilter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.batches import SLICE_BYTES, split_batches, chunk_ranges
from panelcast.llm.graphs import EDGES_SCHEMA, components, stars
from panelcast.llm.lsh_forest import ForestSettings, nearest_neighbour_pairs
from panelcast.llm.shingles import ExactShingleSets, hash_shingle_sets
from panelcast.llm.sketches import SKETCH_COLUMNS, Sketches, parity_bitmap
from panelcast.llm.tables import select_texts_with_id, materialize, sanitize_text
from panelcast.operators.joins import salted_join

ROWS_PER_STRIP = 256
KEY_COLUMNS = ["doc_id", "text_key"]

_TILES_SCHEMA = "tile long, doc_id long, part long, is_row boolean, is_column boolean"


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity for an edge, in percent. Below 80, use a shallower forest or more trees.
        neighbours: Number of longest-prefix neighbours each document is compared with first. Affects only speed.
        block_bytes: Bytes of text on each side of a tile. Affects only speed and memory.
        block_docs: Number of documents from a region's largest group that one task prefilters. Affects only speed
            and memory.
    """

    shingle_words: int = 5
    percent: int = 80
    forest: ForestSettings = ForestSettings()
    neighbours: int = 3
    block_bytes: int = 3 << 20
    block_docs: int = 2048

    def reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` for each document.

    Null or blank texts have no shingles and match nothing. Rows with a null id are dropped. Rows that share an id
    are treated as one document, using the text with the highest hash. Extra columns are ignored, and any two texts
    must fit in a task's memory.
    """
    return _assign_groups(docs, similarity).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the lowest id in each group from ``find_duplicate_groups``, with its columns unchanged."""
    kept_keys_df = _assign_groups(docs, similarity).filter("kept").select(*KEY_COLUMNS)
    keyed_df = docs.select("doc_id", _text_key(), struct("*").alias("row"))
    return (
        keyed_df.join(kept_keys_df, KEY_COLUMNS, "left_semi")
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )


def _text_key() -> Column:
    return xxhash64(sanitize_text()).alias("text_key")


def _assign_groups(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    corpus_df = select_texts_with_id(docs).select("*", _text_key())
    sketches_df = materialize(_compute_sketches(corpus_df, similarity), "sketches")
    non_empty_df = sketches_df.filter(col("n_shingles") > 0)
    distinct_sets_df = non_empty_df.groupBy("fingerprint", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )

    neighbours_df = similarity.forest.neighbours(distinct_sets_df)
    candidate_ids_df = neighbours_df.select(
        explode(array("doc_id", "other")).alias("doc_id")
    ).distinct()
    candidate_sketches_df = sketches_df.join(
        candidate_ids_df, "doc_id", "left_semi"
    ).select(*KEY_COLUMNS, *SKETCH_COLUMNS)
    candidates_df = (
        corpus_df.join(candidate_sketches_df, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .withColumn("n_bytes", octet_length("text"))
    )
    candidates_df = materialize(candidates_df, "neighbours")

    parts_df = components(
        materialize(
            _verify_pairs(
                nearest_neighbour_pairs(neighbours_df, similarity.neighbours),
                candidates_df,
                similarity,
            ),
            "links",
        )
    )
    cross_part_edges_df = _find_cross_part_edges(candidates_df, parts_df, similarity)
    components_df = components(
        materialize(cross_part_edges_df.union(parts_df), "all-links")
    )

    fingerprint_components_df = (
        non_empty_df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .join(components_df, "doc_id", "left")
        .filter((col("copies") > 1) | col("component").isNotNull())
        .select("fingerprint", coalesce("component", "doc_id").alias("component"))
    )
    duplicates_df = salted_join(
        non_empty_df.select("doc_id", "fingerprint"),
        fingerprint_components_df,
        ["fingerprint"],
        "doc_id",
    )
    component_id = coalesce("component", "doc_id")
    return sketches_df.join(duplicates_df.drop("fingerprint"), "doc_id", "left").select(
        *KEY_COLUMNS,
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _compute_sketches(
    corpus_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute the size, 128-bit fingerprint, MinHash signature and parity bitmap of each document's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = hash_shingle_sets(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in KEY_COLUMNS},
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "signature": similarity.forest.signatures(shingle_sets),
                    "parity": [parity_bitmap(hashes) for hashes in shingle_sets],
                }
            )

    sketches_df = corpus_df.mapInArrow(
        sketch_batches,
        "doc_id long, text_key long, n_shingles long, fingerprint binary, signature binary, parity binary",
    )
    return (
        sketches_df.groupBy("doc_id")
        .agg(F.max(struct(*sketches_df.columns[1:])).alias("sketch"))
        .select("doc_id", "sketch.*")
    )


def _verify_pairs(
    pairs_df: DataFrame, candidates_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the pairs whose exact similarity meets the threshold. Texts are joined only after the sketch prefilter."""

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                Sketches.of(pa.RecordBatch.from_struct_array(sketches))
                for sketches in batch.columns[2:]
            )
            yield batch.select(["doc_id", "other"]).filter(
                left.may_reach(right, similarity.percent)
            )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = (
                pc.binary_length(batch["text"]).to_numpy()
                + pc.binary_length(batch["other_text"]).to_numpy()
            )
            for start, stop in chunk_ranges(lengths, SLICE_BYTES):
                chunk = batch.slice(start, stop - start)
                shingle_sets = ExactShingleSets.of(
                    pa.concat_arrays([chunk["text"], chunk["other_text"]]),
                    similarity.shingle_words,
                )
                is_similar = similarity.reached(
                    shingle_sets.paired_overlaps(), *shingle_sets.sizes.reshape(2, -1)
                )
                yield chunk.select(["doc_id", "other"]).filter(is_similar)

    def join_both_sides(edges_df: DataFrame, col_name: str) -> DataFrame:
        values_df = candidates_df.withColumn("sketch", struct(*SKETCH_COLUMNS)).select(
            "doc_id", col_name
        )
        return edges_df.join(values_df, "doc_id").join(
            values_df.toDF("other", f"other_{col_name}"), "other"
        )

    prefiltered_df = join_both_sides(pairs_df, "sketch").mapInArrow(
        prefilter_batches, EDGES_SCHEMA
    )
    return join_both_sides(prefiltered_df, "text").mapInArrow(
        verify_batches, EDGES_SCHEMA
    )


def _find_cross_part_edges(
    candidates_df: DataFrame, parts_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return enough edges to connect all parts (partial components) that have a near-duplicate pair in some region."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_find_tile_edges(tile, similarity)])

    with_part_df = candidates_df.join(parts_df, "doc_id", "left").withColumn(
        "part", coalesce("component", "doc_id")
    )
    regions = similarity.forest.regions(
        materialize(
            with_part_df.select("doc_id", "part", "n_bytes", *SKETCH_COLUMNS), "parts"
        )
    )
    tile_texts_df = _tiles(regions, similarity).join(
        candidates_df.select("doc_id", "text"), "doc_id"
    )
    return tile_texts_df.groupBy("tile").applyInArrow(compare_tile, EDGES_SCHEMA)


def _tiles(regions: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign to tiles the documents that pass the prefilter against a document from another part.

    Identical tiles from different trees are deduplicated. A region's largest part can be arbitrarily large, so it is
    split into blocks, and the region's other documents are replicated to every block.
    """

    def prefilter_block(block: pa.Table) -> pa.Table:
        return _screen_tiles(
            block.sort_by("doc_id").combine_chunks().to_batches()[0], similarity
        )

    n_blocks = ceil(col("n_main") / similarity.block_docs)
    in_main = col("part") == col("main_part")
    block_ids = when(in_main, array(pmod(F.hash("doc_id"), n_blocks))).otherwise(
        sequence(lit(0), n_blocks - 1)
    )
    blocks_df = regions.withColumns(
        {"in_main": in_main, "block": explode(block_ids)}
    ).drop("main_part", "n_main")
    return (
        blocks_df.groupBy("region", "block")
        .applyInArrow(prefilter_block, _TILES_SCHEMA)
        .distinct()
    )


def _screen_tiles(block: pa.RecordBatch, similarity: SimilaritySettings) -> pa.Table:
    doc_ids = block["doc_id"].to_numpy()
    part_ids = block["part"].to_numpy()
    sketches = Sketches.of(block)
    is_candidate = np.zeros((len(block), len(block)), bool)
    for row in np.flatnonzero(~block["in_main"].to_numpy(zero_copy_only=False)):
        is_candidate[row] = sketches.row(row).may_reach(
            sketches, similarity.percent
        ) & (part_ids != part_ids[row])
    is_candidate |= is_candidate.T
    (candidate_indices,) = np.nonzero(is_candidate.any(axis=1))
    n_bytes = block["n_bytes"].to_numpy()[candidate_indices]
    chunks = [
        candidate_indices[start:stop]
        for start, stop in chunk_ranges(n_bytes, similarity.block_bytes)
    ]

    tiles = [np.empty((4, 0), np.int64)]
    for rows, columns in combinations_with_replacement(chunks, 2):
        tile_mask = is_candidate[np.ix_(rows, columns)]
        flags = np.zeros((2, len(block)), np.int64)
        flags[0, rows], flags[1, columns] = tile_mask.any(axis=1), tile_mask.any(axis=0)
        (indices,) = np.nonzero(flags.any(axis=0))
        tile_id = (
            xxhash.xxh3_64_intdigest(
                np.vstack([doc_ids[indices], flags[:, indices]]).tobytes()
            )
            >> 1
        )
        tiles.append(
            np.vstack([np.full(len(indices), tile_id), indices, flags[:, indices]])
        )
    tile_ids, indices, is_row, is_column = np.hstack(tiles)
    columns = {
        "doc_id": doc_ids[indices],
        "part": part_ids[indices],
        "is_row": is_row > 0,
        "is_column": is_column > 0,
    }
    return pa.table({"tile": tile_ids, **columns})


def _find_tile_edges(tile: pa.Table, similarity: SimilaritySettings) -> pa.RecordBatch:
    part_ids, is_row, is_column = (
        tile[name].to_numpy() for name in ("part", "is_row", "is_column")
    )
    edges = stars(part_ids[:0], part_ids[:0])
    shingle_sets = ExactShingleSets.of(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    overlaps = shingle_sets.overlaps(is_row, is_column)
    for start in range(0, len(overlaps), ROWS_PER_STRIP):
        row_slice = slice(start, start + ROWS_PER_STRIP)
        is_similar = similarity.reached(
            overlaps[row_slice].astype(np.int64),
            shingle_sets.sizes[is_row][row_slice, None],
            shingle_sets.sizes[is_column],
        )
        rows, columns = np.nonzero(is_similar)
        edges = stars(
            np.r_[edges["doc_id"], part_ids[is_row][row_slice][rows]],
            np.r_[edges["other"], part_ids[is_column][columns]],
        )
    return edges
