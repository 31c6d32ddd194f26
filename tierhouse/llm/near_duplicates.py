"""Near-duplicate document clustering using LSH banding over DartMinHash signatures."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first

from tierhouse.llm.arrays import (
    Batches,
    combine_hashes,
    to_list_array,
    expand_runs,
    to_string_array,
    iter_text_blocks,
)
from tierhouse.llm.components import connected_components
from tierhouse.llm.darts import (
    dart_minhash_signatures,
    hash_shingles,
    count_shingles,
    sublinear_weight,
)
from tierhouse.llm.scratch import ScratchSpace, materialize_shared
from tierhouse.llm.tiles import link_groups
from tierhouse.llm.words import select_texts
from tierhouse.operators.skew import join_lookup

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

# When sizing tiles, a text counts as one member plus one more per _BYTES_PER_MEMBER bytes.
_BYTES_PER_MEMBER = 4096
_SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the weighted Jaccard similarity of their shingles of
    ``shingle_words`` words is at least ``threshold``. A shingle that occurs n times has weight
    1 + ln n. With the defaults, the false negative rate at the threshold is below 1 in 100,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_length: int = 5

    @property
    def length(self) -> int:
        return self.bands * self.band_length

    @property
    def least_agreement(self) -> float:
        """Expected number of matching signature positions at the threshold, minus five standard deviations."""
        expected = self.length * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def compute_signatures(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Compute the MinHash signature of each row.

    Returns ``doc_id``, a ``fingerprint`` of the weighted shingles, the LSH band keys in ``bands``,
    and a ``sketch`` with one byte per signature position.
    """
    schema = "doc_id long, fingerprint binary, bands array<long>, sketch binary"
    return select_texts(documents).mapInArrow(
        partial(_compute_batch_signatures, likeness), schema
    )


def cluster_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    chunk_members: int = 256,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the smallest id in its cluster) and a ``kept`` flag.

    Exact duplicates are collapsed first. Texts that share an LSH band and have sufficiently
    similar sketches form candidate groups. Pairs within a group are then verified by exact
    similarity, so no edge is below the threshold. Buckets and groups of any size are compared
    exhaustively, in chunks of about ``chunk_members``; texts that only share a common passage
    are separated by their rare MinHash values or shingles.

    Null text is treated as empty, and all texts without words form one cluster. Rows with the
    same id are treated as one document with the edges of all its texts. Rows with a null id are
    dropped, and empty input returns an empty DataFrame. Texts are never truncated, and extra
    columns are ignored.
    """
    texts = select_texts(documents).filter("doc_id IS NOT NULL")
    with ScratchSpace(documents.sparkSession, "near-duplicates") as scratch:
        signatures_df = scratch.table(compute_signatures(texts, likeness))
        deduplicated_df = scratch.table(
            signatures_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("id"),
                first("bands").alias("bands"),
                first("sketch").alias("sketch"),
            )
        )
        candidate_pairs_df = link_groups(
            deduplicated_df.selectExpr("explode(bands) AS group", "id", "1 AS cost"),
            deduplicated_df.select("id", "sketch"),
            partial(_find_sketch_matches, likeness),
            chunk_members,
            scratch,
            parts=partial(_explode_minhashes, texts, likeness),
        )
        candidate_groups_df = scratch.table(
            connected_components(candidate_pairs_df, scratch)
            .toDF("id", "group")
            .join(texts.toDF("id", "text"), "id")
            .distinct()
            .withColumn("cost", expr(f"1 + octet_length(text) DIV {_BYTES_PER_MEMBER}"))
        )
        verified_pairs_df = link_groups(
            candidate_groups_df.select("group", "id", "cost"),
            candidate_groups_df.select("id", "text"),
            partial(_find_similar_pairs, likeness),
            chunk_members,
            scratch,
            parts=partial(_explode_shingles, candidate_groups_df, likeness),
        )
        exact_duplicates_df = join_lookup(
            signatures_df.select("fingerprint", "doc_id"),
            deduplicated_df.select("fingerprint", "id"),
            ["fingerprint"],
            "inner",
        )
        edges_df = verified_pairs_df.select("a", "b").union(
            exact_duplicates_df.select("id", "doc_id")
        )
        clusters_df = (
            signatures_df.select("doc_id")
            .distinct()
            .join(
                connected_components(edges_df, scratch).toDF("doc_id", "first"),
                "doc_id",
                "left",
            )
            .selectExpr("doc_id", "coalesce(first, doc_id) AS class_id")
        )
        return materialize_shared(clusters_df, "classes").withColumn(
            "kept", expr("doc_id = class_id")
        )


def _explode_minhashes(
    texts: DataFrame, likeness: SimilarityConfig, ids: DataFrame
) -> DataFrame:
    unbanded_config = replace(likeness, bands=likeness.length, band_length=1)
    signatures_df = compute_signatures(
        texts.join(ids.toDF("doc_id"), "doc_id").distinct(), unbanded_config
    )
    share = 1 / max(likeness.least_agreement, 1)
    return signatures_df.selectExpr(
        "doc_id AS id", "explode(bands) AS group", f"{share}D AS share"
    )


def _explode_shingles(
    texts: DataFrame, likeness: SimilarityConfig, ids: DataFrame
) -> DataFrame:
    def compute_shingle_weights(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches, size=1 << 20):
            doc_indices, shingles, counts = count_shingles(
                *hash_shingles(batch["text"], likeness.shingle_words)
            )
            weights = sublinear_weight(counts)
            share = weights / (
                likeness.threshold * np.bincount(doc_indices, weights)[doc_indices]
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "group": shingles.view(np.int64),
                    "share": share,
                }
            )

    selected_df = texts.select("id", "text").join(ids, "id", "semi")
    return selected_df.mapInArrow(
        compute_shingle_weights, "id long, group long, share double"
    )


def _compute_batch_signatures(
    likeness: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    # DartMinHash generates about a thousand darts even for the shortest text, hence the large row_size.
    for batch in iter_text_blocks(batches, size=1 << 18, row_size=4096):
        hashes, offsets = hash_shingles(batch["text"], likeness.shingle_words)
        doc_indices, shingles, counts = count_shingles(hashes, offsets)
        signatures = dart_minhash_signatures(
            doc_indices, shingles, sublinear_weight(counts), likeness.length
        )
        band_keys = np.tile(np.arange(likeness.bands, dtype=np.uint64), len(signatures))
        for minhashes in signatures.reshape(-1, likeness.band_length).T:
            band_keys = combine_hashes(band_keys, minhashes)
        row_offsets = np.arange(len(signatures) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes[start:end])
                    for start, end in pairwise(offsets)
                ],
                "bands": to_list_array(
                    band_keys.view(np.int64), row_offsets * likeness.bands
                ),
                "sketch": to_string_array(
                    signatures.astype(np.uint8),
                    row_offsets * likeness.length,
                    pa.binary(),
                ),
            }
        )


def _find_sketch_matches(
    likeness: SimilarityConfig, tiles: pa.RecordBatch, bounds: np.ndarray
) -> PairBatches:
    """Yield the row pairs within each tile whose sketches match in enough positions.

    Most tiles are tiny, so the comparison is vectorised across tiles: each pass compares every
    row with the row ``gap`` positions after it.
    """
    sketches = np.frombuffer(b"".join(tiles["sketch"].to_pylist()), np.uint8)
    sketches = sketches.reshape(-1, likeness.length)
    tile_sizes = np.diff(bounds)
    rows = np.arange(len(sketches))
    tile_ends = np.repeat(bounds[1:], tile_sizes)
    for gap in range(1, tile_sizes.max()):
        rows = rows[rows + gap < tile_ends[rows]]
        match_counts = (sketches[rows] == sketches[rows + gap]).sum(
            axis=1, dtype=np.uint16
        )
        matched_rows = rows[match_counts >= likeness.least_agreement]
        yield matched_rows, matched_rows + gap


def _find_similar_pairs(
    likeness: SimilarityConfig, tiles: pa.RecordBatch, bounds: np.ndarray
) -> PairBatches:
    for start, end in pairwise(bounds.tolist()):
        similarity = _weighted_jaccard(tiles["text"][start:end], likeness.shingle_words)
        left, right = np.nonzero(np.triu(similarity >= likeness.threshold, 1))
        yield left + start, right + start


def _weighted_jaccard(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the pairwise weighted Jaccard similarity matrix.

    Each occurrence of a shingle is treated as a separate feature, so the intersections can be
    computed as a matrix product.
    """
    hashes, offsets = hash_shingles(texts, shingle_words)
    doc_indices, _, counts = count_shingles(hashes, offsets)
    shingle_indices, ranks = expand_runs(counts)
    _, features, doc_freqs = np.unique(
        combine_hashes(hashes, ranks), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[features] > 1
    rows = doc_indices[shingle_indices[is_shared]]
    marginal_weights = sublinear_weight(ranks[is_shared] + 1) - sublinear_weight(
        ranks[is_shared]
    )
    chunk_ids, columns = np.divmod(
        np.cumsum(doc_freqs > 1)[features[is_shared]] - 1, _SHINGLES_PER_MATMUL
    )
    intersection = np.zeros((len(texts), len(texts)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        feature_matrix = np.zeros((len(texts), columns[in_chunk].max() + 1))
        feature_matrix[rows[in_chunk], columns[in_chunk]] = np.sqrt(
            marginal_weights[in_chunk]
        )
        intersection += feature_matrix @ feature_matrix.T
    total_weights = np.bincount(doc_indices, sublinear_weight(counts))
    return intersection / (total_weights[:, None] + total_weights - intersection)
