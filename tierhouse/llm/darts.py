"""DartMinHash signatures of weighted word shingles (Christiani, 2020).

For each element, a hash-seeded Poisson process generates points ("darts") in the weight-rank
plane. A dart hits a document if it falls below the document's weight for that element. Each dart
hashes to one signature position, which stores a fingerprint of its lowest-ranked hit. Two
signatures match at a position with probability equal to the weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierhouse.llm.arrays import (
    STRIDE,
    sizes_to_offsets,
    combine_hashes,
    mix64,
    find_run_offsets,
    expand_runs,
)
from tierhouse.llm.words import split_words

# Poisson(1) inverse CDF: maps 16 random bits to the number of darts in a unit-area cell.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
_NO_DART_SENTINEL = np.iinfo(np.uint64).max


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted word-shingle hashes and the per-document offsets.

    Case and whitespace are ignored. A text under ``shingle_size`` words, even if empty, is one shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    padded_offsets = sizes_to_offsets(np.maximum(words.counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    doc_idx, positions = expand_runs(words.counts)
    padded_hashes[padded_offsets[doc_idx] + positions] = words.hashes()
    window_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes *= STRIDE
        window_hashes += padded_hashes[shift : shift + len(window_hashes)]
    shingle_counts = np.diff(padded_offsets) - shingle_size + 1
    doc_idx, positions = expand_runs(shingle_counts)
    hashes = mix64(window_hashes[padded_offsets[doc_idx] + positions])
    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    return hashes, offsets


def count_shingles(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, hash and frequency of each distinct shingle in each document."""
    doc_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    run_offsets = find_run_offsets(doc_idx, hashes)
    return doc_idx[run_offsets[:-1]], hashes[run_offsets[:-1]], np.diff(run_offsets)


def sublinear_weight(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear TF scaling so one repeated phrase can't make unrelated documents near-duplicates."""
    return (counts > 0) + np.log(np.maximum(counts, 1))


def dart_minhash_signatures(
    doc_idx: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature of ``num_hashes`` values for each document 0, 1, ... Weights must be positive.

    Only darts below a rank limit are generated, about ``num_hashes * log(num_hashes)`` per document,
    so the cost is that plus the number of elements rather than their product. Documents left with
    an empty signature position are retried with twice the rank limit.
    """
    total_weights = np.bincount(doc_idx, weights)
    rank_limits = num_hashes * (math.log(num_hashes) + 2) / total_weights
    min_darts = np.full((len(total_weights), num_hashes), _NO_DART_SENTINEL, np.uint64)
    while len(doc_idx):
        element_idx, dart_hashes, ranks = _generate_darts(
            elements, weights, rank_limits[doc_idx]
        )
        positions = (((dart_hashes & 0xFFFFF) * num_hashes) >> 20).astype(np.int64)
        # Positive floats sort like their bit patterns, so one minimum gives the lowest rank and its hash.
        packed_darts = ranks.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        packed_darts |= dart_hashes & 0xFFFFFFFF
        np.minimum.at(
            min_darts.ravel(),
            doc_idx[element_idx] * num_hashes + positions,
            packed_darts,
        )
        needs_retry = (min_darts == _NO_DART_SENTINEL).any(axis=1)[doc_idx]
        doc_idx = doc_idx[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        rank_limits *= 2
    return mix64(min_darts)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, hash and rank of each dart below its element's weight and rank limit.

    The weight axis is split into regions at 1, 2, 4, ..., and each region is split by rank into
    unit-area cells. A cell's hash determines its dart count, and a dart's hash its position in the cell.
    """
    element_idx, level = expand_runs(
        1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    )
    lower_bound = (1 << level) >> 1
    width = np.maximum(lower_bound, 1)
    coverage = (weights[element_idx] - lower_bound) / width
    scaled_limits = rank_limits[element_idx] * width

    region_idx, cell_positions = expand_runs(np.ceil(scaled_limits).astype(np.int64))
    cell_hashes = combine_hashes(
        combine_hashes(elements[element_idx], level)[region_idx], cell_positions
    )
    cell_idx, dart_idx = expand_runs(
        _POISSON_LOOKUP[(cell_hashes >> 48).astype(np.int64)]
    )
    dart_hashes = combine_hashes(cell_hashes[cell_idx], dart_idx)
    region_idx = region_idx[cell_idx]

    scaled_ranks = cell_positions[cell_idx] + (dart_hashes >> 40) * 2.0**-24
    scaled_weights = (dart_hashes >> 20 & 0xFFFFF) * 2.0**-20
    hits = np.flatnonzero(
        (scaled_ranks < scaled_limits[region_idx])
        & (scaled_weights < coverage[region_idx])
    )
    region_idx = region_idx[hits]
    return (
        element_idx[region_idx],
        dart_hashes[hits],
        scaled_ranks[hits] / width[region_idx],
    )
