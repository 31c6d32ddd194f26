"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

The model is as large as the corpus, so it stays distributed. Documents are packed into blocks of
about a million tokens. Each block pre-aggregates its n-grams and range-partitions them by hash,
emitting one row (a "parcel") per shard. Each shard sums the partial counts and returns the global
counts in the same order. An n-gram is shuffled once per block, regardless of its frequency. Words
and n-grams are represented as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tierhouse.llm.arrays import (
    Batches,
    sizes_to_offsets,
    combine_hashes,
    get_bytes_and_offsets,
    to_list_array,
    with_block_ids,
    compress_ints,
    split_by_cost,
    find_run_offsets,
    to_string_array,
    iter_text_blocks,
    decompress_ints,
)
from tierhouse.llm.scratch import ScratchSpace, freeing_shuffles, materialize_shared
from tierhouse.llm.words import split_words, select_texts
from tierhouse.operators.frames import get_shuffle_partitions, union_all

_START, _END = 1, 2
_MAX_ORDER = 4
# Contexts are bucketed by log2 of their count, up to this many buckets.
_NUM_LOG2_BUCKETS = 24
# For fitting, estimates are quantized to powers of two relative to the token's highest estimate.
# The last level represents zero.
_QUANTIZATION_LEVELS = 16
_TOKENS_PER_STEP = 1 << 16
_TEXTS_SCHEMA = "doc_ids array<long>, training array<boolean>, sizes array<long>"
# Nearly all counts fit in a byte. The rest saturate it and are stored in order in ``large``.
_COUNTS = "small binary, large array<long>"
_FULL_BYTE = 255


@dataclass(frozen=True)
class TrainingTotals:
    """Document count, token count and vocabulary size of the training set."""

    texts: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramCounts:
    """Blocks of documents with the training counts of the n-grams ending at each token."""

    blocks: DataFrame
    order: int
    totals: TrainingTotals


def score_texts(documents: DataFrame, is_training: Column, order: int = 3) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row; see :func:`score`."""
    ngram_counts = count_ngrams(documents, is_training, order)
    return score(ngram_counts, fit_weights(ngram_counts))


def count_ngrams(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    block_bytes: int = 6 << 20,
) -> NgramCounts:
    """Count n-grams in the training rows and look up those counts for the tokens of every row.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token, so null or
    empty text has one token. Documents are never split or truncated. Duplicate rows and rows with
    a null id are included, and rows where ``is_training`` is null are held out. Extra columns are
    ignored. Without training rows, every word is out of vocabulary.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
    spark = documents.sparkSession
    texts = select_texts(documents, coalesce(is_training, lit(False)).alias("training"))
    with ScratchSpace(spark, "ngrams") as scratch, freeing_shuffles(spark):
        schema = f"block long, {_TEXTS_SCHEMA}, tokens binary"
        blocks = scratch.table(
            texts.mapInArrow(partial(_tokenize, block_bytes), schema)
        )
        total_tokens, *training_stats = (
            blocks.selectExpr("inline(arrays_zip(training, sizes))")
            .selectExpr(
                "sum(sizes)", "count_if(training)", "sum(if(training, sizes, 0))"
            )
            .fillna(0)
            .first()
        )
        shards = max(
            get_shuffle_partitions(blocks), math.ceil(6 * total_tokens / block_bytes)
        )
        counts_by_order = [
            scratch.table(_shuffle_ngram_counts(blocks, n, shards))
            for n in range(1, order + 1)
        ]
        totals = TrainingTotals(
            *training_stats, counts_by_order[0].agg(F.sum("known")).first()[0] or 0
        )
        blocks_with_counts = (
            blocks.groupBy("block")
            .cogroup(union_all(counts_by_order).groupBy("block"))
            .applyInArrow(
                lambda block, parcels: _merge_shard_counts(
                    order, totals, block, parcels
                ),
                f"{_TEXTS_SCHEMA}, counts array<binary>, cells array<long>, tallies array<long>",
            )
        )
        return NgramCounts(
            materialize_shared(blocks_with_counts, "counted"), order, totals
        )


def fit_weights(
    ngram_counts: NgramCounts, max_iterations: int = 200, tolerance: float = 1e-5
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, with one row per bucket and one column per order.

    Order 0 is the uniform distribution. Fitting is leave-one-out: each training document is
    predicted from the counts of the others. Tokens are aggregated by bucket and quantized estimates,
    which gives fewer than 400,000 combinations for trigrams regardless of corpus size. A pseudocount
    of one for each usable order keeps its weight above zero.
    """
    histogram = (
        ngram_counts.blocks.selectExpr("inline(arrays_zip(cells, tallies))")
        .groupBy("cells")
        .agg(F.sum("tallies").alias("tallies"))
        .toArrow()
        .sort_by("cells")
    )
    shape = _cell_shape(ngram_counts.order)
    bucket, *levels = np.unravel_index(histogram["cells"].to_numpy(), shape)
    estimates = np.append(0.5 ** np.arange(_QUANTIZATION_LEVELS - 1), 0)[
        np.array(levels)
    ]
    cell_counts = histogram["tallies"].to_numpy()
    is_usable = (
        np.arange(ngram_counts.order + 1)[:, None]
        <= np.arange(shape[0]) // _NUM_LOG2_BUCKETS
    )
    weights = is_usable / is_usable.sum(axis=0)
    for _ in range(max_iterations):
        responsibilities = weights[:, bucket] * estimates
        responsibilities *= cell_counts / responsibilities.sum(axis=0)
        expected_counts = is_usable + np.array(
            [np.bincount(bucket, row, shape[0]) for row in responsibilities]
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum(axis=0)
        if np.abs(weights - prev_weights).max() < tolerance:
            break
    return weights.T


def score(
    ngram_counts: NgramCounts, weights: np.ndarray, added: float = 0.1
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the document's log10 probability under the model. ``base_score`` is the same for a
    unigram baseline with additive smoothing, using ``added`` as the pseudocount. Both treat all
    out-of-vocabulary words as a single unknown token.
    """
    scores = ngram_counts.blocks.drop("cells", "tallies").mapInArrow(
        partial(_score_batches, ngram_counts.totals, weights, added),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _tokenize(block_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block_id, block in with_block_ids(iter_text_blocks(batches, block_bytes)):
        words = split_words(pc.ascii_lower(block["text"]))
        block_offsets = np.array([0, block.num_rows])
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": to_list_array(block["doc_id"], block_offsets),
                "training": to_list_array(block["training"], block_offsets),
                "sizes": to_list_array(words.counts + 1, block_offsets),
                "tokens": [
                    compress_ints(np.insert(words.hashes(), words.bounds[1:], _END))
                ],
            }
        )


def _shuffle_ngram_counts(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Return the global training counts of n-grams of the given ``order``, one row per block and shard."""
    partial_counts = blocks.drop("doc_ids").mapInArrow(
        partial(_partition_ngrams, order, shards),
        f"block long, shard long, ngrams array<long>, {_COUNTS}",
    )
    global_counts = partial_counts.groupBy("shard").applyInArrow(
        _aggregate_shard, f"block long, shard long, known long, {_COUNTS}"
    )
    return global_counts.withColumn("order", lit(order))


def _partition_ngrams(
    order: int, shards: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in _iter_single_rows(batches):
        doc_lengths = _list_column_to_numpy(block, "sizes")
        *_, ngrams = _hash_ngrams(block, order)
        unique_ngrams, counts = np.unique(ngrams, return_counts=True)
        held_out_ngrams = np.sort(
            ngrams[np.repeat(~_list_column_to_numpy(block, "training"), doc_lengths)]
        )
        np.subtract.at(counts, np.searchsorted(unique_ngrams, held_out_ngrams), 1)
        shard_ids = ((unique_ngrams >> 32) * shards >> 32).astype(np.int64)
        offsets = find_run_offsets(shard_ids)
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "shard": shard_ids[offsets[:-1]],
                "ngrams": to_list_array(unique_ngrams.view(np.int64), offsets),
                **_encode_counts(counts, offsets),
            }
        )


def _aggregate_shard(parcels: pa.Table) -> pa.Table:
    """Sum a shard's partial counts. The first row's ``known`` is its number of distinct training n-grams."""
    _, inverse = np.unique(
        pc.list_flatten(parcels["ngrams"]).to_numpy(), return_inverse=True
    )
    global_counts = np.bincount(inverse, _decode_counts(parcels)).astype(np.int64)
    num_known = np.zeros(parcels.num_rows, np.int64)
    num_known[0] = np.count_nonzero(global_counts)
    offsets = sizes_to_offsets(pc.list_value_length(parcels["ngrams"]).to_numpy())
    metadata = {
        "block": parcels["block"],
        "shard": parcels["shard"],
        "known": num_known,
    }
    return pa.table(metadata | _encode_counts(global_counts[inverse], offsets))


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_idx = np.flatnonzero(counts >= _FULL_BYTE)
    return {
        "small": to_string_array(
            np.minimum(counts, _FULL_BYTE).astype(np.uint8), offsets, pa.binary()
        ),
        "large": to_list_array(
            counts[overflow_idx], np.searchsorted(overflow_idx, offsets)
        ),
    }


def _decode_counts(parcels: pa.Table) -> np.ndarray:
    count_bytes, _ = get_bytes_and_offsets(parcels["small"].combine_chunks())
    counts = np.frombuffer(count_bytes, np.uint8).astype(np.int64)
    counts[counts == _FULL_BYTE] = pc.list_flatten(parcels["large"]).to_numpy()
    return counts


def _merge_shard_counts(
    order: int, totals: TrainingTotals, block: pa.Table, parcels: pa.Table
) -> pa.Table:
    """Align the global counts with the block's tokens and build the histogram used to fit the weights."""
    sorted_parcels = parcels.sort_by([("order", "ascending"), ("shard", "ascending")])
    global_counts = _decode_counts(sorted_parcels)
    inverse_indices, counts = [], []
    for ngrams in _hash_ngrams(block, order):
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        inverse_indices.append(inverse.astype(np.int32))
        counts.append(global_counts[inverse])
        global_counts = global_counts[len(unique_ngrams) :]
    doc_lengths = _list_column_to_numpy(block, "sizes")
    is_training = _list_column_to_numpy(block, "training")
    cells = []
    for doc_slice, token_slice in _iter_text_slices(doc_lengths):
        in_doc_counts = [
            _in_document_counts(inverse[token_slice], doc_lengths[doc_slice])
            for inverse in inverse_indices
        ]
        loo_counts = np.array([row[token_slice] for row in counts]) - in_doc_counts
        train_mask = np.repeat(is_training[doc_slice], doc_lengths[doc_slice])
        cells.append(
            _leave_one_out_cells(
                loo_counts[:, train_mask],
                doc_lengths[doc_slice][is_training[doc_slice]],
                totals,
            )
        )
    cells, cell_counts = np.unique(np.concatenate(cells), return_counts=True)
    doc_columns = {name: block[name] for name in ("doc_ids", "training", "sizes")}
    compressed_counts = [compress_ints(row) for row in counts]
    return pa.table(
        doc_columns
        | {"counts": [compressed_counts], "cells": [cells], "tallies": [cell_counts]}
    )


def _in_document_counts(ngram_ids: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
    """Count how often each token's n-gram, given as a 32-bit id, occurs in the same document."""
    keys = np.repeat(np.arange(len(doc_lengths)) << 32, doc_lengths) | ngram_ids
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _leave_one_out_cells(
    counts: np.ndarray, doc_lengths: np.ndarray, totals: TrainingTotals
) -> np.ndarray:
    """Encode each token's bucket and quantized estimates as a flat index. ``counts`` must exclude its document."""
    loo_token_totals = totals.tokens - np.repeat(doc_lengths, doc_lengths)
    bucket, estimates = _compute_estimates(
        counts, doc_lengths, loo_token_totals, totals.texts - 1, totals.vocabulary
    )
    ratios = np.maximum(
        estimates / estimates.max(axis=0), 0.5 ** (_QUANTIZATION_LEVELS - 1)
    )
    levels = np.rint(-np.log2(ratios)).astype(np.int64)
    return np.ravel_multi_index((bucket, *levels), _cell_shape(len(counts)))


def _compute_estimates(
    counts: np.ndarray,
    doc_lengths: np.ndarray,
    num_tokens: np.ndarray | int,
    num_docs: int,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its maximum-likelihood estimates from order 0 up.

    The context is the (n-1)-gram ending at the previous token. The bucket encodes the length and
    frequency of the longest context seen in training.
    """
    context_counts = np.empty_like(counts)
    context_counts[0] = num_tokens
    for order in range(1, len(counts)):
        context_counts[order] = _lag(counts[order - 1], doc_lengths, num_docs)
    depth = np.count_nonzero(context_counts, axis=0)
    frequency = np.where(depth > 1, context_counts[depth - 1, np.arange(len(depth))], 1)
    bucket = depth * _NUM_LOG2_BUCKETS + np.minimum(
        np.log2(frequency).astype(np.int64), _NUM_LOG2_BUCKETS - 1
    )
    uniform = np.full(len(depth), 1 / (vocab_size + 1))
    return bucket, np.vstack([uniform, counts / np.maximum(context_counts, 1)])


def _score_batches(
    totals: TrainingTotals, weights: np.ndarray, added: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    smoothed_total = totals.tokens + added * (totals.vocabulary + 1)
    for block in _iter_single_rows(batches):
        all_counts = np.array(
            [
                decompress_ints(compressed, np.int64)
                for compressed in block["counts"][0].as_py()
            ]
        )
        all_doc_lengths = _list_column_to_numpy(block, "sizes")
        is_training = _list_column_to_numpy(block, "training")
        for doc_slice, token_slice in _iter_text_slices(all_doc_lengths):
            counts = all_counts[:, token_slice]
            doc_lengths = all_doc_lengths[doc_slice]
            bucket, estimates = _compute_estimates(
                counts, doc_lengths, totals.tokens, totals.texts, totals.vocabulary
            )
            sum_by_doc = partial(
                np.add.reduceat, indices=sizes_to_offsets(doc_lengths)[:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"][0].values[doc_slice],
                    "held_out": ~is_training[doc_slice],
                    "n_tokens": doc_lengths,
                    "n_known": sum_by_doc((counts[0] > 0).astype(np.int64)),
                    "train_tokens": np.full(len(doc_lengths), totals.tokens),
                    "base_score": sum_by_doc(
                        np.log10((counts[0] + added) / smoothed_total)
                    ),
                    "score": sum_by_doc(
                        np.log10((weights.T[:, bucket] * estimates).sum(axis=0))
                    ),
                }
            )


def _hash_ngrams(block: pa.RecordBatch | pa.Table, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
    ngrams = tokens = decompress_ints(block["tokens"][0].as_py(), np.uint64)
    yield tokens
    for _ in range(1, order):
        ngrams = combine_hashes(
            _lag(ngrams, _list_column_to_numpy(block, "sizes"), _START), tokens
        )
        yield ngrams


def _lag(values: np.ndarray, doc_lengths: np.ndarray, fill_value: int) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[sizes_to_offsets(doc_lengths)[:-1]] = fill_value
    return shifted


def _iter_text_slices(doc_lengths: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield a document slice and the matching token slice for each mini-batch of whole documents."""
    offsets = sizes_to_offsets(doc_lengths)
    for start, end in split_by_cost(doc_lengths, _TOKENS_PER_STEP):
        yield slice(start, end), slice(offsets[start], offsets[end])


def _cell_shape(order: int) -> tuple[int, ...]:
    return ((order + 1) * _NUM_LOG2_BUCKETS, *[_QUANTIZATION_LEVELS] * (order + 1))


def _iter_single_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(range(batch.num_rows + 1))
    )


def _list_column_to_numpy(block: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return block[column][0].values.to_numpy(zero_copy_only=False)
