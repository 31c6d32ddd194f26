"""Build a positional inverted index of a corpus and search it for benchmark passages.

The index is partitioned by document into segments of under a million words. This limits skew, as
even a term that makes up a third of the corpus is split into many short posting lists, and each
search task needs only one segment.

Tokenization lowercases A to Z and splits on non-alphanumeric ASCII characters. A null text has
no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, octet_length, pmod, xxhash64

from tierhouse.llm.arrays import (
    Batches,
    sizes_to_offsets,
    to_list_array,
    with_block_ids,
    split_by_cost,
    expand_runs,
    iter_text_blocks,
)
from tierhouse.llm.scratch import freeing_shuffles, materialize_shared, materialize_at
from tierhouse.llm.words import NOT_ALPHANUMERIC, WordSpans, split_words, select_texts
from tierhouse.operators.frames import union_all
from tierhouse.session import new_scratch_path

_INDEX_SCHEMA = "segment long, term string, positions array<int>, doc_ids array<long>, sizes array<long>"
_MATCHES_SCHEMA = "segment long, doc_no long, doc_id long, item_id string, start long, end long, exact boolean"
_CANDIDATES_PER_STEP = 1 << 18


def build_index(
    documents: DataFrame, path: str | None = None, segment_bytes: int = 4 << 20
) -> DataFrame:
    """Build the index and write it as Parquet to the new directory ``path`` or a scratch path.

    Each index row holds the ``positions`` of a ``term`` in a ``segment``. Each segment also has a
    metadata row, with a null term, that lists the ``doc_ids`` and ``sizes`` of its documents.
    Duplicate rows and rows with a null id are indexed normally, and texts are never split or
    truncated. Extra columns are ignored, and empty input produces an empty index.
    """
    postings = select_texts(documents).mapInArrow(
        partial(_build_postings, segment_bytes), _INDEX_SCHEMA
    )
    return materialize_at(
        postings, path or new_scratch_path(documents.sparkSession, "index")
    )


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slack: int = 2,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find the ``window``-word n-grams of benchmark items (``item_id``, ``text``) in the corpus.

    A shorter item is matched as a single n-gram, and an item with no words matches nothing. A
    match is either ``exact`` or has the words in order with up to ``slack`` extra words between
    them. Each output row has the ``doc_id``, the ``item_id`` as a string, and the ``start`` and
    ``end`` word offsets of a span of merged matches. ``segment`` and ``doc_no`` distinguish
    documents that share an id.

    The benchmark is broadcast and searched sequentially, in blocks of about ``block_bytes``.
    """
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    items = items.filter("text IS NOT NULL")
    return union_all(
        _search_block(
            index, items.filter(block_col == block_id).toArrow(), window, slack
        )
        for block_id in range(num_blocks)
    )


def compute_contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Compute benchmark contamination for each indexed document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches), and the sorted ids
    of the ``items`` that match exactly and of the ``near_items`` that match only with slack.

    Items with a null id count towards ``n_hit`` but aren't listed. Item ids are deduplicated.
    """
    covered_words_sql = """
        aggregate(
            sort_array(collect_set(if(exact, struct(start, end), NULL))),
            named_struct('words', 0L, 'reached', 0L),
            (done, span) -> named_struct(
                'words', done.words + greatest(0, span.end - greatest(span.start, done.reached)),
                'reached', greatest(done.reached, span.end)
            )
        ).words AS n_hit
    """
    hits = passages.groupBy("segment", "doc_no").agg(
        expr(covered_words_sql),
        expr("sort_array(collect_set(if(exact, item_id, NULL))) AS items"),
        expr("sort_array(collect_set(item_id)) AS all_items"),
    )
    documents = index.selectExpr(
        "segment", "posexplode(arrays_zip(doc_ids, sizes)) AS (doc_no, d)"
    )
    return documents.join(hits, ["segment", "doc_no"], "left").selectExpr(
        "d.doc_ids AS doc_id",
        "d.sizes AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(items, array()) AS items",
        "coalesce(array_except(all_items, items), array()) AS near_items",
    )


def _words(texts: pa.Array) -> WordSpans:
    return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _build_postings(segment_bytes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for segment, block in with_block_ids(iter_text_blocks(batches, segment_bytes)):
        words = _words(block["text"])
        encoded = words.spellings().dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.int32)
        num_rows = len(encoded.dictionary) + 1
        metadata_offsets = np.append(np.zeros(num_rows, np.int64), block.num_rows)
        yield pa.record_batch(
            {
                "segment": np.full(num_rows, segment),
                "term": pa.concat_arrays(
                    [encoded.dictionary, pa.nulls(1, pa.string())]
                ),
                "positions": to_list_array(
                    positions,
                    sizes_to_offsets(np.bincount(term_ids, minlength=num_rows)),
                ),
                "doc_ids": to_list_array(block["doc_id"], metadata_offsets),
                "sizes": to_list_array(words.counts, metadata_offsets),
            }
        )


@dataclass(frozen=True)
class _Windows:
    """Sliding word windows over the benchmark items.

    Each window has a row in ``terms`` (``vocabulary`` indices, right-padded with -1) and an item
    index in ``items``.
    """

    vocabulary: pa.Array
    terms: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _build_windows(items: pa.Table, window: int) -> _Windows:
    words = _words(items["text"].combine_chunks())
    encoded = words.spellings().dictionary_encode()
    item_idx, start = expand_runs(
        np.maximum(words.counts - window + 1, words.counts > 0)
    )
    word_idx = (words.bounds[item_idx] + start)[:, None] + np.arange(window)
    word_idx[word_idx >= words.bounds[item_idx + 1, None]] = -1
    term_ids = np.append(encoded.indices.to_numpy(), -1)[word_idx]
    return _Windows(
        encoded.dictionary, term_ids, item_idx, items["item_id"].combine_chunks()
    )


def _search_block(
    index: DataFrame, items: pa.Table, window: int, slack: int
) -> DataFrame:
    spark = index.sparkSession
    windows = _build_windows(items, window)
    windows_bc = spark.sparkContext.broadcast(vars(windows))
    terms = pa.table(
        {"wanted": pa.concat_arrays([windows.vocabulary, pa.nulls(1, pa.string())])}
    )
    query_terms = broadcast(spark.createDataFrame(terms))
    matches = (
        index.join(query_terms, expr("term <=> wanted"), "semi")
        .groupBy("segment")
        .applyInArrow(
            lambda rows: _search_segment(_Windows(**windows_bc.value), slack, rows),
            _MATCHES_SCHEMA,
        )
    )
    with freeing_shuffles(spark):
        matches = materialize_shared(matches, "passages")
    windows_bc.destroy()
    return matches


class _Postings:
    """One segment's posting lists, stored as a sorted array of packed (term, position) keys."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        term_ids = pc.index_in(rows["term"], vocabulary).to_numpy().astype(np.int64)
        order = np.argsort(term_ids)
        positions = rows["positions"].take(order)
        self.sizes = np.zeros(len(vocabulary), np.int64)
        self.sizes[term_ids[order]] = pc.list_value_length(positions).to_numpy()
        self._starts = sizes_to_offsets(self.sizes) + 1
        keys = np.repeat(np.arange(len(vocabulary)) << 32, self.sizes)
        keys |= pc.list_flatten(positions).to_numpy()
        self._keys = np.concatenate([[-1 << 62], keys, [1 << 62]])

    def nth(self, term_ids: np.ndarray, posting_idx: np.ndarray) -> np.ndarray:
        return self._keys[self._starts[term_ids] + posting_idx] - (term_ids << 32)

    def at_or_after(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after its position, or 2 ** 31 if none."""
        key_idx = np.searchsorted(self._keys, (term_ids << 32) + positions)
        return np.minimum(self._keys[key_idx] - (term_ids << 32), 1 << 31)

    def before(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before its position, or -(2 ** 31) if none."""
        key_idx = np.searchsorted(self._keys, (term_ids << 32) + positions) - 1
        return np.maximum(self._keys[key_idx] - (term_ids << 32), -1 << 31)


def _search_segment(windows: _Windows, slack: int, rows: pa.Table) -> pa.Table:
    metadata = rows.filter(rows["term"].is_null())
    doc_offsets = sizes_to_offsets(metadata["sizes"][0].values.to_numpy())
    postings = _Postings(rows.filter(rows["term"].is_valid()), windows.vocabulary)
    term_freqs = np.append(postings.sizes, 1 << 62)[windows.terms]
    candidates = np.flatnonzero(term_freqs.all(axis=1))
    match_chunks = [np.empty((5, 0), np.int64)]
    for lo, hi in split_by_cost(
        term_freqs[candidates].min(axis=1), _CANDIDATES_PER_STEP
    ):
        window_idx = candidates[lo:hi]
        row, start, end, extra_words = _intersect_postings(
            postings, windows.terms[window_idx], term_freqs[window_idx], slack
        )
        doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
        matches = np.array(
            [doc_idx, windows.items[window_idx[row]], extra_words == 0, start, end]
        )
        match_chunks.append(
            _merge_overlapping_matches(matches[:, end <= doc_offsets[doc_idx + 1]])
        )
    doc_idx, item_idx, exact, start, end = _merge_overlapping_matches(
        np.hstack(match_chunks)
    )
    return pa.table(
        {
            "segment": pa.repeat(rows["segment"][0], len(doc_idx)),
            "doc_no": doc_idx,
            "doc_id": metadata["doc_ids"][0].values.take(doc_idx),
            "item_id": windows.item_ids.take(item_idx),
            "start": start - doc_offsets[doc_idx],
            "end": end - doc_offsets[doc_idx],
            "exact": exact.astype(bool),
        }
    )


def _intersect_postings(
    postings: _Postings, term_ids: np.ndarray, term_freqs: np.ndarray, slack: int
) -> np.ndarray:
    """Return the ``term_ids`` row index, start, end and extra word count of each match.

    Every occurrence of a window's rarest term is a candidate anchor. Candidates are pruned against
    the other terms' posting lists, rarest first, using each term's offset from the anchor. The
    remaining ones are extended word by word in both directions, which verifies the word order and
    finds the shortest match.
    """
    rarest_first = np.argsort(term_freqs, axis=1, kind="stable")
    row, posting_idx = expand_runs(term_freqs.min(axis=1))
    anchor_pos = postings.nth(term_ids[row, rarest_first[row, 0]], posting_idx)
    for offsets in rarest_first.T[1:]:
        term = term_ids[row, offsets[row]]
        expected = anchor_pos + offsets[row] - rarest_first[row, 0]
        in_range = (term < 0) | (
            postings.at_or_after(term, expected - slack) <= expected + slack
        )
        row = row[in_range]
        anchor_pos = anchor_pos[in_range]
    anchor = rarest_first[row, 0]
    length = (term_ids >= 0).sum(axis=1)[row]
    start, end = anchor_pos.copy(), anchor_pos + 1
    for step in range(1, term_ids.shape[1]):
        right = anchor + step < length
        left = anchor >= step
        end[right] = (
            postings.at_or_after(term_ids[row[right], anchor[right] + step], end[right])
            + 1
        )
        start[left] = postings.before(
            term_ids[row[left], anchor[left] - step], start[left]
        )
    extra_words = end - start - length
    return np.array([row, start, end, extra_words])[:, extra_words <= slack]


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans that have the same document, item and exact flag.

    Each column of ``matches`` is one match: (document, item, exact, start, end).
    """
    matches = matches[:, np.lexsort(matches[::-1])]
    group_offsets = np.cumsum(np.diff(matches[:3], prepend=-1).any(axis=0)) << 32
    running_max_end = np.maximum.accumulate(group_offsets + matches[4])
    first_idx = np.flatnonzero(
        group_offsets + matches[3] > np.append(-1, running_max_end)[:-1]
    )
    return np.vstack(
        [matches[:4, first_idx], np.maximum.reduceat(matches[4], first_idx)]
    )
