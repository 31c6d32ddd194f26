"""Byte-pair encoding and decoding as streaming transducers with bounded state.

Later bytes in a word can change the tokens of its prefix only through a chain of merges, in which
each merge invalidates the one to its left, which comes later in the merge list. The longest such
chain is a property of the list, called its sufficient lookahead (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from tierhouse.llm.arrays import sizes_to_offsets, expand_runs

_NO_MERGE, _ABSORBED = (1 << 31) - 1, -1
# The few words that need more merge rounds than this fall back to a per-word heap merge.
_MAX_VECTORIZED_ROUNDS = 32


@dataclass(frozen=True)
class MergeTable:
    """Lookup tables for a BPE merge list.

    Each pair of token ids is packed into one integer. Its rank is both its position in ``pairs``
    and its value in ``ranks``; ``products`` maps each rank to the merged token id.

    ``inner`` and ``final`` map each byte to its word-internal and word-final token id. ``widths``
    maps each token id to its length in bytes.
    """

    pairs: pd.Index
    ranks: Mapping[int, int]
    products: np.ndarray
    inner: np.ndarray
    final: np.ndarray
    widths: np.ndarray
    lookahead: int

    @property
    def window(self) -> int:
        """The maximum number of bytes buffered per word."""
        return 4 * self.lookahead + self.widths.max() + 1


def compile_merges(
    rules: Sequence[tuple[int, int, int]], inner: Sequence[int], final: Sequence[int]
) -> MergeTable:
    """Index priority-ordered ``rules`` (left, right, merged) and find their sufficient lookahead.

    If a word's unstable suffix starts with token b, or with a token that can merge into b, a later
    rule (a, b) makes the preceding a unstable too. ``lookaheads`` tracks, for each token, the byte
    length of the longest unstable suffix found so far that starts with it.
    """
    widths = dict.fromkeys([*inner, *final], 1)
    lookaheads, left_child = {}, {}
    for left, right, merged in rules:
        if left not in widths or right not in widths or merged in widths:
            raise ValueError("each merge must join earlier tokens into a new one")
        right_lookahead, prefix = 0, right
        while prefix is not None:
            right_lookahead = max(right_lookahead, lookaheads.get(prefix, 0))
            prefix = left_child.get(prefix)
        lookaheads[left] = max(lookaheads.get(left, 0), widths[left] + right_lookahead)
        widths[merged], left_child[merged] = widths[left] + widths[right], left
    ranks = {left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)}
    return MergeTable(
        pairs=pd.Index(ranks, dtype=np.int64),
        ranks=ranks,
        products=np.array([merged for _, _, merged in rules], np.int64),
        inner=np.array(inner),
        final=np.array(final),
        widths=np.array([widths.get(token, 0) for token in range(max(widths) + 1)]),
        lookahead=max(lookaheads.values(), default=0),
    )


def advance_transducer(
    merges: MergeTable,
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    complete: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one transducer step for a batch of words, given their unread byte ranges in ``data``.

    Merges one window per word and emits the tokens that end before its trailing lookahead region.
    All tokens are emitted if the word is ``complete`` and ends in the window. Returns the token
    ids, the word index of each token, and the new start offsets, which are the only state.
    """
    sizes = np.minimum(ends - starts, merges.window)
    is_last_window = (starts + sizes == ends) & complete
    word_idx, positions = expand_runs(sizes)
    symbols = merges.inner[data[starts[word_idx] + positions]]
    symbols[sizes_to_offsets(sizes)[1:][is_last_window] - 1] = merges.final[
        data[ends[is_last_window] - 1]
    ]
    _apply_merges(merges, symbols, sizes)
    token_starts = np.flatnonzero(symbols != _ABSORBED)
    ids = symbols[token_starts]
    word_idx = word_idx[token_starts]
    is_stable = is_last_window[word_idx] | (
        positions[token_starts] + merges.widths[ids]
        < sizes[word_idx] - merges.lookahead
    )
    ids = ids[is_stable]
    word_idx = word_idx[is_stable]
    return (
        ids,
        word_idx,
        starts
        + np.bincount(word_idx, merges.widths[ids], len(starts)).astype(np.int64),
    )


def encode_words(
    merges: MergeTable, data: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words at ``offsets`` in ``data``; return token ids and per-word token offsets."""
    data = np.frombuffer(data, np.uint8)
    starts = offsets[:-1].copy()
    ends = offsets[1:]
    emitted = [np.empty((2, 0), np.int64)]
    while len(pending := np.flatnonzero(starts < ends)):
        ids, word_idx, starts[pending] = advance_transducer(
            merges, data, starts[pending], ends[pending], True
        )
        emitted.append(np.array([ids, pending[word_idx]]))
    ids, word_idx = np.hstack(emitted)
    return ids[np.argsort(word_idx, kind="stable")], sizes_to_offsets(
        np.bincount(word_idx, minlength=len(ends))
    )


def decode_bytes(token_bytes: Iterable[bytes]) -> Iterator[str]:
    """Incrementally decode token bytes as UTF-8, allowing tokens to end mid-character.

    The decoder buffers at most three bytes of an incomplete character. Invalid UTF-8 is replaced
    with U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    yield from map(decoder.decode, token_bytes)
    yield decoder.decode(b"", final=True)


def _apply_merges(merges: MergeTable, symbols: np.ndarray, sizes: np.ndarray) -> None:
    """Fully merge each window of ``symbols`` in place, lowest rank first and leftmost on ties."""

    def get_pair_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = symbols[positions[left]] << 32 | symbols[positions[right]]
        return merges.pairs.get_indexer(pairs) & _NO_MERGE

    positions = np.arange(len(symbols))
    ranks = get_pair_ranks(positions, np.roll(positions, -1))
    ranks[sizes_to_offsets(sizes)[1:] - 1] = _NO_MERGE
    for _ in range(_MAX_VECTORIZED_ROUNDS):
        if not len(sizes):
            return
        offsets = sizes_to_offsets(sizes)
        best_merges = np.minimum.reduceat(
            ranks << 32 | np.arange(len(ranks)), offsets[:-1]
        )
        has_merge = best_merges >> 32 != _NO_MERGE
        idx = best_merges[has_merge] & 0xFFFFFFFF
        symbols[positions[idx]], symbols[positions[idx + 1]] = (
            merges.products[ranks[idx]],
            _ABSORBED,
        )
        idx_with_prev = idx[idx > offsets[:-1][has_merge]]
        idx_with_next = idx[idx + 2 < offsets[1:][has_merge]]
        ranks[idx] = _NO_MERGE
        ranks[idx_with_prev - 1] = get_pair_ranks(idx_with_prev - 1, idx_with_prev)
        ranks[idx_with_next] = get_pair_ranks(idx_with_next, idx_with_next + 2)
        is_active = np.repeat(has_merge, sizes)
        is_active[idx + 1] = False
        positions, ranks, sizes = (
            positions[is_active],
            ranks[is_active],
            sizes[has_merge] - 1,
        )
    for start, end in pairwise(sizes_to_offsets(sizes)):
        symbols[positions[start:end]] = _merge_by_heap(
            merges, symbols[positions[start:end]].tolist()
        )


def _merge_by_heap(merges: MergeTable, window: list[int]) -> list[int]:
    symbols = [_ABSORBED, *window, _ABSORBED]
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(symbols) + 1))

    def get_pair_rank(idx: int) -> int:
        return merges.ranks.get(symbols[idx] << 32 | symbols[next_idx[idx]], _NO_MERGE)

    heap = sorted((get_pair_rank(idx), idx) for idx in range(len(window)))
    while heap[0][0] != _NO_MERGE:
        rank, idx = heapq.heappop(heap)
        if get_pair_rank(idx) == rank:
            symbols[idx], symbols[next_idx[idx]] = int(merges.products[rank]), _ABSORBED
            next_idx[idx] = next_idx[next_idx[idx]]
            prev_idx[next_idx[idx]] = idx
            for left in (prev_idx[idx], idx):
                heapq.heappush(heap, (get_pair_rank(left), left))
    return symbols[1:-1]
