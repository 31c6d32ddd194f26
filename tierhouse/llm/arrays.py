"""Shared NumPy and Arrow helpers for tasks: hashing, ragged arrays and size-bounded batching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
STRIDE = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit ``values``."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine ``hashes`` with integer ``values`` element-wise into new hashes."""
    return mix64(hashes * STRIDE + values.astype(np.uint64, copy=False))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def split_by_cost(costs: np.ndarray, target_cost: int) -> Iterator[tuple[int, int]]:
    """Split ``costs`` into index ranges, each totalling less than ``target_cost`` plus its last element."""
    return pairwise(
        find_run_offsets(sizes_to_offsets(costs)[:-1] // target_cost).tolist()
    )


def iter_text_blocks(
    batches: Batches, size: int, row_size: int = 64
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of whole rows with about ``size`` bytes of ``text``, counting ``row_size`` extra per row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_by_cost(lengths + row_size, size):
            yield batch.slice(start, end - start)
            # Arrow's allocator would otherwise retain memory freed by this block, even across tasks.
            pa.default_memory_pool().release_unused()


def with_block_ids(blocks: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each block with an id that is unique across the tasks of the stage."""
    return enumerate(blocks, TaskContext.get().partitionId() << 24)


def rebatch_by_key(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so no group is split. Yield each batch with its group offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = find_run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield rows.slice(0, offsets[-1]), offsets
        remainder = rows.slice(offsets[-1]) if len(offsets) else None
    if remainder is not None:
        yield remainder, np.array([0, remainder.num_rows])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_string_array(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow binary or string array from ``data`` and byte ``offsets``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def compress_ints(values: np.ndarray) -> bytes:
    """Dictionary-encode and compress 64-bit integers. Long, repetitive arrays take about two bytes per value."""
    dict_array = pa.array(values).dictionary_encode()
    byte_planes = dict_array.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
    parts = (
        len(values).to_bytes(8),
        byte_planes.tobytes(),
        dict_array.dictionary.to_numpy().tobytes(),
    )
    return zstandard.compress(b"".join(parts), 1)


def decompress_ints(compressed: bytes, dtype: type) -> np.ndarray:
    """Restore an array compressed by :func:`compress_ints`."""
    data = zstandard.decompress(compressed)
    count = int.from_bytes(data[:8])
    indices = (
        np.frombuffer(data, np.uint8, 4 * count, 8)
        .reshape(4, -1)
        .T.copy()
        .view(np.int32)
    )
    return np.frombuffer(data[8 + 4 * count :], dtype)[indices.ravel()]
