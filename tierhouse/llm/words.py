"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tierhouse.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    get_bytes_and_offsets,
    mix64,
    expand_runs,
    to_string_array,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_columns``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(
        col("doc_id").cast("long"), text.alias("text"), *extra_columns
    )


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in ``data``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = self.data.translate(None, self.separators)
        return to_string_array(
            word_bytes, sizes_to_offsets(self.ends - self.starts), pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
            return combine_hashes(mix64(blocks[starts] << excess_bits), remaining_bytes)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        word_idx, block_idx = expand_runs((lengths - 1) >> 3)
        offsets = 8 * block_idx + 8
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> WordSpans:
    """Split ``texts`` into words on ``separators``, which must be ASCII and include a space."""
    data, text_offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.fill_null(""), "", " ")
    )
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(
        data, separators, starts, ends, np.searchsorted(starts, text_offsets)
    )
