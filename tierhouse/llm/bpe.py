"""Byte-level BPE encoding and decoding using a ``tokenizers`` tokenizer file.

The library handles only normalisation and pre-tokenization, so that its Unicode tables apply.
BPE merges and decoding use this package's transducers. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from tierhouse.llm.arrays import (
    Batches,
    sizes_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    to_string_array,
    iter_text_blocks,
)
from tierhouse.llm.transducers import (
    MergeTable,
    compile_merges,
    decode_bytes,
    encode_words,
)
from tierhouse.llm.words import select_texts
from tierhouse.sources.folder import Folder

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100)
)
# Marks bytes that cannot start a UTF-8 whitespace character.
_VISIBLE_BYTE_MASK = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)
_BLOCK_BYTES = 2 << 20
_CACHED_CHUNKS, _LONGEST_CACHED = 300_000, 64
_CHUNKS_PER_STEP = 8192
_TOKENS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """A parsed tokenizer file, with two decoding tables indexed by token id.

    ``readable`` holds each token's raw bytes, with a trailing space for end-of-word tokens.
    ``declared``, joined by ``separator``, matches the output of the file's own decoder. If the file
    has no decoder, tokens keep their vocabulary form and are separated by spaces.
    """

    normalizer: Normalizer | None
    splitter: PreTokenizer
    special: dict[str, int]
    merges: MergeTable
    readable: list[bytes]
    declared: list[bytes]
    separator: str


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a tokenizer file from any path accessible to Spark.

    The pre-tokenizer must be byte-level. It must split before each space that precedes a visible
    character and before each full stop or comma that follows a letter. Unsupported options that
    would change the token ids raise ``ValueError``.
    """
    folder, _, filename = path.rpartition("/")
    config_json = Folder(spark, folder or ".").read_text(filename)
    config = json.loads(config_json)
    tokenizer = Tokenizer.from_str(config_json)
    model = config["model"]
    added_tokens = config["added_tokens"]
    decoder_type = (config["decoder"] or {}).get("type")
    if (
        model["type"] != "BPE"
        or '"ByteLevel", "add_prefix_space": false'
        not in json.dumps(config["pre_tokenizer"])
        or decoder_type not in (None, "ByteLevel")
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(
            t[key]
            for t in added_tokens
            for key in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or any(char in token["content"] for token in added_tokens for char in " .,")
    ):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    token_to_id = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = [
        chr(code) for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
    ]
    merge_pairs = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    merges = compile_merges(
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merge_pairs
        ],
        inner=[token_to_id[char] for char in alphabet],
        final=[token_to_id[char + suffix] for char in alphabet],
    )
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocab_size = max((token_to_id | special_tokens).values()) + 1
    vocab_tokens = [b""] * vocab_size
    readable = [b""] * vocab_size
    for token, token_id in (token_to_id | special_tokens).items():
        vocab_tokens[token_id] = readable[token_id] = token.encode()
        if token not in special_tokens and (width := int(merges.widths[token_id])):
            readable[token_id] = _bytes(token[:width]) + b" " * (width < len(token))
    declared, separator = (readable, "") if decoder_type else (vocab_tokens, " ")
    return Vocabulary(
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
        special_tokens,
        merges,
        readable,
        declared,
        separator,
    )


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's text without truncation, returning ``doc_id`` and ``token_ids``.

    No special tokens are added, but those already in the text map to their ids. Null or empty text
    produces no tokens. Duplicate rows and rows with a null id are encoded normally, extra columns
    are ignored, and empty input produces empty output.
    """

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            token_ids = to_list_array(*encoder.encode(block["text"]))
            yield pa.record_batch({"doc_id": block["doc_id"], "token_ids": token_ids})

    return select_texts(documents).mapInArrow(
        encode_partition, "doc_id long, token_ids array<int>"
    )


def decode_tokens(
    encoded_df: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``; see :class:`Vocabulary`.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """

    def decode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        decoder = _make_decoder(vocabulary, readable)
        for batch in batches:
            ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
            offsets = sizes_to_offsets(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder(ids, offsets)}
            )

    tokens_df = encoded_df.selectExpr(
        "CAST(doc_id AS BIGINT)", "CAST(token_ids AS ARRAY<INT>)"
    )
    return tokens_df.mapInArrow(decode_partition, "doc_id long, text string")


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` and the ``decoded`` text.

    Ids are packed as little-endian unsigned 32-bit integers, the format that data loaders memory-map.
    """

    def round_trip_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        decoder = _make_decoder(vocabulary, readable)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            ids, offsets = encoder.encode(block["text"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "packed_ids": to_string_array(
                        ids.astype("<u4"), 4 * offsets, pa.binary()
                    ),
                    "decoded": decoder(ids, offsets),
                }
            )

    schema = "doc_id long, packed_ids binary, decoded string"
    return select_texts(documents).mapInArrow(round_trip_partition, schema)


def _bytes(text: str) -> bytes:
    return (text if text.isascii() else text.translate(_CODE_POINT_TO_BYTE)).encode(
        "latin-1"
    )


def _find_split_points(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are word boundaries regardless of how the surrounding text is normalised."""
    codes = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = np.frombuffer(data.translate(_VISIBLE_BYTE_MASK), bool)
    is_letter = (codes | 0x20) - ord("a") < 26
    is_punctuation = (codes == ord(".")) | (codes == ord(","))
    is_boundary[:-2] = (codes[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _Encoder:
    """BPE encoder with a bounded cache of text chunks. The transducer runs only on cache misses."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary, self._cache = vocabulary, {}
        self._normalize = (
            vocabulary.normalizer.normalize_str if vocabulary.normalizer else str
        )
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the per-text offsets."""
        data, text_offsets = get_bytes_and_offsets(texts)
        split_points = _find_split_points(data, text_offsets)
        dict_array = to_string_array(
            data, split_points, pa.string()
        ).dictionary_encode()
        chunks = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, chunks))
        for cache_misses in batched(
            [i for i, ids in enumerate(encoded) if ids is None], _CHUNKS_PER_STEP
        ):
            for i, ids in zip(
                cache_misses, self._transduce([chunks[i] for i in cache_misses])
            ):
                encoded[i] = ids
                if (
                    len(self._cache) < _CACHED_CHUNKS
                    and len(chunks[i]) <= _LONGEST_CACHED
                ):
                    self._cache[chunks[i]] = ids
        ids, chunk_offsets = get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return (
            np.frombuffer(ids, np.int32),
            chunk_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _transduce(self, chunks: list[str]) -> list[bytes]:
        """Encode each chunk as packed ids. Special tokens use empty placeholders until after merging."""
        special_tokens = self._vocabulary.special
        pre_tokenize = self._vocabulary.splitter.pre_tokenize_str
        words, chunk_offsets, special_ids = [], [0], {}
        for chunk in chunks:
            for part in self._special.split(chunk):
                if part in special_tokens:
                    special_ids[len(words)] = special_tokens[part]
                    words.append("")
                else:
                    words += [word for word, _ in pre_tokenize(self._normalize(part))]
            chunk_offsets.append(len(words))
        word_offsets = sizes_to_offsets(list(map(len, words)))
        ids, id_offsets = encode_words(
            self._vocabulary.merges, _bytes("".join(words)), word_offsets
        )
        packed_ids = np.insert(
            ids, id_offsets[list(special_ids)], list(special_ids.values())
        ).astype(np.int32)
        split_points = id_offsets[chunk_offsets] + np.searchsorted(
            list(special_ids), chunk_offsets
        )
        return (
            to_string_array(packed_ids, 4 * split_points, pa.binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def _make_decoder(vocabulary: Vocabulary, readable: bool) -> Callable[..., pa.Array]:
    """Build a function that decodes flattened token ids and per-text offsets into strings."""
    separator = "" if readable else vocabulary.separator
    tokens = vocabulary.readable if readable else vocabulary.declared
    id_to_bytes = pa.array(
        [t and separator.encode() + t for t in tokens], pa.large_binary()
    )

    def iter_token_bytes(ids: np.ndarray) -> Iterator[bytes]:
        for start in range(0, len(ids), _TOKENS_PER_STEP):
            batch = ids[start : start + _TOKENS_PER_STEP]
            yield id_to_bytes.take(
                batch[(batch >= 0) & (batch < len(tokens))]
            ).buffers()[2].to_pybytes()

    def decode(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        texts = (
            "".join(decode_bytes(iter_token_bytes(ids[a:b])))
            for a, b in pairwise(offsets.tolist())
        )
        return pa.array([text.removeprefix(separator) for text in texts], pa.string())

    return decode
