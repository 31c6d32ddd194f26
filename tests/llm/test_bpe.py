"""Test the BPE transducers against whole-word merging and the ``tokenizers`` library."""

import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    create_df_with_conflicting_columns,
    random_sentence,
    sample_rows,
    save_tables,
)
from tests.support.compare import assert_same_rows
from tierhouse.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from tierhouse.llm.queries import token_round_trip, load_word_vocabulary
from tierhouse.llm.transducers import (
    advance_transducer,
    compile_merges,
    decode_bytes,
    encode_words,
)

pytestmark = pytest.mark.side_by_side
BYTE_VALUES = list(range(256))
TEXT_FRAGMENTS = [
    "a",
    "The",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\0",
    "'s",
    "'LL",
]
TEXT_FRAGMENTS += [
    "e\u0301",
    "\u0301",
    "ΟΔΟΣ",
    "İ",
    "ß",
    "語",
    "😀",
    "\u0898\u0323",
    "\u1c89",
    "\u0558",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "12",
    ".",
    ",!",
]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def edge_case_texts():
    rng = random.Random(0)
    mixed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(300)
    ]
    unspaced_texts = [
        "a" * 20_001,
        "!" * 9_000,
        random_sentence(rng, 8000).replace(" ", ""),
        "語😀" * 2000,
    ]
    return [None, "", " ", *mixed_texts, *unspaced_texts, random_sentence(rng, 60_000)]


def reference_bpe_merge(rules, word):
    symbols = list(word)
    for left, right, merged_id in rules:
        pos = 0
        while pos < len(symbols) - 1:
            if symbols[pos : pos + 2] == [left, right]:
                symbols[pos : pos + 2] = [merged_id]
            pos += 1
    return symbols


def test_streaming_matches_whole_word_merging_for_random_merge_rules():
    rng = random.Random(1)
    for _ in range(150):
        known_ids, rules = [0, 1, 2], []
        for merged_id in range(256, 256 + rng.randrange(12)):
            pair = tuple(rng.choices(known_ids, k=2))
            if all(rule[:2] != pair for rule in rules):
                rules.append((*pair, merged_id))
                known_ids.append(merged_id)
        data, word_offsets = bytes(rng.choices([0, 0, 1, 2], k=500)), np.array(
            [0, 400, 400, 401, 500]
        )
        ids, token_offsets = encode_words(
            compile_merges(rules, BYTE_VALUES, BYTE_VALUES), data, word_offsets
        )
        expected = [
            reference_bpe_merge(rules, data[start:end])
            for start, end in zip(word_offsets, word_offsets[1:])
        ]
        assert [
            word.tolist() for word in np.split(ids, token_offsets[1:-1])
        ] == expected


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token():
    rules = [(n, n + 1, 256 + n) for n in reversed(range(20))]
    assert (
        reference_bpe_merge(rules, range(20))[0]
        != reference_bpe_merge(rules, range(21))[0]
    )
    assert compile_merges(rules, BYTE_VALUES, BYTE_VALUES).lookahead == 20
    assert compile_merges(rules[::-1], BYTE_VALUES, BYTE_VALUES).lookahead == 1
    with pytest.raises(ValueError, match="earlier tokens"):
        compile_merges([(256, 0, 257), (0, 0, 256)], BYTE_VALUES, BYTE_VALUES)


def test_tokens_emitted_mid_word_are_final(spark):
    merges = load_word_vocabulary(spark).merges
    pending = b""
    emitted = []
    word = random_sentence(random.Random(2), 3000).lower().replace(" ", "").rstrip(".")
    for offset in range(0, len(word), 100):
        pending += word[offset : offset + 100].encode()
        buffer_args = (
            np.frombuffer(pending, np.uint8),
            np.array([0]),
            np.array([len(pending)]),
        )
        ids, _, [consumed] = advance_transducer(
            merges, *buffer_args, complete=offset + 100 >= len(word)
        )
        emitted = emitted + ids.tolist()
        pending = pending[consumed:]
        assert len(pending) <= merges.lookahead + merges.widths.max()
    assert (
        emitted
        == Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")).encode(word).ids
    )


def test_decode_bytes_buffers_incomplete_utf8_sequences():
    chunks = [b"a\xf0\x9f", b"\x98", b"\x80b", b"\xff\xc3"]
    assert list(decode_bytes(chunks)) == ["a", "", "😀b", "\ufffd", "\ufffd"]


def test_round_trip_digests_match_reference_tokenizer(spark, sample, tmp_path):
    rows = [
        *sample_rows(sample, "documents", "doc_id", "text"),
        *enumerate(edge_case_texts()),
    ]
    rows += [(None, "no id")] * 2
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    actual = token_round_trip(
        spark,
        save_tables(
            tmp_path, documents=create_df_with_conflicting_columns(spark, rows)
        ),
    )
    assert_same_rows(actual, expected)


def test_whitespace_preserving_tokenizer_round_trips_losslessly(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = edge_case_texts()
    vocabulary = load_vocabulary(spark, path)
    tokenizer = Tokenizer.from_file(path)
    encoded = encode_texts(
        create_df_with_conflicting_columns(spark, enumerate(texts)), vocabulary
    )
    assert dict(encoded.collect()) == {
        doc_id: tokenizer.encode(text or "").ids for doc_id, text in enumerate(texts)
    }
    assert_same_rows(
        decode_tokens(encoded, vocabulary), enumerate(text or "" for text in texts)
    )


def test_readable_decoding_skips_null_and_out_of_range_token_ids(spark):
    ids = (
        Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
        .encode("Héllo  語!")
        .ids
    )
    rows = [
        (1, ids),
        (2, None),
        (3, []),
        (None, [None, -1, 10**6]),
        (4, [ids[0], None]),
    ]
    encoded = create_df_with_conflicting_columns(
        spark, rows, "doc_id long, token_ids array<int>"
    )
    expected = [(1, "héllo 語 ! "), (2, ""), (3, ""), (None, ""), (4, "h")]
    assert_same_rows(
        decode_tokens(encoded, load_word_vocabulary(spark), readable=True), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_empty_input_and_null_text_produce_no_tokens(spark, rows):
    actual = encode_texts(
        create_df_with_conflicting_columns(spark, rows), load_word_vocabulary(spark)
    ).collect()
    assert [row.token_ids for row in actual] == [[]] * len(rows)
