"""Test the positional index against a brute-force search of every position in every text."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    create_df_with_conflicting_columns,
    fail_first_attempt,
    random_sentence,
    sample_rows,
    save_tables,
)
from tests.support.compare import assert_same_rows
from tierhouse.llm.phrase_index import build_index, compute_contamination, find_passages
from tierhouse.llm.queries import benchmark_contamination

pytestmark = pytest.mark.side_by_side
BENCHMARK_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(documents, items, window=10):
    """Yield each document's ID, word count, matched word count and sorted matching item IDs."""
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, words in ((doc_id, split(text)) for doc_id, text in documents):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def assert_matches_brute_force(result_df, documents, items):
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in brute_force_search(documents, items)
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(result_df.drop("n_near_items"), expected)


def test_sample_contamination_matches_brute_force(spark, sample):
    documents = sample_rows(sample, "documents", "doc_id", "text")
    items = sample_rows(sample, "benchmark", "item_id", "text")
    assert_matches_brute_force(benchmark_contamination(spark, sample), documents, items)


def test_edge_case_rows_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    leaked_text = random_sentence(rng, 25)
    items = [
        (9, leaked_text),
        (10, leaked_text),
        (10, leaked_text),
        (1, "É_x"),
        (2, None),
        (3, "?!"),
        (None, "no id"),
    ]
    texts = [
        None,
        "",
        "...",
        leaked_text.upper(),
        random_sentence(rng, 60_000) + leaked_text,
        "é x",
        "É, X",
        "É",
        "x",
    ]
    documents = [
        *enumerate(texts),
        (3, "No id."),
        (3, "No id."),
        (None, leaked_text[: len(leaked_text) // 2]),
    ]
    tables = {
        "documents": create_df_with_conflicting_columns(spark, documents),
        "benchmark": create_df_with_conflicting_columns(spark, items, BENCHMARK_SCHEMA),
    }
    assert_matches_brute_force(
        benchmark_contamination(spark, save_tables(tmp_path, **tables)),
        documents,
        items,
    )


def test_small_vocabulary_across_many_segments_and_benchmark_blocks(spark):
    rng = random.Random(1)

    def generate_texts(count, length_limit):
        sizes = rng.choices(range(3, length_limit), k=count)
        return list(
            enumerate(" ".join(rng.choices("aaabcd", k=size)) for size in sizes)
        )

    documents = generate_texts(150, 40)
    items = generate_texts(12, 12)
    index_df = build_index(
        fail_first_attempt(create_df_with_conflicting_columns(spark, documents)),
        segment_bytes=1000,
    )
    assert index_df.select("segment").distinct().count() > 10
    passages_df = find_passages(
        index_df,
        create_df_with_conflicting_columns(spark, items, BENCHMARK_SCHEMA),
        window=6,
        block_bytes=150,
    )
    actual = sorted(
        map(
            tuple,
            compute_contamination(index_df, passages_df).drop("near_items").collect(),
        )
    )
    assert actual == list(brute_force_search(documents, items, window=6))


def test_near_matches_respect_word_order_and_slack(spark):
    texts = [
        "x a b c d x",
        "a x b c x d",
        "a x b x c x d",
        "a c b d",
        "a b",
        "c d",
        "a a b b c d",
    ]
    index_df = build_index(
        create_df_with_conflicting_columns(spark, enumerate(texts)).coalesce(1)
    )
    passages_df = find_passages(
        index_df,
        create_df_with_conflicting_columns(spark, [(7, "a b c d")], BENCHMARK_SCHEMA),
        slack=2,
    )
    expected = [(0, "7", 1, 5, True), (1, "7", 0, 6, False)]
    assert_same_rows(
        passages_df.drop("segment", "doc_no").filter("doc_id < 6"), expected
    )
    near_matches_df = (
        compute_contamination(index_df, passages_df)
        .filter("size(near_items) = 1")
        .select("doc_id", "n_hit")
    )
    assert_same_rows(near_matches_df, [(1, 0), (6, 0)])


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, documents, items):
    index_df = build_index(create_df_with_conflicting_columns(spark, documents))
    result_df = compute_contamination(
        index_df,
        find_passages(
            index_df, create_df_with_conflicting_columns(spark, items, BENCHMARK_SCHEMA)
        ),
    )
    assert sorted(row[:4] for row in result_df.collect()) == list(
        brute_force_search(documents, items)
    )
