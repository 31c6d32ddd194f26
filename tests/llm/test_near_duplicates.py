"""Test DartMinHash signatures and check document clusters against a brute-force comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    create_df_with_conflicting_columns,
    random_sentence,
    sample_rows,
    reference_connected_components,
    random_words,
)
from tests.support.compare import assert_same_rows
from tierhouse.llm.darts import dart_minhash_signatures
from tierhouse.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from tierhouse.llm.queries import document_duplicates
from tierhouse.llm.tiles import deal_tiles


def brute_force_duplicates(rows):
    def count_shingles(text):
        words = (text or "").lower().encode().split()
        return Counter(
            hash(tuple(words[n : n + 5])) for n in range(max(1, len(words) - 4))
        )

    def total_weight(counts):
        return sum(1 + math.log(count) for count in counts.values())

    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(
            [(n, count_shingles(text)) for n, text in rows], 2
        )
        if not left.keys().isdisjoint(right)
        and total_weight(left & right) / total_weight(left | right) >= 0.8
    ]
    return [
        (n, cluster_id, n == cluster_id)
        for n, cluster_id in reference_connected_components(dict(rows), edges).items()
    ]


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        edited[position] = f"edit{rng.randrange(10**6)}"
    return edited


@pytest.mark.parametrize("scale", [0.3, 1, 5000])
@pytest.mark.parametrize("size", [2, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(size, scale):
    weights = np.random.default_rng(size).uniform(0.2, 3, (2, size)) * scale
    elements = np.tile(np.arange(size, dtype=np.uint64), 2)
    left, right = dart_minhash_signatures(
        np.repeat([0, 1], size), elements, weights.ravel(), 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(similarity, abs=0.03)
    [unbatched] = dart_minhash_signatures(
        np.zeros(size, int), elements[:size], weights[1], 4000
    )
    assert (unbatched == right).all() and len(set(unbatched)) == 4000


@pytest.mark.side_by_side
def test_sample_clusters_match_brute_force(spark, sample):
    expected = brute_force_duplicates(
        sample_rows(sample, "documents", "doc_id", "text")
    )
    assert not all(kept for *_, kept in expected)
    assert_same_rows(document_duplicates(spark, sample), expected)


@pytest.mark.side_by_side
def test_groups_larger_than_a_tile_match_brute_force(spark):
    rng = random.Random(0)
    original = random_words(rng, 150)
    passage = random_words(rng, 100)
    chain = [random_words(rng, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(120)
    ]
    overlapping = [passage + random_words(rng, rng.randint(8, 40)) for _ in range(80)]
    texts = [*variants, *chain, *overlapping, *[variants[0]] * 100]
    rng.shuffle(texts)
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    expected = brute_force_duplicates(rows)
    assert 30 < sum(kept for *_, kept in expected) < 200
    assert_same_rows(
        cluster_near_duplicates(
            create_df_with_conflicting_columns(spark, rows), chunk_members=16
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("passage_words", "likeness"),
    [
        (40, SimilarityConfig(bands=80, band_length=2)),
        (150, SimilarityConfig(bands=8, band_length=1)),
    ],
    ids=["crowds the buckets", "makes one neighbourhood"],
)
def test_shared_passage_does_not_inflate_candidate_pairs(
    spark, monkeypatch, passage_words, likeness
):
    rng, group_sizes = random.Random(4), []
    passage = random_words(rng, passage_words)
    texts = [passage + random_words(rng, 45) for _ in range(900)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:100]]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]

    def deal_tiles_spy(members, capacity, scratch):
        group_sizes.append(
            dict(members.filter("NOT settled").groupBy("group").count().collect())
        )
        return deal_tiles(members, capacity, scratch)

    monkeypatch.setattr("tierhouse.llm.tiles.deal_tiles", deal_tiles_spy)
    result_df = cluster_near_duplicates(
        create_df_with_conflicting_columns(spark, rows), likeness, chunk_members=12
    )
    assert_same_rows(result_df, [(n, n % 900, n < 900) for n in range(1000)])
    # However many texts share the passage, no group has more than four chunks to compare pairwise.
    assert group_sizes and all(
        size <= 4 * 12 for groups in group_sizes for size in groups.values()
    )


@pytest.mark.side_by_side
def test_clusters_edge_case_rows(spark):
    long_text = random_sentence(random.Random(1), 100_000)
    clusters = [
        [(1, None), (2, ""), (3, " \n")],
        [(4, "Two Wörds"), (5, "two\tWÖRDS "), (5, "two\tWÖRDS ")],
        [(6, "wörds two")],
        [(7, long_text), (8, long_text + " and one more thing")],
        [(9, long_text[: len(long_text) // 2])],
        [(10, "a b c d e f g h"), (11, "a b c d e f g h i")],
        [(12, "ha " * 10)],
        [(13, "ha " * 100)],
        [(17, "la li " * 900 + random_sentence(random.Random(2), 30))],
        [(18, "la li " * 900 + random_sentence(random.Random(3), 30))],
        [(14, "one id"), (15, "one id"), (15, "two texts"), (16, "two texts")],
    ]
    rows = [*sum(clusters, []), (None, "one id")]
    expected = {
        (n, cluster[0][0], n == cluster[0][0])
        for cluster in clusters
        for n, _ in cluster
    }
    assert_same_rows(
        cluster_near_duplicates(create_df_with_conflicting_columns(spark, rows)),
        expected,
    )


@pytest.mark.side_by_side
def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(
        create_df_with_conflicting_columns(spark, [])
    ).isEmpty()
