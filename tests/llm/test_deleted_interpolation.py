"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.support import (
    create_df_with_conflicting_columns,
    random_sentence,
    save_tables,
)
from tierhouse.llm.deleted_interpolation import (
    count_ngrams,
    fit_weights,
    score,
    score_texts,
)
from tierhouse.llm.queries import language_model_scores

pytestmark = pytest.mark.side_by_side
NUM_LOG2_BUCKETS = 24


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def trigrams(text):
    padded = ["start", "start", *tokens(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def reference_ngram_counts(texts):
    """Count n-grams and their contexts. Context keys have None in place of the last word."""
    ngrams = [ngram[n:] for text in texts for ngram in trigrams(text) for n in range(3)]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def reference_estimates(counts, ngram, vocab_size):
    counts_by_order = [
        (counts[ngram[n:]], counts[(*ngram[n:-1], None)]) for n in (2, 1, 0)
    ]
    depth = sum(context_count > 0 for _, context_count in counts_by_order)
    bucket = depth * NUM_LOG2_BUCKETS + (
        int(math.log2(counts_by_order[depth - 1][1])) if depth > 1 else 0
    )
    return bucket, [
        1 / (vocab_size + 1),
        *(count / max(context_count, 1) for count, context_count in counts_by_order),
    ]


def generate_markov_text(rng, num_steps):
    """Generate text in which each word is usually determined by the previous two."""
    word_ids = [0, 1]
    for _ in range(num_steps):
        likely_id = (word_ids[-1] + word_ids[-2]) % 9
        word_ids.append(likely_id if rng.random() < 0.7 else rng.randrange(9))
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_counts_and_base_scores_match_reference_including_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t\n",
        "É é A a\x0bb\u00a0c",
        random_sentence(rng, 80_000),
        "x" * 300_000,
    ]
    texts += [random_sentence(rng, 40) for _ in range(60)]
    rows = [*enumerate(texts), *[(7, "a a")] * 2, (None, "q")]
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out_ids
        for token in tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    actual = language_model_scores(
        spark,
        save_tables(
            tmp_path, documents=create_df_with_conflicting_columns(spark, rows)
        ),
    ).collect()
    assert Counter(row[:5] + (round(row.base_score, 4),) for row in actual) == Counter(
        (
            doc_id,
            doc_id in held_out_ids,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            counts.total(),
            round(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens(text)
                ),
                4,
            ),
        )
        for doc_id, text in rows
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_weights_and_scores_match_leave_one_out_reference(spark):
    rng = random.Random(1)
    texts = [generate_markov_text(rng, 60) for _ in range(50)]
    ngram_counts = count_ngrams(
        create_df_with_conflicting_columns(spark, enumerate(texts)),
        expr("doc_id < 40"),
        block_bytes=900,
    )
    weights = fit_weights(ngram_counts)
    assert ngram_counts.blocks.count() > 10 and ngram_counts.totals.vocabulary == 10

    reference_counts, leave_one_out_estimates = reference_ngram_counts(texts[:40]), []
    for text in texts[:40]:
        remaining_counts = reference_counts - reference_ngram_counts([text])
        leave_one_out_estimates += [
            reference_estimates(remaining_counts, ngram, 10) for ngram in trigrams(text)
        ]
    [(bucket, _)] = Counter(
        bucket for bucket, _ in leave_one_out_estimates
    ).most_common(1)
    probabilities = np.array([row for b, row in leave_one_out_estimates if b == bucket])
    expected = np.full(4, 0.25)
    for _ in range(200):
        weighted_probs = probabilities * expected
        soft_counts = (weighted_probs / weighted_probs.sum(axis=1, keepdims=True)).sum(
            axis=0
        )
        expected = (soft_counts + 1) / (len(weighted_probs) + 4)
    assert weights[bucket][3] == pytest.approx(expected[3], abs=0.03)

    for row in score(ngram_counts, weights).collect():
        estimates = (
            reference_estimates(reference_counts, ngram, 10)
            for ngram in trigrams(texts[row.doc_id])
        )
        assert row.score == pytest.approx(
            sum(math.log10(weights[b] @ p) for b, p in estimates)
        )
        assert row.score > row.base_score
    next_words = [*(f"w{n}".encode() for n in range(9)), "end", "unknown"]
    for context in [
        (b"w1", b"w1"),
        ("unknown", b"w2"),
        (b"w3", "unknown"),
        ("start", "start"),
    ]:
        estimates = (
            reference_estimates(reference_counts, (*context, word), 10)
            for word in next_words
        )
        assert sum(weights[b] @ p for b, p in estimates) == pytest.approx(1)


def test_held_out_texts_do_not_affect_training(spark):
    rng = random.Random(2)
    rows = list(enumerate(generate_markov_text(rng, 30) for _ in range(10)))
    corpora = create_df_with_conflicting_columns(
        spark, rows
    ), create_df_with_conflicting_columns(
        spark, [*rows, (99, generate_markov_text(rng, 500))]
    )
    scored = (score_texts(corpus, expr("doc_id < 9")) for corpus in corpora)
    baseline_scores, extended_scores = (
        dict(scores.select("doc_id", "score").collect()) for scores in scored
    )
    assert baseline_scores == pytest.approx(
        {doc_id: extended_scores[doc_id] for doc_id in baseline_scores}
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "never seen")]], ids=["no rows", "no training rows"]
)
def test_all_words_map_to_unknown_token_without_training_data(spark, rows):
    actual = score_texts(
        create_df_with_conflicting_columns(spark, rows), lit(None)
    ).collect()
    assert [tuple(row) for row in actual] == [(1, True, 3, 0, 0, 0, 0, 1)] * len(rows)


def test_rejects_ngram_order_above_maximum(spark):
    with pytest.raises(ValueError, match="order"):
        score_texts(create_df_with_conflicting_columns(spark, []), lit(True), order=5)
