"""Test the label model on votes of known accuracy and the quality scorer on held-out labels."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    create_df_with_conflicting_columns,
    random_sentence,
    sample_rows,
    random_words,
)
from tests.support.compare import assert_same_rows
from tierhouse.llm.quality import (
    ABSTAIN,
    GOOD,
    JUNK,
    fit_label_model,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from tierhouse.llm.queries import quality_scores

pytestmark = pytest.mark.side_by_side


def junk(rng, kind):
    """Generate synthetic, deliberately corrupted text of the given kind."""
    words = random_words(rng, 80)
    return [
        " ".join(word + "$$$" for word in words),
        " | ".join(words),
        "!! ".join(words[:20] * 4).upper(),
        " ".join(word for word in words[:4] for _ in range(20)),
    ][kind % 4]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.55])
    is_good = rng.random(40_000) < 0.7
    is_correct = rng.random((len(is_good), len(accuracies))) < accuracies
    votes = np.where(is_correct == is_good[:, None], GOOD, JUNK)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prior[1] == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == JUNK).sum(axis=1)
    assert ((model.chance_of_good(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean() + 0.03


def test_sample_predictions_match_held_out_labels(spark, sample):
    kept_by_id = dict(quality_scores(spark, sample).select("doc_id", "kept").collect())
    labels = sample_rows(sample, "labels", "doc_id", "quality")
    assert all(kept_by_id[doc_id] for doc_id, is_good in labels if is_good)
    assert (
        np.mean([not kept_by_id[doc_id] for doc_id, is_good in labels if not is_good])
        >= 0.9
    )


def test_model_fit_on_small_sample_generalizes_to_unseen_and_edge_case_rows(spark):
    rng = random.Random(0)
    corpus = [random_sentence(rng, 80) for _ in range(900)] + [
        junk(rng, n) for n in range(200)
    ]
    model = fit_quality(
        create_df_with_conflicting_columns(spark, enumerate(corpus)), sample_rows=400
    )
    good_texts = [random_sentence(rng, n) for n in (1, 3, 30, 300, 100_000)] + [
        "Ça coûte 12 euros, Zoë."
    ]
    junk_texts = [
        None,
        "",
        " \n",
        *(junk(rng, n) for n in range(8)),
        random_sentence(rng, 50) + " buy" * 5000,
    ]
    rows = [(1, text) for text in good_texts * 2] + [
        (None, text) for text in junk_texts
    ]
    scored_rows = score_quality(
        create_df_with_conflicting_columns(spark, rows), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        row.kept == (row.doc_id == 1) for row in scored_rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_filters_junk_rows_without_a_shuffle(spark):
    rng = random.Random(3)
    good_rows = [(n, random_sentence(rng, 80)) for n in (None, *range(60))] * 2
    junk_rows = [
        (0, None),
        (1, ""),
        (None, junk(rng, 0)),
        *((n, junk(rng, n)) for n in range(12)),
    ]
    documents_df = create_df_with_conflicting_columns(spark, good_rows + junk_rows)
    filtered_df = filter_by_quality(documents_df, fit_quality(documents_df))
    assert filtered_df.dtypes == documents_df.dtypes
    assert_same_rows(filtered_df.select("doc_id", "text"), good_rows)
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_learns_rare_junk_patterns(spark):
    rng = random.Random(2)
    repeated_words = " ".join(f"{word} {word}" for word in random_words(rng, 50))
    rare_junk = [
        random_sentence(rng, 9) * 50,
        random_sentence(rng, 90).upper(),
        " ".join(map(str, range(200))),
        repeated_words,
    ]
    corpus = (
        rare_junk
        + [junk(rng, n) for n in range(400)]
        + [random_sentence(rng, 40) for _ in range(4000)]
    )
    documents_df = create_df_with_conflicting_columns(spark, enumerate(corpus))
    rejected_df = score_quality(
        documents_df, fit_quality(documents_df, sample_rows=500)
    ).filter("NOT kept")
    assert sorted(row.doc_id for row in rejected_df.collect()) == list(range(404))


@pytest.mark.parametrize(("n_good", "n_junk"), [(200, 0), (1, 0), (3, 1), (0, 0)])
def test_keeps_good_texts_in_clean_or_tiny_corpus(spark, n_good, n_junk):
    rng = random.Random(1)
    texts = [random_sentence(rng, 60) for _ in range(n_good)] + [
        junk(rng, n) for n in range(n_junk)
    ]
    documents_df = create_df_with_conflicting_columns(spark, enumerate(texts))
    scored_rows = (
        score_quality(documents_df, fit_quality(documents_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [True] * n_good + [False] * n_junk
