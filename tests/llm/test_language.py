"""Language identification on held-out texts in languages that are made up for the tests."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    create_df_with_conflicting_columns,
    random_sentence,
    sample_rows,
    save_tables,
)
from tests.support.compare import assert_same_rows
from tierhouse.llm.language import (
    TrainingConfig,
    fit_languages,
    fit_temperature,
    predict_languages,
)
from tierhouse.llm.queries import language_predictions
from tierhouse.llm.sampling import deterministic_uniform, sample_below

pytestmark = pytest.mark.side_by_side
LABELLED_SCHEMA = "doc_id long, text string, lang string"
# The first two languages use the same letters in a different order.
SYLLABLES = {
    "open": ["ka", "to", "ri"],
    "shut": ["ak", "ot", "ir"],
    "rare": ["да", "не", "語"],
}


def generate_corpus(rng, **docs_per_language):
    labels = [
        lang for lang, num_docs in docs_per_language.items() for _ in range(num_docs)
    ]
    return [
        (doc_id, random_sentence(rng, 25, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample):
    true_labels = dict(sample_rows(sample, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, sample).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_training_ignores_held_out_and_null_labels(spark, tmp_path):
    ground_truth = generate_corpus(random.Random(0), open=40, shut=40)
    rows = [
        (
            doc_id,
            text,
            (
                "lie"
                if zlib.crc32(str(doc_id).encode()) % 4 == 2
                else None if doc_id % 5 == 0 else lang
            ),
        )
        for doc_id, text, lang in ground_truth
    ]
    predictions = language_predictions(
        spark,
        save_tables(
            tmp_path,
            documents=create_df_with_conflicting_columns(spark, rows, LABELLED_SCHEMA),
        ),
    )
    assert_same_rows(
        predictions.select("doc_id", "lang_pred"),
        [(doc_id, lang) for doc_id, _, lang in ground_truth],
    )


def test_model_trained_on_small_sample_handles_rare_language_and_edge_cases(spark):
    rng = random.Random(1)
    documents = create_df_with_conflicting_columns(
        spark, generate_corpus(rng, open=2000, shut=2000, rare=12), LABELLED_SCHEMA
    )
    model = fit_languages(documents, TrainingConfig(sample_rows=150))
    long_text = random_sentence(rng, 2000, SYLLABLES["open"]) + random_sentence(
        rng, 150_000, SYLLABLES["shut"]
    )
    rows = generate_corpus(rng, open=5, shut=5, rare=5) * 2 + [
        (None, long_text, "shut")
    ]
    rows += [(99, text, "und") for text in (None, "", "12 + 3 😀")]
    predictions = predict_languages(
        create_df_with_conflicting_columns(spark, rows, LABELLED_SCHEMA), model
    )
    assert_same_rows(
        predictions.drop("score"), [(doc_id, lang) for doc_id, _, lang in rows]
    )
    assert all(
        0.5 < row.score <= 1 or (row.lang_pred, row.score) == ("und", 0)
        for row in predictions.collect()
    )


def test_duplicates_do_not_dominate_sample(spark):
    rows = generate_corpus(random.Random(3), open=30, shut=30)
    documents = create_df_with_conflicting_columns(
        spark, rows + [rows[0]] * 3000, LABELLED_SCHEMA
    )
    assert (
        sample_below(
            documents.select("text", deterministic_uniform("text").alias("draw")), 1
        ).count()
        == 60
    )


def test_l1_penalty_produces_sparse_weights(spark):
    documents = create_df_with_conflicting_columns(
        spark, generate_corpus(random.Random(2), open=40, shut=40), LABELLED_SCHEMA
    )
    dense, sparse = (fit_languages(documents, TrainingConfig(l1=l1)) for l1 in (0, 0.3))
    assert 0 < len(sparse.features) < 0.7 * len(dense.features)


@pytest.mark.parametrize("exaggeration", [0.25, 4])
def test_temperature_scaling_corrects_over_and_underconfidence(exaggeration):
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(exaggeration * logits, labels) == pytest.approx(
        exaggeration, rel=0.1
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0)), ("only", ("only", 1))]
)
def test_handles_zero_or_one_training_language(spark, lang, expected):
    documents = create_df_with_conflicting_columns(
        spark, [(1, "some text", lang)], LABELLED_SCHEMA
    )
    assert_same_rows(
        predict_languages(documents, fit_languages(documents)), [(1, *expected)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    sf_dir = save_tables(
        tmp_path,
        documents=create_df_with_conflicting_columns(spark, [], LABELLED_SCHEMA),
    )
    assert language_predictions(spark, sf_dir).isEmpty()
