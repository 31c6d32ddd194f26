"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams, TF-IDF weighted and L2-normalised. The weights are trained with
follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose L1 penalty keeps them sparse.
Probabilities are calibrated by temperature scaling on a holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from tierhouse.llm.arrays import (
    Batches,
    sizes_to_offsets,
    to_list_array,
    find_run_offsets,
    iter_text_blocks,
)
from tierhouse.llm.sampling import deterministic_uniform, sample_below, fit_in_task
from tierhouse.llm.words import select_texts

UNDETERMINED = "und"

_HASH_BITS, _LONGEST_NGRAM = 18, 3
_NUM_FEATURES = 1 << _HASH_BITS
# Keep blocks small enough that a row index and a feature index can be packed into 32 bits.
_BLOCK_BYTES = 1 << 17
_CHARACTERS_PER_STEP = 1 << 19
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = 2654435761
_MAX_LANGUAGES = 500
_CALIBRATION_STRIDE = 5
_TEMPERATURE_GRID = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for FTRL training.

    Training uses at most ``sample_rows`` rows, split evenly across languages, and distributes the
    ``steps`` among languages round-robin. ``rate`` and ``damping`` control the per-coordinate
    learning rate; ``l1`` and ``l2`` are the elastic net penalties.
    """

    sample_rows: int = 8_000
    steps: int = 16_000
    rate: float = 2.0
    damping: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``weights`` has one row per language and one column per entry in ``features``; all other
    features have zero weight. There is no class prior, so frequent languages are not favoured.
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_languages(
    documents: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. If there are none, the model is empty.
    """
    labelled_df = documents.selectExpr("string(text) AS text", "string(lang) AS lang")
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    language_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect())
    )
    if len(language_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    if not language_counts:
        empty = np.zeros(0, np.int64)
        return LanguageModel(
            [], np.ones(_NUM_FEATURES, np.float32), empty, empty[None], 1.0
        )
    idf = _compute_idf(labelled_df, sum(language_counts.values()))
    languages = list(language_counts)
    counts = list(language_counts.values())
    label = array_position(lit(languages), col("lang")) - 1
    # Scaling the uniform draw by the language's row count approximates the rank within that language.
    ranked_df = labelled_df.select(
        "text",
        label.alias("label"),
        (deterministic_uniform("text") * lit(counts)[label]).alias("draw"),
    )
    rows_per_language = training.sample_rows / len(languages)
    examples_df = sample_below(ranked_df, rows_per_language).mapInArrow(
        partial(_build_examples, idf),
        "draw double, label long, features array<int>, values array<float>",
    )
    fitted_params = fit_in_task(
        examples_df,
        training.sample_rows,
        partial(_fit_classifier, training, len(languages)),
    )
    default_params = np.zeros(0, np.int64), np.zeros((len(languages), 0)), 1.0
    return LanguageModel(languages, idf, *(fitted_params or default_params))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its calibrated probability ``score`` for each row.

    Predictions use only the text, without truncation. Texts that are null or contain no letters
    get ``und`` with score 0, as does every text if the model is empty. Ties go to the language
    that sorts first. Duplicate rows and null ids are preserved, extra columns are ignored, and
    empty input returns an empty DataFrame.
    """
    return select_texts(documents).mapInArrow(
        partial(_predict_batches, model), "doc_id long, lang_pred string, score double"
    )


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text, their counts, and per-text offsets."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts), " " * _LONGEST_NGRAM, ""
    )
    code_points = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(padded).to_numpy()
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _HASH_BITS, lengths
    )
    # N-grams that start in the padding would cross into the next text, so assign them to a sentinel row.
    sentinel = len(texts) << _HASH_BITS
    row_prefixes[sizes_to_offsets(lengths)[1:, None] - np.arange(1, _LONGEST_NGRAM)] = (
        sentinel
    )
    row_prefixes = row_prefixes[: 1 - _LONGEST_NGRAM]
    chunk_counts = []
    for start in range(0, len(row_prefixes), _CHARACTERS_PER_STEP):
        prefixes = row_prefixes[start : start + _CHARACTERS_PER_STEP]
        hashes = np.zeros(len(prefixes), np.uint32)
        keys = []
        for pos in range(start, start + _LONGEST_NGRAM):
            hashes = (
                (hashes ^ hashes >> 15) + code_points[pos : pos + len(prefixes)]
            ) * _HASH_MULTIPLIER
            keys.append(prefixes | hashes >> (32 - _HASH_BITS))
        chunk_counts.append(np.unique(np.concatenate(keys), return_counts=True))
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunk_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    n_valid = np.searchsorted(keys, np.uint32(sentinel))
    keys, counts = keys[:n_valid], counts[:n_valid]
    return (
        (keys & (_NUM_FEATURES - 1)).astype(np.int64),
        counts,
        find_run_offsets(keys >> _HASH_BITS),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, counts, offsets = _ngram_counts(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values * values, offsets[:-1])), np.diff(offsets)
    )
    return features, values, offsets


def _compute_idf(documents: DataFrame, n_documents: int) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in iter_text_blocks(batches, _BLOCK_BYTES):
            np.add.at(doc_freqs, _ngram_counts(batch["text"])[0], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = documents.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), _NUM_FEATURES
    )
    return (1 + np.log((1 + n_documents) / (1 + doc_freqs))).astype(np.float32)


def _build_examples(idf: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_blocks(batches, _BLOCK_BYTES):
        features, values, offsets = _tf_idf(batch["text"], idf)
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "features": to_list_array(features.astype(np.int32), offsets),
                "values": to_list_array(values, offsets),
            }
        )


def _fit_classifier(
    training: TrainingConfig, n_languages: int, sample: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, float]:
    """Train with FTRL and return the features with non-zero weights, those weights, and the temperature."""
    labels = sample["label"].to_numpy()
    encoded = sample["features"].flatten().dictionary_encode()
    split_points = sizes_to_offsets(sample["features"].value_lengths().to_numpy())[1:-1]
    features = np.split(encoded.indices.to_numpy(), split_points)
    values = np.split(sample["values"].flatten().to_numpy(), split_points)
    is_holdout = np.zeros(len(labels), bool)
    schedule = []
    steps_per_language = 1 + min(training.steps, 20 * len(labels)) // n_languages
    for language in np.unique(labels):
        rows = np.flatnonzero(labels == language)
        is_holdout[rows[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
        schedule.append(np.resize(rows[~is_holdout[rows]], steps_per_language))

    def compute_ftrl_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        denominator = (training.damping + grad_norm) / training.rate + training.l2
        return (np.clip(z, -training.l1, training.l1) - z) / denominator

    z_state, grad_norms = np.zeros(
        (2, len(encoded.dictionary), n_languages), np.float32
    )
    for row in np.ravel(schedule, order="F"):
        z, grad_norm = z_state.take(features[row], axis=0), grad_norms.take(
            features[row], axis=0
        )
        weights = compute_ftrl_weights(z, grad_norm)
        errors = _softmax(values[row] @ weights)
        errors[labels[row]] -= 1
        gradient = np.outer(values[row], errors)
        new_grad_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
        z_state[features[row]] = (
            z + gradient - (new_grad_norm - grad_norm) / training.rate * weights
        )
        grad_norms[features[row]] = new_grad_norm
    weights = compute_ftrl_weights(z_state, grad_norms)
    logits = np.array(
        [values[row] @ weights[features[row]] for row in np.flatnonzero(is_holdout)]
    )
    is_nonzero = weights.any(axis=1)
    temperature = fit_temperature(logits, labels[is_holdout])
    return encoded.dictionary.to_numpy()[is_nonzero], weights[is_nonzero].T, temperature


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises cross-entropy; return 1 if ``labels`` is empty.

    Labels are smoothed with one uniform pseudo-observation. Otherwise a small, perfectly
    classified sample would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_languages = logits.shape[1]
    targets = (len(labels) * np.eye(n_languages)[labels] + 1 / n_languages) / (
        len(labels) + 1
    )
    losses = [
        -(targets * np.log(_softmax(logits / t) + 1e-300)).sum()
        for t in _TEMPERATURE_GRID
    ]
    return float(_TEMPERATURE_GRID[np.argmin(losses)])


def _predict_batches(
    model: LanguageModel, batches: Batches
) -> Iterator[pa.RecordBatch]:
    feature_to_column = np.full(_NUM_FEATURES, len(model.features))
    feature_to_column[model.features] = np.arange(len(model.features))
    weights = np.pad(model.weights, [(0, 0), (0, 1)])
    languages = pa.array([*model.languages, UNDETERMINED])
    for batch in iter_text_blocks(batches, _BLOCK_BYTES):
        features, values, offsets = _tf_idf(batch["text"], model.idf)
        columns = feature_to_column[features]
        logits = np.array(
            [np.add.reduceat(row[columns] * values, offsets[:-1]) for row in weights]
        )
        probs = _softmax(logits.T.astype(np.float64) / model.temperature)
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(model.languages)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": languages.take(
                    np.where(is_classifiable, probs.argmax(axis=1), len(languages) - 1)
                ),
                "score": is_classifiable * probs.max(axis=1),
            }
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
