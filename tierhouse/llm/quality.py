"""A weakly supervised text quality classifier, trained on votes from heuristic labelling functions.

Expectation-maximisation over the votes on all documents estimates each function's accuracy
(Dawid-Skene). The posteriors serve as soft labels for a linear scorer on hashed words, word shapes
and text statistics, which generalises to texts on which the functions abstain or disagree.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, sqrt

from tierhouse.llm.arrays import (
    STRIDE,
    Batches,
    sizes_to_offsets,
    to_list_array,
    mix64,
    expand_runs,
    iter_text_blocks,
)
from tierhouse.llm.sampling import deterministic_uniform, fit_in_task
from tierhouse.llm.scratch import ScratchSpace
from tierhouse.llm.words import split_words, select_texts

JUNK, ABSTAIN, GOOD = range(3)


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes by thresholding the text ratio named by ``share``.

    It votes good at or below ``good``, junk at or above ``junk``, and abstains in between. Ratios
    are noisy for short texts, so the denominator is smoothed with ``harmless`` extra words.
    """

    share: str
    good: float
    junk: float
    harmless: int = 3


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", 0.03, 0.07),
    LabellingFunction("non_letters", 0.12, 0.25, harmless=30),
    LabellingFunction("capitals", 0.2, 0.4),
    LabellingFunction("words_ending_in_symbols", 0.1, 0.25),
    LabellingFunction("words_without_lower_case", 0.2, 0.35, harmless=15),
    LabellingFunction("words_repeating_the_last", 0.1, 0.3),
    LabellingFunction("words_repeating_a_recent_one", 0.15, 0.35),
    LabellingFunction("repeated_runs_of_three", 0.3, 0.6, harmless=30),
    LabellingFunction("repeated_runs_of_eight", 0.25, 0.6, harmless=30),
)

# Character classes, assigned per byte. Non-ASCII bytes count as lowercase letters.
_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)
_CHARACTER_CLASSES = {
    _LOWER: string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _PUNCTUATION: ".,;:?'\"()-",
    _SPACE: string.whitespace,
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in _CHARACTER_CLASSES.items()
            if chr(code) in chars
        ),
        _SYMBOL,
    )
    for code in range(256)
)
# Prior vote counts for junk and good texts. They prevent label switching and encode that each
# labelling function targets one type of junk, so it has low recall but rarely flags a good text.
_VOTE_PSEUDOCOUNTS = np.array([[4, 2, 4], [0.05, 0.95, 9]])
_BYTES_PER_WORD = 5
_BLOCK_BYTES = 1 << 20
_VOTE_PATTERN_SHAPE = (3,) * len(LABELLING_FUNCTIONS)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: ``prior[c]`` and ``confusion[c, labelling function, vote]``.

    The class ``c`` is 0 for junk and 1 for good.
    """

    prior: np.ndarray
    confusion: np.ndarray

    def chance_of_good(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        likelihood = self.confusion[:, np.arange(votes.shape[1]), votes].prod(axis=2)
        p_junk, p_good = self.prior[:, None] * likelihood
        return p_good / (p_junk + p_good)

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        p_junk, p_good = self.prior[:, None, None] * self.confusion
        return (p_junk[:, JUNK] + p_good[:, GOOD]) / (
            1 - p_junk[:, ABSTAIN] - p_good[:, ABSTAIN]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the scorer's weights, one per hashed feature."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality(
    documents: DataFrame, sample_rows: int = 8_000, hash_bits: int = 16
) -> QualityModel:
    """Fit the label model on every row with words, and the scorer on at most ``sample_rows``.

    Only the counts of the 3 ** 9 possible vote patterns are collected to the driver. The sample is
    stratified by pattern with square-root allocation, so that rare types of junk are represented.
    """
    texts = (
        select_texts(documents)
        .withColumn("draw", deterministic_uniform("doc_id", "text"))
        .drop("doc_id")
    )
    with ScratchSpace(documents.sparkSession, "votes") as scratch:
        doc_patterns = scratch.table(
            texts.mapInArrow(_count_vote_patterns, "draw double, pattern long")
        )
        pattern_counts = scratch.table(doc_patterns.groupBy("pattern").count())
        patterns, counts = (
            c.to_numpy() for c in pattern_counts.toArrow().sort_by("pattern").columns
        )
        label_model = fit_label_model(
            np.transpose(np.unravel_index(patterns, _VOTE_PATTERN_SHAPE)), counts
        )
        sample_keys = (
            doc_patterns.join(broadcast(pattern_counts), "pattern")
            .filter(
                col("draw") * sqrt("count") * float(np.sqrt(counts).sum()) < sample_rows
            )
            .select("draw")
            .distinct()
            .orderBy("draw")
            .limit(sample_rows)
        )
        sample = texts.join(broadcast(sample_keys), "draw", "semi").distinct()
        examples = sample.mapInArrow(
            partial(_build_examples, label_model, 1 << hash_bits),
            "draw double, label double, features array<int>, values array<float>",
        )
        weights = fit_in_task(
            examples, sample_rows, partial(_fit_scorer, 1 << hash_bits)
        )
    return QualityModel(
        label_model, np.zeros(1 << hash_bits) if weights is None else weights
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 50
) -> LabelModel:
    """Fit the label model by expectation-maximisation on ``votes`` rows weighted by ``counts``."""
    one_hot_votes = np.eye(3)[votes]
    p_good = 0.25 ** (votes == JUNK).sum(axis=1)
    for _ in range(iterations):
        expected_counts = np.array([1 - p_good, p_good]) * counts
        vote_counts = (
            np.tensordot(expected_counts, one_hot_votes, 1)
            + _VOTE_PSEUDOCOUNTS[:, None, :]
        )
        class_counts = expected_counts.sum(axis=1) + 1
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        p_good = model.chance_of_good(votes)
    return model


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score the quality of each document.

    Returns ``doc_id``, the scorer's ``score`` from 0 to 1, the label model's ``weak_label``, and
    ``kept``, which is true if the score is at least ``threshold``.

    Texts are never truncated. A text that is null or has no words scores 0. Duplicate rows and
    rows with a null id are scored normally. Extra columns are ignored, and empty input produces
    empty output.
    """
    scores = select_texts(documents).mapInArrow(
        partial(_score_batches, model), "doc_id long, score double, weak_label double"
    )
    return scores.withColumn("kept", scores["score"] >= threshold)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` would keep, with all their columns.

    Each row is scored on its own text during the scan, so no join or shuffle is needed.
    """

    def compute_scores(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        scores = [_TextMetrics(block["text"]).scores(model.weights) for block in blocks]
        return pa.array(np.concatenate(scores))

    text_col = coalesce(documents["text"].cast("string"), lit(""))
    return documents.filter(arrow_udf(compute_scores, "double")(text_col) >= threshold)


class _TextMetrics:
    """Statistics for a block of texts, shared by the labelling functions and the scorer."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        self.n_words = words.counts
        self._text = np.repeat(np.arange(len(texts)), self.n_words)
        self._words = words.hashes()
        byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
        class_mask = np.bitwise_or.reduceat(np.uint8(1) << byte_classes, words.starts)
        last_class = byte_classes[words.ends - 1]
        repeats_by_lag = np.array([self._repeats(lag) for lag in (1, 2, 3)])
        is_repeat = repeats_by_lag.any(axis=0)
        self._shapes = (
            class_mask.astype(np.int64) << 5
            | last_class << 2
            | repeats_by_lag[0] << 1
            | is_repeat
        )

        byte_offsets = np.append(words.starts, len(byte_classes))[words.bounds]
        bin_offsets = np.repeat(np.arange(len(texts)) * 8, np.diff(byte_offsets))
        class_counts = np.bincount(
            bin_offsets + byte_classes[byte_offsets[0] :], minlength=8 * len(texts)
        )
        class_counts = class_counts.reshape(-1, 8)[:, :_SPACE]
        byte_counts = {
            "symbols": class_counts[:, _SYMBOL],
            "non_letters": class_counts[:, _DIGIT:].sum(axis=1),
            "capitals": class_counts[:, _UPPER],
        }
        flagged_text_idx = {
            "words_ending_in_symbols": self._text[last_class == _SYMBOL],
            "words_without_lower_case": self._text[class_mask & (1 << _LOWER) == 0],
            "words_repeating_the_last": self._text[repeats_by_lag[0]],
            "words_repeating_a_recent_one": self._text[is_repeat],
            "repeated_runs_of_three": self._texts_of_repeated_runs(3),
            "repeated_runs_of_eight": self._texts_of_repeated_runs(8),
        }

        def compute_ratio(name: str, smoothing: int) -> np.ndarray:
            if name in byte_counts:
                return byte_counts[name] / (
                    class_counts.sum(axis=1) + _BYTES_PER_WORD * smoothing
                )
            return np.bincount(flagged_text_idx[name], minlength=len(texts)) / (
                self.n_words + smoothing
            )

        self._shares = np.transpose(
            [compute_ratio(lf.share, lf.harmless) for lf in LABELLING_FUNCTIONS]
        )

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labelling function."""
        good_max, junk_min = np.array(
            [(lf.good, lf.junk) for lf in LABELLING_FUNCTIONS]
        ).T
        return np.select(
            [self._shares <= good_max, self._shares >= junk_min], [GOOD, JUNK], ABSTAIN
        )

    def features(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix in COO format: (text index, feature index, value).

        Features are hashed into ``size`` buckets. Duplicate entries are to be summed.
        """
        word_weights = 1 / (self.n_words + LabellingFunction.harmless)[self._text]
        # Thermometer-encode each ratio in steps of 0.1, so a higher ratio can only add features.
        flat_idx, level = expand_runs(1 + (10 * self._shares.ravel()).astype(np.int64))
        text_idx, lf_idx = np.divmod(flat_idx, len(LABELLING_FUNCTIONS))
        ratio_features = (1 << 16) + 16 * lf_idx + level
        hashes = np.concatenate(
            [
                self._words,
                mix64(np.append(self._shapes, ratio_features).view(np.uint64)),
            ]
        )
        return (
            np.concatenate([self._text, self._text, text_idx]),
            (hashes & (size - 1)).view(np.int64),
            np.concatenate(
                [
                    word_weights,
                    word_weights,
                    np.where(level, 0.5, 1 / len(LABELLING_FUNCTIONS)),
                ]
            ),
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score each text with the given ``weights``. Texts with no words score 0."""
        text_idx, feature_idx, values = self.features(len(weights))
        return (self.n_words > 0) * _sigmoid(
            np.bincount(text_idx, weights[feature_idx] * values)
        )

    def _repeats(self, lag: int) -> np.ndarray:
        is_repeat = np.zeros(len(self._words), bool)
        is_repeat[lag:] = (self._words[lag:] == self._words[:-lag]) & (
            self._text[lag:] == self._text[:-lag]
        )
        return is_repeat

    def _texts_of_repeated_runs(self, ngram_size: int) -> np.ndarray:
        text_idx = self._text[ngram_size - 1 :]
        ngram_hashes = np.zeros(len(text_idx), np.uint64)
        for offset in range(ngram_size):
            ngram_hashes = (
                ngram_hashes * STRIDE + self._words[offset : offset + len(ngram_hashes)]
            )
        keys = text_idx << 44 | (ngram_hashes >> 20).view(np.int64)
        keys = np.sort(keys[text_idx == self._text[: len(text_idx)]])
        return keys[1:][keys[1:] == keys[:-1]] >> 44


def _count_vote_patterns(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        metrics = _TextMetrics(block["text"])
        patterns = np.ravel_multi_index(metrics.votes().T, _VOTE_PATTERN_SHAPE)
        doc_patterns = pa.record_batch({"draw": block["draw"], "pattern": patterns})
        yield doc_patterns.filter(metrics.n_words > 0)


def _build_examples(
    labels: LabelModel, size: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        metrics = _TextMetrics(block["text"])
        text_idx, feature_idx, values = metrics.features(size)
        unique_keys, inverse = np.unique(
            text_idx * size + feature_idx, return_inverse=True
        )
        offsets = sizes_to_offsets(
            np.bincount(unique_keys // size, minlength=block.num_rows)
        )
        examples = {
            "draw": block["draw"],
            "label": labels.chance_of_good(metrics.votes()),
            "features": to_list_array((unique_keys % size).astype(np.int32), offsets),
            "values": to_list_array(
                np.bincount(inverse, values).astype(np.float32), offsets
            ),
        }
        yield pa.record_batch(examples).filter(metrics.n_words > 0)


def _fit_scorer(
    size: int, examples: pa.RecordBatch, steps: int = 40_000, rate: float = 2.0
) -> np.ndarray:
    """Fit logistic regression on soft labels, using SGD with linear learning rate decay."""
    labels = examples["label"].to_numpy()
    split_points = sizes_to_offsets(examples["features"].value_lengths().to_numpy())[
        1:-1
    ]
    features, values = (
        np.split(examples[name].flatten().to_numpy(), split_points)
        for name in ("features", "values")
    )
    weights = np.zeros(size, np.float32)
    # Examples with the same votes share a label, so group by label to oversample rare patterns.
    _, group_idx, group_sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    sampling_weights = group_sizes[group_idx] ** -0.5
    rows = np.random.default_rng(0).choice(
        len(labels), steps, p=sampling_weights / sampling_weights.sum()
    )
    for step, row in enumerate(rows):
        error = _sigmoid(weights.take(features[row]) @ values[row]) - labels[row]
        weights[features[row]] -= float(rate * (1 - step / steps) * error) * values[row]
    return weights


def _score_batches(model: QualityModel, batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        metrics = _TextMetrics(block["text"])
        has_words = metrics.n_words > 0
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "score": metrics.scores(model.weights),
                "weak_label": has_words * model.labels.chance_of_good(metrics.votes()),
            }
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
