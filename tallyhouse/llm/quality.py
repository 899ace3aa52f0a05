"""Text quality scoring with heuristic rules and logistic regression on hashed word and character n-grams."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, add_computed_columns
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.ragged import Ragged, concat_ranges
from tallyhouse.llm.samples import (
    SampleLimit,
    is_calibration_text,
    sample_labelled_texts,
    iter_minibatches,
    sigmoid,
    resolve_majority_labels,
)
from tallyhouse.llm.words import Words, mix64, hash_ngrams, split_on_whitespace
from tallyhouse.operators.joins import skew_join

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_PROBABILITY = 0.5
DEFAULT_SAMPLE_LIMIT = SampleLimit(texts=2_000, bytes=6 << 20)

_REPEAT_WINDOW = 8
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

_BUCKET_BITS = 18
_CHARACTER_NGRAMS = (2, 3, 4)
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_REPEATED_WORD_BUCKET = 0

_EPOCHS = 4
_BATCH_SIZE = 16
_LEARNING_RATE = 2.0
_DAMPING = 1e-3
_LOGIT_STEP = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A linear quality classifier. The logit is the bias plus the text's mean feature weight for each n-gram type."""

    weights: np.ndarray
    bias: float

    def logits(self, features: list[Ragged]) -> np.ndarray:
        mean_weights = (
            ngrams.sums(self.weights.take(ngrams.values))
            / np.maximum(ngrams.lengths, 1)
            for ngrams in features
        )
        return self.bias + sum(mean_weights)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
) -> QualityModel:
    """Train a calibrated classifier on ``labels.quality``, where 1 means high quality.

    The weights are fitted on at most ``sample_limit`` per class. One in five labelled texts is held out, and all of
    those are used for Platt scaling. Null labels and null ids are ignored, duplicates are fitted once, and conflicting
    labels are resolved by majority vote. With no labels, every text gets a probability of 0.5.
    """
    labels = resolve_majority_labels(labels, "quality")
    model = _fit_logistic_regression(
        *sample_labelled_texts(documents, labels, sample_limit)
    )
    slope, intercept = _fit_platt_scaling(
        *_compute_calibration_counts(documents, labels, model)
    )
    return replace(
        model, weights=model.weights * slope, bias=model.bias * slope + intercept
    )


def score_quality(
    documents: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add quality metrics and a keep flag, computed over each full text. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (characters in words) and ``n_symbols`` (characters among ``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text
    - ``base_failed``: there are fewer than 20 words, or more than 30% of them are repeated
    - ``probability``: the model's calibrated probability that the text is high quality
    - ``kept``: the base rules pass and the probability is at least ``min_probability``

    Null or empty text gets 0 for all counts and fails. Rows are scored independently, so null ids and duplicate rows
    are preserved. Other columns pass through, except that existing columns with the output names are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        words = split_on_whitespace(texts)
        hashes = words.hashes()
        num_repeated = _count_repeated_words(hashes)
        base_failed = (hashes.lengths < MIN_WORDS) | (
            100 * num_repeated > MAX_REPEATED_PERCENT * hashes.lengths
        )
        probability = sigmoid(
            broadcast_model.value.logits(_extract_features(texts, hashes))
        )
        counts = [
            hashes.lengths,
            _count_word_characters(texts, words),
            _count_symbols(words),
            _count_duplicate_lines(texts),
            num_repeated,
        ]
        return [
            *counts,
            base_failed,
            probability,
            ~base_failed & (probability >= min_probability),
        ]

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, probability double, kept boolean"
    )
    return add_computed_columns(documents, sanitize_text(), schema, score_batch)


def _count_word_characters(texts: pa.Array, words: Words) -> np.ndarray:
    whitespace_counts = pc.binary_length(texts).to_numpy() - words.begins.sums(
        words.sizes, np.int64
    )
    return pc.utf8_length(texts).to_numpy() - whitespace_counts


def _count_symbols(words: Words) -> np.ndarray:
    return words.text.sums(_IS_SYMBOL.take(words.text.values), np.int64)


def _count_duplicate_lines(texts: pa.Array) -> list[int]:
    nonblank_lines = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return [len(lines) - len(set(lines)) for lines in nonblank_lines]


def _count_repeated_words(hashes: Ragged) -> np.ndarray:
    ngrams = hash_ngrams(hashes, _REPEAT_WINDOW)
    text_scoped_hashes = ngrams.values + mix64(ngrams.owners().view(np.uint64))
    codes = pa.array(text_scoped_hashes).dictionary_encode().indices.to_numpy()
    repeat_starts = concat_ranges(hashes.starts, ngrams.lengths)[
        np.bincount(codes)[codes] > 1
    ]
    is_repeated = np.zeros(len(hashes.values), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return hashes.sums(is_repeated, np.int64)


def _extract_features(texts: pa.Array, hashes: Ragged) -> list[Ragged]:
    """Hash words, word bigrams and character n-grams into buckets. All bigrams of two equal words share one bucket."""
    bigrams = hash_ngrams(hashes, 2)
    bigram_starts = concat_ranges(hashes.starts, bigrams.lengths)
    is_repeated_word = hashes.values[bigram_starts] == hashes.values[bigram_starts + 1]
    features = [
        hashes.with_values(_hash_to_buckets(hashes.values)),
        bigrams.with_values(
            np.where(
                is_repeated_word,
                _REPEATED_WORD_BUCKET,
                _hash_to_buckets(bigrams.values),
            )
        ),
    ]

    # Pad with trailing spaces so an n-gram can start at every character without crossing into the next text.
    padding = max(_CHARACTER_NGRAMS) - 1
    code_points = np.frombuffer(
        "".join(text + " " * padding for text in texts.to_pylist()).encode("utf-32-le"),
        "<u4",
    )
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    text_mask = np.ones(len(code_points), bool)
    text_mask[np.cumsum(lengths + padding)[:, None] - np.arange(1, padding + 1)] = False
    ngram_hashes = np.ones(len(code_points) - padding, np.uint32)
    for offset in range(padding + 1):
        ngram_hashes = (
            (ngram_hashes ^ (ngram_hashes >> 15))
            + code_points[offset : offset + len(ngram_hashes)]
        ) * _GOLDEN_RATIO_32
        if offset + 1 in _CHARACTER_NGRAMS:
            features.append(
                Ragged(_hash_to_buckets(ngram_hashes[text_mask[:-padding]]), lengths)
            )
    return features


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (8 * hashes.itemsize - _BUCKET_BITS)).astype(np.intp)


def _fit_logistic_regression(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Minimize the log loss with AdaGrad. Damping prevents overfitting to n-grams seen in only one or two texts."""
    model = QualityModel(np.zeros(1 << _BUCKET_BITS), 0.0)
    grad_sq_sum = np.full_like(model.weights, _DAMPING)
    bias_grad_sq_sum = float(_BATCH_SIZE)
    for batch_indices in iter_minibatches(texts, _BATCH_SIZE, _EPOCHS):
        batch = texts.take(batch_indices)
        features = _extract_features(batch, split_on_whitespace(batch).hashes())
        errors = sigmoid(model.logits(features)) - labels[batch_indices]
        gradient = np.zeros_like(model.weights)
        for ngrams in features:
            np.add.at(
                gradient,
                ngrams.values,
                np.repeat(errors / np.maximum(ngrams.lengths, 1), ngrams.lengths),
            )
        active_buckets = np.flatnonzero(gradient != 0)
        grad_sq_sum[active_buckets] += gradient[active_buckets] ** 2
        model.weights[active_buckets] -= (
            _LEARNING_RATE
            * gradient[active_buckets]
            / np.sqrt(grad_sq_sum[active_buckets])
        )
        bias_grad_sq_sum += errors.sum() ** 2
        model = replace(
            model, bias=model.bias - errors.sum() / np.sqrt(bias_grad_sq_sum)
        )
    return model


def _compute_calibration_counts(
    documents: DataFrame, labels: DataFrame, model: QualityModel
) -> list[np.ndarray]:
    """Return the calibration set's logit bins with total and positive counts. The weights bound the number of bins."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    scored = add_computed_columns(
        documents.where(is_calibration_text()).select("doc_id", "text"),
        sanitize_text(),
        "logit double",
        lambda texts: [
            broadcast_model.value.logits(
                _extract_features(texts, split_on_whitespace(texts).hashes())
            )
        ],
    )
    logit_bin = (F.round(F.col("logit") / _LOGIT_STEP) * _LOGIT_STEP).alias("step")
    histogram = (
        skew_join(scored.drop("text"), labels, ["doc_id"])
        .groupBy(logit_bin)
        .agg(F.count("*"), F.sum("label"))
    )
    return [column.to_numpy() for column in histogram.toArrow().sort_by("step").columns]


def _fit_platt_scaling(
    logits: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept with Newton's method. A prior keeps them near 1 and 0 for small samples."""
    prior_mean = np.array([1.0, 0.0])
    inputs = np.column_stack([logits, np.ones_like(logits)])

    def loss(params: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, inputs @ params)
            - positives @ (inputs @ params)
            + np.sum((params - prior_mean) ** 2) / 2
        )

    params = prior_mean
    for _ in range(30):
        probabilities = sigmoid(inputs @ params)
        hessian = inputs.T @ (
            inputs * (counts * probabilities * (1 - probabilities))[:, None]
        ) + np.eye(2)
        step = np.linalg.solve(
            hessian,
            inputs.T @ (counts * probabilities - positives) + params - prior_mean,
        )
        params = min((params - step / 2**halvings for halvings in range(12)), key=loss)
    return params
