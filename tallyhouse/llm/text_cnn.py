"""A convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence Classification", 2014).

Each word vector is the sum of two hashed embeddings, one for the word and one for its stem, so the model generalizes
to unseen forms of a known word. Filters of several widths are convolved over the vectors and max-pooled over the
whole text, so a short passage has the same effect regardless of text length. Each filter also keeps its
second-highest activation (k-max pooling, Kalchbrenner et al., 2014), which lets the logistic output layer
distinguish an isolated word from repeated occurrences.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.batches import iter_slices
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.samples import iter_minibatches, sigmoid
from tallyhouse.llm.words import distinct_values, hash_ngrams, split_normalized_words

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_SIZE = 8
PEAKS = 2

_WINDOW = max(FILTER_WIDTHS)
_STEM_BYTES = 5

# Only buckets seen in training are stored, so the hash space can be large enough to make collisions rare.
_BUCKET_BITS = 30
_MIN_DOCUMENT_FREQUENCY = 3
_UNKNOWN_INDEX = 0

_BATCH_SIZE = 32
_MIN_STEPS = 300
_MIN_EPOCHS = 2
_EMBEDDING_LEARNING_RATE = 0.05
_DENSE_LEARNING_RATE = 0.05

# Prior: this many buckets are assumed to be cues for the positive class, with 95% of occurrences in positive texts.
_EXPECTED_CUES = 20
_CUE_PRECISION = 0.95

# Narrower filters are padded to the window width, with their trailing weights masked to zero.
_FILTER_MASK = (
    np.arange(_WINDOW * EMBEDDING_SIZE)
    < EMBEDDING_SIZE * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


@dataclass
class TextCnn:
    """A text CNN. Embedding 0 is the zero vector for padding and unknown buckets; the rest map to ``buckets``."""

    buckets: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text."""
        token_ids, starts = self._rows(_hash_words_and_stems(texts)).padded(
            _WINDOW - 1, _UNKNOWN_INDEX
        )
        return self._probabilities(self._pool(self._windows(token_ids), starts)[0])

    def _rows(self, hashed: Ragged) -> Ragged:
        token_ids = self.buckets.get_indexer(hashed.values.ravel()) + 1
        return hashed.with_values(token_ids.astype(np.int32).reshape(-1, 2))

    def _windows(self, token_ids: np.ndarray) -> np.ndarray:
        """Return one row per position, holding the concatenated word vectors of the window that starts there."""
        vectors = self.embeddings.take(token_ids[:, 0], axis=0) + self.embeddings.take(
            token_ids[:, 1], axis=0
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), _WINDOW * EMBEDDING_SIZE
        )
        return windows[::EMBEDDING_SIZE].copy()

    def _pool(
        self, windows: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply convolution, k-max pooling and ReLU. The windows selected for a filter do not overlap.

        Return the activations and their window indices, both with shape (texts, peaks, filters).
        """
        conv = self.filters @ windows.T
        first_idx = starts - _WINDOW + 1
        last_idx = np.append(first_idx[1:], len(windows)) - 1
        filter_idx = np.arange(len(self.filters))
        feature_maps = np.split(conv, first_idx[1:], axis=1)
        peak_values = []
        peak_idx = []
        for _ in range(PEAKS):
            peak_idx.append(
                first_idx[:, None]
                + [feature_map.argmax(axis=1) for feature_map in feature_maps]
            )
            peak_values.append(conv[filter_idx, peak_idx[-1]])
            for offset in range(1 - _WINDOW, _WINDOW):
                conv[
                    filter_idx,
                    np.clip(
                        peak_idx[-1] + offset, first_idx[:, None], last_idx[:, None]
                    ),
                ] = -np.inf
        return np.maximum(
            np.stack(peak_values, axis=1) + self.filter_biases, 0
        ), np.stack(peak_idx, axis=1)

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(
            np.sum(pooled * self.output, axis=(1, 2), dtype=np.float64)
            + self.output_bias
        )

    def _learn(self, texts: Ragged, labels: np.ndarray) -> None:
        """Run one gradient descent step on the log loss. Gradients flow only through each filter's peak windows."""
        token_ids, starts = texts.padded(_WINDOW - 1, _UNKNOWN_INDEX)
        windows = self._windows(token_ids)
        pooled, peak_idx = self._pool(windows, starts)

        grad_logits = ((self._probabilities(pooled) - labels) / _BATCH_SIZE).astype(
            np.float32
        )[:, None, None]
        grad_peaks = grad_logits * self.output * (pooled > 0)
        grad_words = (grad_peaks[..., None] * self.filters).reshape(
            *peak_idx.shape, _WINDOW, 1, EMBEDDING_SIZE
        )
        np.subtract.at(
            self.embeddings,
            token_ids[peak_idx[..., None] + np.arange(_WINDOW)],
            _EMBEDDING_LEARNING_RATE * grad_words,
        )
        self.embeddings[_UNKNOWN_INDEX] = 0
        self.filters -= (
            _DENSE_LEARNING_RATE
            * _FILTER_MASK
            * np.einsum("tpf,tpfw->fw", grad_peaks, windows[peak_idx])
        )
        self.filter_biases -= _DENSE_LEARNING_RATE * grad_peaks.sum(axis=(0, 1))
        self.output -= _DENSE_LEARNING_RATE * np.sum(grad_logits * pooled, axis=0)
        self.output_bias -= _DENSE_LEARNING_RATE * grad_logits.sum()


def fit_text_cnn(texts: pa.Array, labels: np.ndarray) -> TextCnn:
    """Train on texts labelled 0 or 1. With no training data, the model gives every text the same low score."""
    unique_idx = _deduplicate_by_min_shingle(texts)
    texts, labels = texts.take(unique_idx), labels[unique_idx]
    hashed_chunks = [_hash_words_and_stems(chunk) for chunk in iter_slices(texts)] or [
        _hash_words_and_stems(texts)
    ]
    network = _initialize_network(*_estimate_cue_probabilities(hashed_chunks, labels))
    token_ids = Ragged.concatenate([network._rows(chunk) for chunk in hashed_chunks])
    epochs = max(_MIN_EPOCHS, _MIN_STEPS * _BATCH_SIZE // max(len(texts), _BATCH_SIZE))
    for batch_idx in iter_minibatches(texts, _BATCH_SIZE, epochs):
        network._learn(token_ids.take(batch_idx), labels[batch_idx])
    return network


def _hash_words_and_stems(texts: pa.Array) -> Ragged:
    """Return the hash buckets of each word and its stem."""
    words = split_normalized_words(texts)
    hashes = np.column_stack([words.hashes().values, ~words.hashes(_STEM_BYTES).values])
    return words.begins.with_values((hashes >> (64 - _BUCKET_BITS)).astype(np.int32))


def _deduplicate_by_min_shingle(texts: pa.Array) -> np.ndarray:
    """Return the index of the first text for each minimum shingle hash.

    Without deduplication, many near-duplicates of one text would make all its rare words look like cues.
    """
    first_row_by_minhash = {}
    shingled = (
        hash_ngrams(split_normalized_words(chunk).hashes(), 5, pad_short=True)
        for chunk in iter_slices(texts)
    )
    for row, shingles in enumerate(
        text for chunk in shingled for text in np.split(chunk.values, chunk.starts[1:])
    ):
        first_row_by_minhash.setdefault(
            shingles.min(initial=np.iinfo(np.uint64).max), row
        )
    return np.fromiter(first_row_by_minhash.values(), np.int64)


def _estimate_cue_probabilities(
    chunks: list[Ragged], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that meet the minimum document frequency and their posterior probabilities of being cues."""
    doc_buckets = Ragged.concatenate(
        [
            distinct_values(Ragged(chunk.values.ravel(), 2 * chunk.lengths))
            for chunk in chunks
        ]
    )
    buckets, doc_counts = np.unique(doc_buckets.values, return_counts=True)
    positive_buckets = np.sort(
        doc_buckets.values[np.repeat(labels == 1, doc_buckets.lengths)]
    )
    positive_counts = np.diff(
        np.searchsorted(positive_buckets, buckets), append=len(positive_buckets)
    )
    base_rate = np.clip(
        (positive_counts.sum() + 1) / (doc_counts.sum() + 2), None, _CUE_PRECISION
    )
    log_likelihood_ratio = positive_counts * np.log(_CUE_PRECISION / base_rate)
    log_likelihood_ratio += (doc_counts - positive_counts) * np.log(
        (1 - _CUE_PRECISION) / (1 - base_rate)
    )
    in_vocab = doc_counts >= _MIN_DOCUMENT_FREQUENCY
    return buckets[in_vocab], sigmoid(
        log_likelihood_ratio[in_vocab] + np.log(_EXPECTED_CUES / (in_vocab.sum() + 1))
    )


def _initialize_network(buckets: np.ndarray, cue_probabilities: np.ndarray) -> TextCnn:
    """Initialize small random weights, setting embedding dimension 0 to the cue probability and its filter weights to 1.

    Only the max-pooled windows receive a gradient, so a fully random initialization would seldom learn a rare word.
    """
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.02, (len(buckets) + 1, EMBEDDING_SIZE))
    embeddings[1:, 0] = cue_probabilities
    embeddings[_UNKNOWN_INDEX] = 0
    filters = rng.normal(0, 0.3, _FILTER_MASK.shape)
    filters[:, ::EMBEDDING_SIZE] = 1
    num_filters = len(filters)
    weights = (
        embeddings,
        filters * _FILTER_MASK,
        np.zeros(num_filters),
        np.full((PEAKS, num_filters), 2 / num_filters),
        np.array([-4.0]),
    )
    return TextCnn(
        pd.Index(buckets), *(values.astype(np.float32) for values in weights)
    )
