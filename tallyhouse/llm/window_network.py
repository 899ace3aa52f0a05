"""A NumPy network that predicts a masked word from its left and right context.

The context embeddings pass through one hidden layer into a hierarchical softmax (Morin and Bengio, 2005): each word
is a leaf of a Huffman tree, and its probability is the product of the branch probabilities along its path. The word
probabilities sum to exactly 1 and cost about a dozen binary decisions each, regardless of vocabulary size.
"""

import heapq
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

from tallyhouse.llm.ragged import Ragged, concat_ranges
from tallyhouse.llm.samples import sigmoid

CONTEXT_RADIUS = 2
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 16

_CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
_TRAIN_BATCH_WORDS = 512
_SCORE_BATCH_WORDS = 1024
_LEARNING_RATE = 0.2
_LEARNING_RATE_DECAY_WORDS = 200_000

# Weights shared by many words in a batch get a lower learning rate, or their summed updates would overshoot.
_COLLISION_DAMPING = 1.0


@dataclass(frozen=True)
class WindowNetwork:
    """A masked word model with zero-based word ids. An extra, final embedding pads the boundaries of each text.

    ``routes`` holds each word's Huffman path, with branches encoded as ``2 * node + side``. ``priors`` holds the
    branch logits based on word frequency alone, so the network only has to learn the effect of the context.
    """

    routes: Ragged
    priors: np.ndarray
    embedding_rates: np.ndarray
    node_rates: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray) -> "WindowNetwork":
        """Create a network that predicts the unigram distribution. Requires two or more ``counts``, all positive."""
        paths, branch_counts = _build_huffman_tree(counts)
        priors = np.log(branch_counts / branch_counts[:, ::-1]).ravel()
        embedding_rates = _rates(
            np.append(counts / counts.sum(), 1 / len(_CONTEXT_OFFSETS))
        )
        node_rates = _rates(branch_counts.sum(axis=1) / counts.sum())
        rng = np.random.default_rng(0)
        weights = [
            rng.normal(0, 0.1, len(embedding_rates) * EMBEDDING_SIZE),
            rng.normal(0, 0.3, len(_CONTEXT_OFFSETS) * EMBEDDING_SIZE * HIDDEN_SIZE),
            np.zeros(len(node_rates) * HIDDEN_SIZE),
        ]
        arrays = priors, embedding_rates, node_rates, np.concatenate(weights)
        return cls(paths, *(values.astype(np.float32) for values in arrays))

    def with_weights(self, weights: np.ndarray) -> "WindowNetwork":
        return replace(self, weights=weights.astype(np.float32))

    def log_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the natural log probability of each word given its context."""
        word_ids, positions = self._laid_out(texts)
        log_probs = np.empty(len(positions))
        for start in range(0, len(positions), _SCORE_BATCH_WORDS):
            batch_idx = positions[start : start + _SCORE_BATCH_WORDS]
            paths = self.routes.take(word_ids[batch_idx])
            logits, _, _ = self._decide(
                self._encode(word_ids[batch_idx[:, None] + _CONTEXT_OFFSETS])[1], paths
            )
            odds_against = np.exp(-np.maximum(logits, -30)).astype(np.float64)
            log_probs[start : start + _SCORE_BATCH_WORDS] = -np.log(
                np.multiply.reduceat(1 + odds_against, paths.starts)
            )
        return log_probs

    def learn(
        self,
        batches: Iterable[Ragged],
        mask_probability: float,
        rng: np.random.Generator,
    ) -> int:
        """Train the weights in place to predict randomly masked words, and return the number of masked words.

        The learning rate decays over time to keep training stable for any number of batches.
        """
        num_trained = 0
        for texts in batches:
            word_ids, positions = self._laid_out(texts)
            masked = rng.permutation(
                positions[rng.random(len(positions)) < mask_probability]
            )
            for start in range(0, len(masked), _TRAIN_BATCH_WORDS):
                batch_idx = masked[start : start + _TRAIN_BATCH_WORDS]
                lr_scale = (1 + num_trained / _LEARNING_RATE_DECAY_WORDS) ** -0.5
                self._step(
                    word_ids[batch_idx[:, None] + _CONTEXT_OFFSETS],
                    self.routes.take(word_ids[batch_idx]),
                    lr_scale,
                )
                num_trained += len(batch_idx)
        return num_trained

    def _laid_out(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        word_ids, starts = texts.padded(CONTEXT_RADIUS, filler=len(self.routes))
        return word_ids, concat_ranges(starts, texts.lengths)

    def _layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embeddings, hidden layer weights and tree node vectors as views of ``weights``."""
        hidden_start = len(self.embedding_rates) * EMBEDDING_SIZE
        hidden_end = -len(self.node_rates) * HIDDEN_SIZE
        return (
            self.weights[:hidden_start].reshape(-1, EMBEDDING_SIZE),
            self.weights[hidden_start:hidden_end].reshape(-1, HIDDEN_SIZE),
            self.weights[hidden_end:].reshape(-1, HIDDEN_SIZE),
        )

    def _encode(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embeddings, hidden_weights, _ = self._layers()
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        return inputs, np.tanh(inputs @ hidden_weights)

    def _decide(
        self, hidden: np.ndarray, paths: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logit of every branch in ``paths``, with the hidden and node vectors used to compute it."""
        hidden = np.repeat(hidden, paths.lengths, axis=0)
        nodes = self._layers()[2].take(paths.values >> 1, axis=0)
        return (
            self.priors.take(paths.values)
            + _branch_signs(paths) * np.einsum("ij,ij->i", hidden, nodes),
            hidden,
            nodes,
        )

    def _step(self, contexts: np.ndarray, paths: Ragged, lr_scale: float) -> None:
        embeddings, hidden_weights, nodes = self._layers()
        inputs, hidden = self._encode(contexts)
        logits, path_hidden, path_nodes = self._decide(hidden, paths)
        grad_scores = lr_scale * _branch_signs(paths) * sigmoid(-logits)
        grad_hidden = np.add.reduceat(
            grad_scores[:, None] * path_nodes, paths.starts
        ) * (1 - hidden**2)
        grad_inputs = (grad_hidden @ hidden_weights.T).reshape(-1, EMBEDDING_SIZE)

        node_ids = paths.values >> 1
        context_ids = contexts.ravel()
        _scatter_add_rows(
            nodes,
            node_ids,
            (grad_scores * self.node_rates.take(node_ids))[:, None] * path_hidden,
        )
        _scatter_add_rows(
            embeddings,
            context_ids,
            self.embedding_rates.take(context_ids)[:, None] * grad_inputs,
        )
        hidden_weights += _rates(1.0) * (inputs.T @ grad_hidden)


def _rates(frequencies: np.ndarray | float) -> np.ndarray | float:
    return _LEARNING_RATE / (1 + _COLLISION_DAMPING * _TRAIN_BATCH_WORDS * frequencies)


def _branch_signs(paths: Ragged) -> np.ndarray:
    return (paths.values & 1).astype(np.float32) * 2 - 1


def _scatter_add_rows(
    table: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Equivalent to ``np.add.at(table, indices, updates)``, but uses flat indices to hit NumPy's fast path."""
    width = table.shape[1]
    np.add.at(
        table.ravel(),
        (indices[:, None] * width + np.arange(width)).ravel(),
        updates.ravel(),
    )


def _build_huffman_tree(counts: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return each word's Huffman path and the total counts under the two branches of each internal node."""
    vocab_size = len(counts)
    heap = sorted(zip(counts.tolist(), range(vocab_size)))
    branch_counts = np.empty((vocab_size - 1, 2))
    parent_branch = np.full(2 * vocab_size - 1, -1, np.int32)
    for node in range(vocab_size - 1):
        for side in 0, 1:
            branch_counts[node, side], child = heapq.heappop(heap)
            parent_branch[child] = 2 * node + side
        heapq.heappush(
            heap,
            (int(branch_counts[node, 0] + branch_counts[node, 1]), vocab_size + node),
        )

    levels = [parent_branch[:vocab_size]]
    while (levels[-1] >= 0).any():
        levels.append(
            np.where(levels[-1] >= 0, parent_branch[vocab_size + (levels[-1] >> 1)], -1)
        )
    branches = np.column_stack(levels)
    return Ragged(branches[branches >= 0], (branches >= 0).sum(axis=1)), branch_counts
