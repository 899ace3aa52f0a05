"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the nearest
signed basis vector. A table's bucket id combines several such hashes. Additional probes use the next nearest vertices.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_ROTATION_ROUNDS = 3
_MIN_WIDTH = 32
_TRIAL_PAIRS = 4_000
_TRIAL_VALUES = 1 << 20


@dataclass(frozen=True)
class PolytopeHash:
    """Cross-polytope hash family. Hash ``i`` uses the first ``axes[i]`` of its own rotation's ``width`` coordinates."""

    width: int
    axes: tuple[int, ...]
    probes: int
    tables: int = 1

    @classmethod
    def plan(
        cls,
        dimension: int,
        num_buckets: float,
        threshold: float,
        recall: float,
        probes: int,
    ) -> "PolytopeHash":
        """Configure enough tables of about ``num_buckets`` buckets to achieve ``recall`` for pairs at ``threshold``.

        The per-table collision probability is estimated from random pairs; it does not depend on the data.
        """
        width = max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())
        axes = [width]
        while (num_buckets := num_buckets / (2 * axes[-1])) > 1:
            axes.append(min(width, math.ceil(num_buckets / 2)))
        base_hash = cls(width, tuple(axes), probes)
        return replace(
            base_hash,
            tables=math.ceil(
                math.log1p(-recall) / math.log1p(-base_hash._hit_rate(threshold))
            ),
        )

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's probe buckets in descending order of likelihood, starting with its home bucket.

        Only row-wise additions and comparisons are used, so the buckets are identical across machines.
        """
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        rows = np.arange(len(vectors))[:, None]
        buckets = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for hash_idx, num_axes in enumerate(self.axes):
            rotated = _apply_random_rotation(padded, seed=(table, hash_idx))[
                :num_axes
            ].T
            vertices, similarities = _top_k_per_row(
                np.hstack([rotated, -rotated]), self.probes
            )
            total_costs = (
                costs[:, :, None]
                + np.square(similarities[:, :1] - similarities)[:, None, :]
            )
            top_idx, neg_costs = _top_k_per_row(
                -total_costs.reshape(len(vectors), costs.shape[1] * vertices.shape[1]),
                self.probes,
            )
            prefix_idx, vertex_idx = np.divmod(top_idx, vertices.shape[1])
            buckets = (
                buckets[rows, prefix_idx] * 2 * num_axes + vertices[rows, vertex_idx]
            )
            costs = -neg_costs
        return buckets

    def _hit_rate(self, cosine: float) -> float:
        """Return a lower confidence bound on the multiprobe collision rate, in either direction, at this cosine."""
        rng = np.random.default_rng(0)
        hits = 0
        num_pairs = 0
        while num_pairs < _TRIAL_PAIRS or hits < 100:
            base, orthogonal = rng.standard_normal(
                (2, min(_TRIAL_VALUES // self.width + 1, _TRIAL_PAIRS), self.width)
            )
            base = _l2_normalize(base)
            orthogonal = _l2_normalize(
                orthogonal - base * np.sum(base * orthogonal, axis=1, keepdims=True)
            )
            buckets_a = self.buckets(base, 0)
            buckets_b = self.buckets(
                cosine * base + math.sqrt(1 - cosine**2) * orthogonal, 0
            )
            hits += np.count_nonzero(
                probes_home_bucket(buckets_a, buckets_b)
                | probes_home_bucket(buckets_b, buckets_a)
            )
            num_pairs += len(base)
        return (hits - 2 * math.sqrt(hits * (1 - hits / num_pairs)) - 1) / num_pairs


def probes_home_bucket(
    query_buckets: np.ndarray, candidate_buckets: np.ndarray
) -> np.ndarray:
    """Check, for each row, whether the query vector probes the candidate vector's home bucket."""
    return np.logical_or.reduce(query_buckets.T == candidate_buckets[:, 0])


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the unnormalized Walsh-Hadamard transform of each column in ``log2(width)`` butterfly passes."""
    width, num_columns = columns.shape
    for _ in range(width.bit_length() - 1):
        upper = columns[: width // 2]
        lower = columns[width // 2 :]
        columns = np.stack([upper + lower, upper - lower], axis=1).reshape(
            width, num_columns
        )
    return columns


def _apply_random_rotation(columns: np.ndarray, seed: tuple[int, int]) -> np.ndarray:
    for signs in np.random.default_rng(seed).choice(
        np.float32([-1, 1]), (_ROTATION_ROUNDS, len(columns), 1)
    ):
        columns = hadamard_transform(columns * signs)
    return columns


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest entries, breaking ties by lowest index."""
    values, rows, top_indices, top_values = (
        values.copy(),
        np.arange(len(values)),
        [],
        [],
    )
    for _ in range(min(k, values.shape[1])):
        top_indices.append(values.argmax(axis=1))
        top_values.append(values[rows, top_indices[-1]])
        values[rows, top_indices[-1]] = -np.inf
    return np.column_stack(top_indices), np.column_stack(top_values)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
