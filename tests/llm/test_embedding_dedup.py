"""Tests for cross-polytope LSH deduplication against a brute-force all-pairs comparison."""

import math
from functools import reduce

import numpy as np
import pytest

from tallyhouse.llm.cross_polytope import (
    PolytopeHash,
    hadamard_transform,
    probes_home_bucket,
)
from tallyhouse.llm.embedding_dedup import find_embedding_components
from tests.builders import frame
from tests.comparison import assert_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import with_conflicting_columns


def embeddings(spark, rows, element_type="float"):
    return frame(spark, f"vec_id long, embedding array<{element_type}>", rows)


def test_hadamard_transform_matches_matrix_multiplication():
    columns = np.random.default_rng(0).standard_normal((32, 3))
    assert np.allclose(
        hadamard_transform(columns),
        reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 5) @ columns,
    )


@pytest.mark.parametrize("buckets", [10, 3_000, 5_000_000])
def test_plan_reaches_target_recall_at_threshold(buckets):
    vectors, orthogonal = np.linalg.qr(
        np.random.default_rng(1).standard_normal((1500, 50, 2))
    )[0].transpose(2, 0, 1)
    neighbors = 0.9 * vectors + math.sqrt(0.19) * orthogonal
    plan = PolytopeHash.plan(50, buckets, 0.9, recall=0.95, probes=4)
    matched = np.zeros(1500, bool)
    for table in range(plan.tables):
        left_buckets = plan.buckets(vectors, table)
        right_buckets = plan.buckets(neighbors, table)
        matched |= probes_home_bucket(left_buckets, right_buckets) | probes_home_bucket(
            right_buckets, left_buckets
        )
    assert (
        matched.mean() >= 0.94 and math.prod(2 * axes for axes in plan.axes) >= buckets
    )
    assert (
        plan.tables < PolytopeHash.plan(50, buckets, 0.9, recall=0.95, probes=1).tables
    )


def test_links_and_components_match_brute_force_when_skewed_bucket_is_tiled(
    spark, as_if_large
):
    rng = np.random.default_rng(2)
    centroids = np.repeat(
        rng.standard_normal((161, 24)), [150, *[3] * 60, *[1] * 100], axis=0
    )
    vectors = (
        (centroids + rng.normal(0, 0.3, centroids.shape))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[:20], 2 * vectors[-20:]]))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_embedding_components(
        embeddings_df, recall=0.999999, bucket_size=1, block_size=50
    )
    assert_rows(
        result_df,
        find_connected_components(
            range(len(vectors)), lambda i, j: similarities[i, j] >= 0.9
        ),
    )


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ] * 2
    valid_cases = {
        20: ([3.0, 1.0, 0.0], 1, 20),
        21: ([3.0, 0.0, 1.0], 1, 20),
        22: ([3.0, 0.0, -1.0001], 0, 22),
        23: ([3.0, 1.0, 0.0, 0.0], 0, 23),
        24: ([1e300, 1e300], 2, 24),
        25: ([1e-300, 1e-300], 2, 24),
        None: ([1.0, 1.0], 2, 24),
    }
    rows = [
        *enumerate(invalid_vectors),
        *((vec_id, case[0]) for vec_id, case in valid_cases.items()),
        *[(30, [-1.0] * 5000)] * 2,
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *(
            (vec_id, n_links, min_id, vec_id == min_id)
            for vec_id, (_, n_links, min_id) in valid_cases.items()
        ),
        *[(30, 1, 30, True)] * 2,
    ]
    source_df = with_conflicting_columns(
        embeddings(spark, rows, "double"), "kept", "dimension", "fingerprint"
    )
    assert_rows(find_embedding_components(source_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(embeddings(spark, [])).collect() == []
