"""Tests for the LSH forest Jaccard join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from tallyhouse.llm import links
from tallyhouse.llm.jaccard_join import (
    DEFAULT_FOREST,
    drop_near_duplicates,
    find_jaccard_clusters,
)
from tallyhouse.llm.lsh_forest import LshForest
from tallyhouse.llm.ragged import Ragged
from tests.comparison import assert_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
)


def brute_force_clusters(rows):
    tokenized = [tuple((text or "").encode().split()) for _, text in rows]
    shingle_sets = [
        {words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]

    def is_near_duplicate(i, j):
        both_non_null = None not in (rows[i][1], rows[j][1])
        return both_non_null and 5 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * len(
            shingle_sets[i] | shingle_sets[j]
        )

    return find_connected_components([doc_id for doc_id, _ in rows], is_near_duplicate)


def generate_near_duplicates(generator, count, length, max_edits):
    original = generator.words(length)
    for _ in range(count):
        words = original.copy()
        for _ in range(generator.chance.randint(0, max_edits)):
            words[generator.chance.randrange(length)] = generator.text(1)
        yield " ".join(words)


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_links_and_clusters_match_brute_force_when_skewed_branch_is_tiled(
    spark, as_if_large
):
    generator = TextGenerator()
    passage = generator.text(60)
    texts = [
        *generate_near_duplicates(generator, 120, 120, 3),
        *(
            text
            for _ in range(30)
            for text in generate_near_duplicates(generator, 3, 80, 2)
        ),
        *(f"{passage} {generator.text(40)}" for _ in range(60)),
        *(make_number_text(start, start + 100) for start in range(0, 200, 8)),
    ]
    generator.chance.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows(
        find_jaccard_clusters(make_documents_df(spark, rows), block_shingles=3000).drop(
            "key"
        ),
        brute_force_clusters(rows),
    )


def test_disabling_link_counts_preserves_clusters_and_skips_connected_groups(
    spark, monkeypatch
):
    """Texts with the common passage share branches with many others, but each links only to the other text in its pair."""
    generator = TextGenerator()
    rows_per_pass = []
    original_tiler = links.into_connecting_tiles
    passage = generator.text(200)
    paired_texts = [
        f"{passage} {tail} {suffix}"
        for tail in (generator.text(30) for _ in range(30))
        for suffix in ("a", "b")
    ]
    rows = list(
        enumerate(
            [*(f"{make_number_text(0, 200)} x{i}" for i in range(600)), *paired_texts]
        )
    )

    def tiler_spy(*args):
        tiles_df = original_tiler(*args)
        rows_per_pass.append(tiles_df.select("node").distinct().count())
        return tiles_df

    monkeypatch.setattr(links, "into_connecting_tiles", tiler_spy)
    result_df = find_jaccard_clusters(
        make_documents_df(spark, rows), block_shingles=2000, count_links=False
    )
    assert_rows(
        result_df.drop("key"),
        [
            (doc_id, min_id, is_kept)
            for doc_id, _, min_id, is_kept in brute_force_clusters(rows)
        ],
    )
    assert rows_per_pass == [len(paired_texts)]


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = TextGenerator().text(100_000)
    at_threshold = [make_number_text(0, 44), make_number_text(0, 54)]
    below_threshold = [make_number_text(100, 143), make_number_text(100, 153)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        "two words",
        " two\nwords",
        long_text,
        f"{long_text} end",
    ]
    rows = [*enumerate(texts, -3), (100, "repeated row"), (100, "repeated row")]
    result_df = find_jaccard_clusters(
        with_conflicting_columns(
            make_documents_df(spark, rows), "n_links", "paths", "fingerprint"
        )
    )
    assert_rows(result_df.drop("key"), brute_force_clusters(rows))


def test_texts_with_many_weak_links_fall_back_to_shorter_prefixes(spark):
    """Every pair is exactly at the threshold, where the longest prefixes of this small forest miss one pair in seven."""
    forest = LshForest(threshold=0.8, recall=0.85, trees=16)
    rows = [
        (
            doc_id,
            f"{make_number_text(0, 84)} {make_number_text(100 * doc_id, 100 * doc_id + 10)}",
        )
        for doc_id in range(1, 81)
    ]
    assert forest.miss_chance(0.8, forest.height) > 0.09
    assert (
        sum(
            row.n_links
            for row in find_jaccard_clusters(
                make_documents_df(spark, rows), forest
            ).collect()
        )
        > 0.995 * 80 * 79
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_shorter_prefixes_match_previously_unlinked_texts(spark, count_links):
    """Each variant's similarity is exactly at the threshold for the original and below it for every other variant."""
    forest = LshForest(threshold=0.8, recall=0.85, trees=16)
    original = make_number_text(0, 84)
    rows = list(
        enumerate(
            [
                original,
                *(
                    f"{original} {make_number_text(start, start + 20)}"
                    for start in range(100, 8100, 100)
                ),
            ]
        )
    )
    result_df = find_jaccard_clusters(
        make_documents_df(spark, rows),
        forest,
        block_shingles=1000,
        count_links=count_links,
    )
    assert_rows(
        result_df.drop("key"),
        [
            row if count_links else (row[0], *row[2:])
            for row in brute_force_clusters(rows)
        ],
    )


def test_prefix_collision_rate_matches_theoretical_probability():
    shingles = np.random.default_rng(0).integers(0, 2**64, (500, 100), np.uint64)
    left_paths, right_paths = (
        DEFAULT_FOREST.paths(Ragged(subset.ravel(), np.full(500, 90)))
        for subset in (shingles[:, :90], shingles[:, 10:])
    )
    for depth in range(1, DEFAULT_FOREST.height + 1):
        assert np.mean(
            (left_paths ^ right_paths) >> DEFAULT_FOREST.shift(depth) == 0
        ) == pytest.approx(0.8**depth, abs=0.015)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        *[
            (7, make_number_text(0, 50)),
            (7, make_number_text(0, 50)),
            (8, make_number_text(0, 51)),
            (None, make_number_text(0, 52)),
        ],
        *[(None, make_number_text(100, 150)), (None, make_number_text(100, 151))],
        *[
            (9, make_number_text(200, 250)),
            (9, make_number_text(200, 251)),
            (9, "another text under the same id"),
        ],
        *[(1, None), (2, "")],
    ]
    source_df = with_conflicting_columns(make_documents_df(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.columns == source_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (7, None, 9, 9, 1, 2)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_clusters(make_documents_df(spark, [])).collect() == []


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="too few"):
        LshForest(threshold=0.1, recall=0.999, trees=4)


def test_texts_without_candidates_are_excluded_from_joins(spark, traffic):
    """Each synthetic text is shuffled once per tree, once to find exact duplicates and once for cluster assignment."""
    count = 1000
    base_text = " ".join(f"w{i}" for i in range(40))
    texts = [base_text, f"{base_text} more", *(f"lone {i}" for i in range(count))]
    documents_df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    duplicates = []
    row_counts = traffic(
        lambda: duplicates.extend(
            find_jaccard_clusters(documents_df).where("NOT kept").collect()
        )
    )
    assert row_counts["shuffled"] < (DEFAULT_FOREST.trees + 2.5) * count
    assert [(row.doc_id, row.class_id) for row in duplicates] == [(1, 0)]
