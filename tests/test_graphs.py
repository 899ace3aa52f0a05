"""Test connected components, fuzzy matching, baskets, frequent itemsets and PageRank against brute-force results."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from tallyhouse.crosscheck import prepend_cleaning_ctes
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.near_texts import find_one_edit_pairs
from tallyhouse.operators.pagerank import basket_pagerank
from tallyhouse.plans.customers.identity import similar_names
from tallyhouse.plans.products.queries import frequent_product_sets, product_centrality
from tallyhouse.tables import CUSTOMERS
from tests.builders import customer, frame
from tests.comparison import assert_rows, connect


def make_baskets(spark, transactions, **options):
    rows = [(f"B{i}", item) for i, items in enumerate(transactions) for item in items]
    dirty_rows = [*rows[:5], (None, "a"), ("B0", None)]
    return Baskets(
        frame(spark, "basket string, item string", rows + dirty_rows),
        "basket",
        "item",
        **options,
    )


def generate_mixed_baskets():
    """Generate many small baskets, several large overlapping ones, one with every shared item and an isolated one."""
    rng = random.Random(8)
    items = [f"i{i}" for i in range(40)]
    small = [{"bag", *rng.sample(items[:15], rng.randint(0, 3))} for _ in range(120)]
    large = [set(rng.sample(items[:30], size)) for size in (9, 12, 12, 12, 14, 15, 16)]
    return [*small, *large, {"bag", *items}, {"loner"}]


def brute_force_frequent_itemsets(transactions, min_baskets):
    support_counts, level = {}, [((), transactions)]
    while level:
        candidates = (
            ((*prefix, item), [basket for basket in baskets if item in basket])
            for prefix, baskets in level
            for item in set().union(*baskets)
            if not prefix or item > prefix[-1]
        )
        level = [
            (itemset, baskets)
            for itemset, baskets in candidates
            if len(baskets) >= min_baskets
        ]
        support_counts |= {
            itemset: len(baskets) for itemset, baskets in level if len(itemset) > 1
        }
    return support_counts


def solve_pagerank(transactions):
    """Return each item's neighbour count and its exact PageRank score, solved as a linear system."""
    items = sorted(
        {item for basket in transactions if len(basket) > 1 for item in basket}
    )
    incidence = np.array(
        [[item in basket for item in items] for basket in transactions], dtype=float
    )
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    system = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(items), 0.15 / len(items)))
    return dict(zip(items, (weights > 0).sum(axis=0))), dict(zip(items, scores))


def read_baskets(folder):
    statement = "SELECT list(product_id) FROM facts WHERE product_id IS NOT NULL GROUP BY order_id"
    return [
        set(items)
        for (items,) in connect(folder).sql(prepend_cleaning_ctes(statement)).fetchall()
    ]


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled = random.Random(1).sample(range(1000, 1200), 200)
    groups = [list(range(150)), shuffled, [3000, 3002, 3001, 3000], [4000, 4000]]
    edges = [edge for nodes in groups for edge in zip(nodes, nodes[1:])] + [
        (2999, leaf) for leaf in range(2000, 2300)
    ]
    groups.append([2999, *range(2000, 2300)])
    result_df = connected_components(
        frame(spark, "a int, b int", [*edges, *edges[:9], (None, 1)]), "a", "b"
    )
    assert_rows(
        result_df,
        [
            (node, min(nodes))
            for nodes in groups
            for node in set(nodes)
            if node != min(nodes)
        ],
    )


def test_one_edit_pairs_match_brute_force_for_all_short_strings(spark):
    texts = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("ab😀", repeat=size)
    ]
    same_region_rows = [(i, text, 1) for i, text in enumerate(texts)]
    df = frame(
        spark, "id int, text string, region int", [*same_region_rows, (999, "a", 2)]
    )
    expected = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_one_edit_apart(texts[a], texts[b])
    ]
    assert_rows(find_one_edit_pairs(df, "id", "text", ["region"]), expected)


@pytest.mark.parametrize("length", [64, 128, 4900])
def test_one_edit_pairs_include_edits_at_block_boundaries(spark, length):
    base = "".join(random.Random(2).choices("abé", k=length))
    positions = {0, 62, 63, 64, 65, 68, 69, 70, length - 1, length}
    variants = {
        base[:i] + added + base[i + deleted :]
        for i in positions
        for added in ("", "x")
        for deleted in (0, 1)
    }
    texts = sorted(variants)
    expected = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_one_edit_apart(texts[a], texts[b])
    ]
    assert_rows(
        find_one_edit_pairs(
            frame(spark, "id int, text string", enumerate(texts)), "id", "text"
        ),
        expected,
    )


def test_similar_names_finds_all_pairs_across_batches(spark):
    names = {f"C{i:02}": "Ann Test" if i % 4 else "anne test " for i in range(30)}
    customers_df = frame(
        spark,
        CUSTOMERS.schema,
        [customer(key, full_name=name) for key, name in names.items()],
    )
    expected = [
        (a, b, "North", int(names[a] != names[b])) for a, b in combinations(names, 2)
    ]
    assert_rows(similar_names(customers_df, batch_size=4), expected)


@pytest.mark.parametrize("tile_size", [4, 256])
def test_pair_and_neighbour_counts_do_not_depend_on_tiling(spark, tile_size):
    transactions = generate_mixed_baskets()
    baskets = make_baskets(spark, transactions, tile_size=tile_size)
    pair_counts = Counter(
        pair for basket in transactions for pair in combinations(sorted(basket), 2)
    )
    assert baskets.count == len(transactions)
    for min_count in (1, 2, 3, 7):
        assert_rows(
            baskets.pair_counts(min_count),
            [(*pair, n) for pair, n in pair_counts.items() if n >= min_count],
        )
    assert_rows(
        baskets.neighbour_counts(),
        Counter(item for pair in pair_counts for item in pair).items(),
    )


def test_large_basket_of_one_repeated_item_has_no_neighbours(spark):
    baskets = make_baskets(spark, [["a", "b"] * 4, ["loner"] * 9], tile_size=4)
    assert baskets.count == 2
    assert_rows(baskets.neighbour_counts(), [("a", 1), ("b", 1)])
    assert_rows(basket_pagerank(baskets), [("a", 0.5), ("b", 0.5)])


def test_full_catalogue_basket_is_not_expanded_into_pairs(spark):
    """Self-joining the full-catalogue basket would produce ten billion rows."""
    full_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS basket", "id % 100000 AS item"
    )
    baskets = Baskets(full_basket_df.union(two_item_baskets_df), "basket", "item")
    assert_rows(baskets.pair_counts(3).groupBy("together").count(), [(3, 50_000)])
    assert_rows(
        baskets.neighbour_counts().groupBy("neighbours").count(), [(99_999, 100_000)]
    )


def test_finds_frequent_itemsets_of_any_size(spark):
    transactions = (
        generate_mixed_baskets() + [{"i1", "i2", "i3", "i20", "i21", "bag"}] * 5
    )
    result_df = find_frequent_itemsets(
        make_baskets(spark, transactions, tile_size=8), 5
    )
    expected = brute_force_frequent_itemsets(transactions, 5)
    assert max(map(len, expected)) == 6
    assert_rows(
        result_df, [(list(itemset), count) for itemset, count in expected.items()]
    )


def test_pagerank_converges_on_bipartite_graphs(spark):
    """Stars and chains are bipartite, so power iteration oscillates and converges at its worst-case rate."""
    edges = (
        [{"hub", f"leaf{n}"} for n in range(20)]
        + [{f"c{n}", f"c{n + 1}"} for n in range(9)]
        + [{"x", "y"}] * 30
    )
    scores = dict(basket_pagerank(make_baskets(spark, edges)).collect())
    assert scores == pytest.approx(solve_pagerank(edges)[1], rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("tables", ["sample_exports", "awkward_exports"])
def test_frequent_product_sets(spark, request, tables):
    folder = request.getfixturevalue(tables)
    transactions = read_baskets(folder)
    itemsets = brute_force_frequent_itemsets(transactions, 5)
    assert itemsets
    expected = [
        (",".join(items), len(items), count, count / len(transactions))
        for items, count in itemsets.items()
    ]
    assert_rows(frequent_product_sets(spark, folder), expected)


@pytest.mark.parametrize("tables", ["sample_exports", "awkward_exports"])
def test_product_centrality(spark, request, tables):
    folder = request.getfixturevalue(tables)
    neighbour_counts, scores = solve_pagerank(read_baskets(folder))
    result_rows = product_centrality(spark, folder).collect()
    assert {row.product_id: row.neighbours for row in result_rows} == neighbour_counts
    assert {row.product_id: row.score for row in result_rows} == pytest.approx(
        scores, rel=1e-3
    )
