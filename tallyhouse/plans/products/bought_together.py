"""Market basket analysis. A basket is the set of distinct products in one order's facts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pagerank import basket_pagerank


def _build_baskets(facts: DataFrame) -> Baskets:
    return Baskets(facts, "order_id", "product_id")


def pair_affinity(facts: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets. A ``lift`` of 1 means independence."""
    baskets = _build_baskets(facts)
    item_counts = baskets.item_counts()
    pairs = baskets.pair_counts(min_baskets).toDF("product_a", "product_b", "together")
    pairs = skew_join(pairs, item_counts.toDF("product_a", "orders_a"), ["product_a"])
    pairs = skew_join(pairs, item_counts.toDF("product_b", "orders_b"), ["product_b"])
    return pairs.withColumn(
        "lift",
        F.col("together") / F.col("orders_a") * baskets.count / F.col("orders_b"),
    )


def bundle_candidates(
    facts: DataFrame, min_baskets: int = 5, support_divisor: int = 5000
) -> DataFrame:
    """Return itemsets found in at least ``min_baskets`` baskets with support of at least ``1 / support_divisor``."""
    baskets = _build_baskets(facts)
    return find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(baskets.count / support_divisor))
    ).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / baskets.count).alias("support"),
    )


def centrality(facts: DataFrame) -> DataFrame:
    """Return each product's degree and PageRank in the co-purchase graph."""
    baskets = _build_baskets(facts)
    return (
        baskets.neighbour_counts()
        .join(basket_pagerank(baskets), "item")
        .withColumnRenamed("item", "product_id")
    )
