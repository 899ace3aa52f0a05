"""Frequent itemset mining that extends frequent pairs one item at a time (Zaki's Eclat, 2000).

Items are ordered by ascending support, and an itemset is only extended with later items. A very common item thus
comes last and is never extended, and only frequent itemsets are combined within a basket. MLlib's FP-growth
is not used because it takes each basket as one array and its recursion depth grows with the basket size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.joins import skew_join
from tallyhouse.workspace import materialize, temporary_folder

# An itemset is represented by its prefix array (``stem``) and its last item.
_ITEMSET_KEYS = ["stem", "last"]


def find_frequent_itemsets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return all itemsets of two or more ``items`` whose support count, ``baskets``, is at least ``min_baskets``."""
    baskets = baskets.without_rare_items(min_baskets)
    itemsets = materialize(_find_frequent_pairs(baskets, min_baskets), "frequent-sets")
    occurrences = baskets.members().select("basket", F.array("item").alias("stem"))
    occurrences = _supporting_baskets(itemsets, occurrences, baskets)
    levels = [itemsets]
    with temporary_folder(itemsets.sparkSession, "passes") as temp_dir:
        while not (
            candidates := materialize(
                _generate_candidates(itemsets, levels[0]), "candidates", temp_dir
            )
        ).isEmpty():
            prefix_baskets = occurrences.select(
                "basket", F.array_append("stem", F.col("last")).alias("stem")
            )
            occurrences = materialize(
                _supporting_baskets(candidates, prefix_baskets, baskets),
                "holders",
                temp_dir,
            )
            support_counts = occurrences.groupBy(*_ITEMSET_KEYS).agg(
                F.count("*").alias("baskets")
            )
            itemsets = materialize(
                support_counts.where(F.col("baskets") >= min_baskets), "frequent-sets"
            )
            levels.append(itemsets)
    items = F.sort_array(F.array_append("stem", F.col("last")))
    return reduce(DataFrame.unionByName, levels).select(items.alias("items"), "baskets")


def _find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    counts = baskets.item_counts()
    pairs = skew_join(baskets.pair_counts(min_baskets), counts, ["item"])
    pairs = skew_join(pairs, counts.toDF("other", "other_baskets"), ["other"])
    in_order = F.col("baskets") <= F.col("other_baskets")
    return pairs.select(
        F.array(F.when(in_order, F.col("item")).otherwise(F.col("other"))).alias(
            "stem"
        ),
        F.when(in_order, F.col("other")).otherwise(F.col("item")).alias("last"),
        F.col("together").alias("baskets"),
    )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset with the items that are frequent with both its prefix and its last item."""
    last_item_extensions = pairs.select(
        F.col("stem")[0].alias("last"), F.col("last").alias("added")
    )
    prefix_extensions = itemsets.select("stem", F.col("last").alias("added"))
    extended = skew_join(
        skew_join(itemsets, last_item_extensions, ["last"]),
        prefix_extensions,
        ["stem", "added"],
        "semi",
    )
    return extended.select(
        F.array_append("stem", F.col("last")).alias("stem"),
        F.col("added").alias("last"),
    )


def _supporting_baskets(
    itemsets: DataFrame, prefix_baskets: DataFrame, baskets: Baskets
) -> DataFrame:
    """Return one row per itemset and basket containing it, given the baskets containing each prefix."""
    members = baskets.members().select("basket", F.col("item").alias("last"))
    return skew_join(
        skew_join(prefix_baskets, itemsets.select(*_ITEMSET_KEYS), ["stem"]),
        members,
        ["basket", "last"],
        "semi",
    )
