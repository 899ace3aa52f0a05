"""Item co-occurrence counts for market basket analysis.

Only baskets of bounded size are collected into an array or exploded into pairs in a single task. A bulk order
would produce a quadratic number of pairs, so large baskets get three optimizations, none of which changes any count:

* When only counting neighbours, items that appear in exactly the same large baskets form an equivalence class
  (``kind``), and one representative is processed per class.
* Each item is excluded from pair generation in its largest baskets, whose counts are added back afterwards by
  lookups. This is the prefix filter of set similarity joins (Chaudhuri et al., 2006). A basket that is the
  largest for all of its items generates no pairs.
* The rest of a large basket is split into tiles of bounded size, and the tile pairs are distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import repartition_for_compute
from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.operators.top import first_n_per_group
from tallyhouse.workspace import materialize, temporary_folder

TILE_SIZE = 256

# Each excluded basket costs one lookup per candidate pair, so cap the exclusions per item.
_MAX_EXCLUDED_BASKETS = 4


class Baskets:
    """The distinct items of each basket, materialized once.

    A basket of up to ``tile_size`` lines is one row with an ``items`` array. Larger baskets have one row per item.
    """

    def __init__(
        self,
        lines: DataFrame,
        basket_col: str,
        item_col: str,
        tile_size: int = TILE_SIZE,
    ):
        self._tile_size = tile_size
        self._large = None
        lines = (
            lines.where(all_not_null(basket_col, item_col))
            .select(basket_col, item_col)
            .toDF("basket", "item")
        )
        with temporary_folder(lines.sparkSession, "baskets") as temp_dir:
            lines = materialize(lines, "lines", temp_dir)
            sizes = lines.groupBy("basket").count()
            oversized = materialize(
                sizes.where(F.col("count") > tile_size).select("basket"),
                "oversized",
                temp_dir,
            )
            if large_count := oversized.count():
                members = skew_join(lines, oversized, ["basket"], "semi").distinct()
                sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
                self._large = materialize(
                    skew_join(members, sizes, ["basket"]), "large-baskets"
                )
                lines = skew_join(lines, oversized, ["basket"], "anti")
            self._small = materialize(
                lines.groupBy("basket").agg(F.collect_set("item").alias("items")),
                "baskets",
            )
        self.count = self._small.count() + large_count

    def members(self) -> DataFrame:
        """Return one row per ``basket`` and ``item``, with the basket's ``size``."""
        small_members = self._small.select(
            "basket", F.explode("items").alias("item"), F.size("items").alias("size")
        )
        return (
            small_members
            if self._large is None
            else small_members.unionByName(self._large)
        )

    def item_counts(self, min_baskets: int = 1) -> DataFrame:
        """Count ``baskets`` per ``item``, keeping items that appear in at least ``min_baskets``."""
        counts = self.members().groupBy("item").agg(F.count("*").alias("baskets"))
        return counts.where(F.col("baskets") >= min_baskets)

    def without_rare_items(self, min_baskets: int) -> "Baskets":
        frequent_members = skew_join(
            self.members(), self.item_counts(min_baskets), ["item"], "semi"
        )
        return Baskets(frequent_members, "basket", "item", self._tile_size)

    def pair_counts(self, min_baskets: int) -> DataFrame:
        """Return the pairs ``item`` < ``other`` whose co-occurrence count, ``together``, is at least ``min_baskets``."""
        cooccurrences = self._meetings_in_small()
        if self._large is None:
            return _count_pairs(cooccurrences, min_baskets)
        max_excluded = min(min_baskets - 1, _MAX_EXCLUDED_BASKETS)
        excluded, included = _split_largest_baskets(self._large, max_excluded)
        candidates = _count_pairs(
            cooccurrences.unionByName(self._meetings_by_tile(included, included)),
            min_baskets - max_excluded,
        )
        pairs = self._add_left_out(materialize(candidates, "candidate-pairs"), excluded)
        return pairs.where(F.col("together") >= min_baskets)

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct items that co-occur with each ``item``, omitting items that have none."""
        small_pairs = (
            self._meetings_in_small().where(F.col("item") < F.col("other")).distinct()
        )
        small_pairs = small_pairs.withColumns(
            {"one": F.col("item"), "another": F.col("other")}
        )
        pair_items = F.explode(F.array("one", "another")).alias("item")
        if self._large is None:
            return (
                small_pairs.select(pair_items)
                .groupBy("item")
                .agg(F.count("*").alias("neighbours"))
            )
        item_classes = self._kinds()
        representatives = item_classes.where(F.col("item") == F.col("kind")).drop(
            "kind"
        )
        members = skew_join(
            self._large.withColumnRenamed("size", "contents"),
            representatives,
            ["item"],
            "semi",
        )
        sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
        members = materialize(skew_join(members, sizes, ["basket"]), "basket-kinds")

        def drop_largest_basket_pairs(pairs: DataFrame) -> DataFrame:
            with_basket = lookup_join(
                pairs, largest.select("item", "basket"), ["item"], "left"
            )
            return lookup_join(
                with_basket, _alias_item_as_other(members), ["basket", "other"], "anti"
            ).drop("basket")

        largest, included = _split_largest_baskets(members, 1)
        class_pairs = materialize(
            drop_largest_basket_pairs(
                self._meetings_by_tile(included, members).distinct()
            ),
            "kind-pairs",
        )
        class_counts = skew_join(
            class_pairs, representatives.toDF("other", "weight"), ["other"]
        ).select("item", "weight")
        class_counts = (
            class_counts.union(largest.select("item", F.col("contents") - 1))
            .groupBy("item")
            .sum("weight")
        )
        large_counts = skew_join(
            item_classes, class_counts.toDF("kind", "neighbours"), ["kind"]
        ).select("item", "neighbours")

        # Count a small-basket pair only if the two items' equivalence classes do not also share a large basket.
        for side in "item", "other":
            small_pairs = lookup_join(
                small_pairs,
                item_classes.select(F.col("item").alias(side), "kind"),
                [side],
                "left",
            )
            small_pairs = small_pairs.withColumn(side, F.coalesce("kind", side)).drop(
                "kind"
            )
        small_only_pairs = lookup_join(
            drop_largest_basket_pairs(small_pairs),
            class_pairs,
            ["item", "other"],
            "anti",
        )
        counts = large_counts.union(
            small_only_pairs.select(pair_items, F.lit(1))
        ).groupBy("item")
        return counts.agg(F.sum("neighbours").alias("neighbours")).where(
            F.col("neighbours") > 0
        )

    def _kinds(self) -> DataFrame:
        """Map each large-basket ``item`` to its equivalence class's minimum item (``kind``) and size (``weight``)."""
        hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
        signatures = self._large.groupBy("item").agg(F.struct(*hashes).alias("baskets"))
        classes = signatures.groupBy("baskets").agg(
            F.min("item").alias("kind"), F.count("*").alias("weight")
        )
        return materialize(
            skew_join(signatures, classes, ["baskets"]).drop("baskets"), "kinds"
        )

    def _add_left_out(self, pairs: DataFrame, excluded: DataFrame) -> DataFrame:
        """Add to each pair's count the shared baskets that the prefix filter excluded for either item."""
        directed_pairs = pairs.select("item", "other").union(
            pairs.select("other", "item")
        )
        with_basket = skew_join(directed_pairs, excluded, ["item"])
        missed_counts = (
            skew_join(
                with_basket,
                _alias_item_as_other(self._large),
                ["basket", "other"],
                "semi",
            )
            .groupBy(
                F.least("item", "other").alias("item"),
                F.greatest("item", "other").alias("other"),
            )
            .agg(F.count_distinct("basket").alias("missed"))
        )
        total_count = F.col("together") + F.zeroifnull("missed")
        return pairs.join(missed_counts, ["item", "other"], "left").select(
            "item", "other", total_count.alias("together")
        )

    def _meetings_in_small(self) -> DataFrame:
        return _explode_item_pairs(self._small.withColumn("others", F.col("items")))

    def _meetings_by_tile(
        self, members: DataFrame, other_members: DataFrame
    ) -> DataFrame:
        def build_tiles(df: DataFrame) -> DataFrame:
            tile = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / self._tile_size))
            return df.groupBy("basket", tile.alias("tile")).agg(
                F.collect_list("item").alias("items")
            )

        tile_pairs = skew_join(
            build_tiles(members),
            build_tiles(other_members).toDF("basket", "other_tile", "others"),
            ["basket"],
        )
        return _explode_item_pairs(
            repartition_for_compute(tile_pairs, "basket", "tile", "other_tile")
        )


def _split_largest_baskets(
    members: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split the memberships of large baskets into each item's ``count`` largest baskets and the rest."""
    excluded = materialize(
        first_n_per_group(members, ["item"], [F.desc("size"), "basket"], count),
        "left-out",
    )
    return excluded, members.join(excluded, ["basket", "item"], "anti")


def _alias_item_as_other(members: DataFrame) -> DataFrame:
    return members.select("basket", F.col("item").alias("other"))


def _explode_item_pairs(item_arrays: DataFrame) -> DataFrame:
    items = item_arrays.select(F.explode("items").alias("item"), "others")
    return items.select("item", F.explode("others").alias("other")).where(
        F.col("item") != F.col("other")
    )


def _count_pairs(cooccurrences: DataFrame, min_count: int) -> DataFrame:
    pairs = (
        cooccurrences.where(F.col("item") < F.col("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("together"))
    )
    return pairs.where(F.col("together") >= min_count)
