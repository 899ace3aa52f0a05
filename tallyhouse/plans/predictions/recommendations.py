"""Product recommendations from association rules, with a popularity fallback."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.concurrency import repartition_for_compute, get_parallelism
from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.top import top_ranked_per_group
from tallyhouse.workspace import materialize

# Thresholds for a rule A -> B: the number of orders containing both, and their share of A's orders.
MIN_SUPPORT = 2
MIN_CONFIDENCE = 0.02

# Added to the antecedent's order count when computing confidence, to down-weight rules for rare products.
_CONFIDENCE_SMOOTHING = 5

# Chunk size for splitting the range of popularity ranks generated for a customer.
_STRETCH = 4096

# Maximum rules per array when shuffling a product's rules, and the approximate number of purchases a task explodes.
_RULES_PER_LIST = 1024
_PURCHASES_PER_TASK = 50_000


def _mine_association_rules(
    baskets: Baskets, min_support: int, min_confidence: float
) -> DataFrame:
    pairs = baskets.pair_counts(min_support)
    directions = F.create_map("item", "other", "other", "item")
    directed_pairs = pairs.select(
        "together", F.explode(directions).alias("item", "then")
    )
    return (
        skew_join(directed_pairs, baskets.item_counts(), ["item"])
        .withColumn(
            "confidence", F.col("together") / (F.col("baskets") + _CONFIDENCE_SMOOTHING)
        )
        .where(F.col("confidence") >= min_confidence)
        .select(F.col("item").alias("product_id"), "then", "confidence")
    )


def _regular_buyer_candidates(
    purchases: DataFrame,
    rules: DataFrame,
    top_products: DataFrame,
    top_k: int,
    num_partitions: int,
) -> DataFrame:
    """Generate candidates from purchased, rule-based and most popular products, partitioned by customer.

    Candidates far outnumber purchases, so they are exploded only after repartitioning and need no further shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("product_id").orderBy("then"))
    rule_lists = rules.withColumn("list", F.ceil(row_number / _RULES_PER_LIST)).groupBy(
        "product_id", "list"
    )
    rule_lists = rule_lists.agg(
        F.collect_list(F.struct("then", "confidence")).alias("rules")
    )
    rule_matches = skew_join(
        purchases,
        rule_lists.select("product_id", "rules.then", "rules.confidence"),
        ["product_id"],
    )
    owned = purchases.groupBy("customer_id").agg(
        F.collect_list("product_id").alias("then")
    )
    packed = (
        rule_matches.drop("product_id")
        .unionByName(owned, allowMissingColumns=True)
        .repartition(num_partitions, "customer_id")
    )

    # Pad each list of n owned products with n + top_k slots, to be filled with the most popular products.
    is_owned_list = F.isnull("orders")
    index = F.col("place")
    length = F.size("then")
    indices = F.sequence(
        F.lit(0), F.when(is_owned_list, 2 * length + top_k).otherwise(length) - 1
    )
    exploded = packed.withColumn("place", F.explode(indices)).select(
        "customer_id",
        F.get("then", index).alias("listed"),
        (F.col("orders") * F.get("confidence", index)).alias("score"),
        F.when(index >= length, index - length + 1).alias("position"),
        (is_owned_list & (index < length)).alias("is_owned"),
    )
    candidates = exploded.join(F.broadcast(top_products), "position", "left")
    return candidates.withColumn(
        "product_id", F.coalesce("listed", "product_id")
    ).where(all_not_null("product_id"))


def _bulk_buyer_candidates(
    purchases: DataFrame, rules: DataFrame, ranked_products: DataFrame, top_k: int
) -> DataFrame:
    """Generate candidates for customers who own much of the catalogue, spread across all tasks to avoid skew."""
    max_position = F.col("count") + top_k
    start = F.col("start")
    product_counts = purchases.groupBy("customer_id").count()
    chunks = product_counts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), max_position, F.lit(_STRETCH)))
    )
    positions = repartition_for_compute(chunks, "customer_id", "start").select(
        "customer_id",
        F.explode(F.sequence(start, F.least(start + _STRETCH - 1, max_position))).alias(
            "position"
        ),
    )
    rule_matches = skew_join(purchases, rules, ["product_id"]).select(
        "customer_id",
        F.col("then").alias("product_id"),
        (F.col("orders") * F.col("confidence")).alias("score"),
    )
    candidates = rule_matches.unionByName(
        skew_join(positions, ranked_products, ["position"]), allowMissingColumns=True
    )
    return candidates.unionByName(
        purchases.withColumn("is_owned", F.lit(True)), allowMissingColumns=True
    )


def _select_top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    scores = candidates.groupBy("customer_id", "product_id").agg(
        F.round(F.sum("score"), 9).alias("score"),
        F.min("position").alias("position"),
        F.count_if("is_owned").alias("owned"),
    )
    sort_order = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("position"),
        "product_id",
    ]
    ranked = top_ranked_per_group(
        scores.where(F.col("owned") == 0), ["customer_id"], sort_order, top_k
    )
    return ranked.select("customer_id", "rank", "product_id")


def recommend_products(
    facts: DataFrame,
    cutoff: date,
    top_k: int = 10,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    bulk_products: int = _STRETCH,
) -> DataFrame:
    """Return each buyer's ``top_k`` products not yet purchased, based on the facts before ``cutoff``.

    A product's score sums the confidence of every rule with it as the consequent, weighted by the customer's
    order count for the antecedent. Products with no matching rule rank next by number of buyers, so every list
    is as full as the catalogue allows. This needs no customer-product cross join: for a customer with n
    products, the n + ``top_k`` most popular must include ``top_k`` new ones.

    Customers with more than ``bulk_products`` products are scored across multiple tasks, with the same result.
    """
    history = facts.where(all_not_null("product_id") & (F.col("order_date") < cutoff))
    lines = materialize(
        history.select("customer_id", "order_id", "product_id").distinct(), "purchases"
    )
    purchases = materialize(
        lines.groupBy("customer_id", "product_id").agg(F.count("*").alias("orders")),
        "bought",
    )
    rules = materialize(
        _mine_association_rules(
            Baskets(lines, "order_id", "product_id"), min_support, min_confidence
        ),
        "rules",
    )
    ranked_products = with_row_number(
        purchases.groupBy("product_id").count(), [], [F.desc("count"), "product_id"]
    )
    ranked_products = materialize(
        ranked_products.select("product_id", "position"), "popular"
    )
    bulk_buyers = (
        purchases.groupBy("customer_id").count().where(F.col("count") > bulk_products)
    )
    bulk_buyers = materialize(bulk_buyers.select("customer_id"), "bulk-buyers")
    regular_purchases, bulk_purchases = (
        lookup_join(purchases, bulk_buyers, ["customer_id"], how)
        for how in ("anti", "semi")
    )

    top_products = ranked_products.where(F.col("position") <= bulk_products + top_k)
    num_partitions = max(
        get_parallelism(facts.sparkSession), purchases.count() // _PURCHASES_PER_TASK
    )
    regular_recs = _select_top_candidates(
        _regular_buyer_candidates(
            regular_purchases, rules, top_products, top_k, num_partitions
        ),
        top_k,
    )
    return regular_recs.union(
        _select_top_candidates(
            _bulk_buyer_candidates(bulk_purchases, rules, ranked_products, top_k), top_k
        )
    )
