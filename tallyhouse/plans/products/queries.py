"""Product report queries over an export source."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.products.bought_together import (
    bundle_candidates,
    centrality,
    pair_affinity,
)
from tallyhouse.plans.products.pricing import price_elasticity, price_history
from tallyhouse.plans.products.purchases import read_facts, read_purchases
from tallyhouse.plans.products.returns import return_rates
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.tables import ORDER_ITEMS


def product_pair_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Return co-purchased product pairs with their co-occurrence counts and lift."""
    return pair_affinity(read_purchases(Exports(spark, source)))


def frequent_product_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return frequent itemsets of any size as candidates for product bundles."""
    return bundle_candidates(read_purchases(Exports(spark, source)))


def product_centrality(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return centrality(read_purchases(Exports(spark, source)))


def category_price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the own-price elasticity of demand per category."""
    return price_elasticity(Exports(spark, source).order_items())


def product_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's prices and their effective date ranges, derived from the order lines."""
    return price_history(read_facts(Exports(spark, source)))


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the return rate of the orders containing each product."""
    exports = Exports(spark, source)
    return return_rates(
        exports.cleaned(ORDER_ITEMS, through="product_id"), exports.orders()
    )
