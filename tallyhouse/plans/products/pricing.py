"""Price history and price elasticity derived from order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import all_not_null, is_positive
from tallyhouse.operators.top import first_n_per_group

# Slopes smaller than this are floating-point noise and are reported as 0.
_EPSILON = 1e-9


def price_elasticity(items: DataFrame) -> DataFrame:
    """Estimate elasticity per category as the within-product least-squares slope of log quantity on log price.

    Product fixed effects keep cheap, high-volume goods from being mistaken for a price effect. The slope is
    computed from each product's variance and covariance, which avoids joining means back to the lines.
    """
    log_price = F.log("price_per_unit")
    log_quantity = F.log("quantity")
    product_stats = (
        items.where(
            all_not_null("product_id")
            & is_positive("quantity")
            & is_positive("price_per_unit")
        )
        .groupBy("category", "product_id")
        .agg(
            F.count("*").alias("lines"),
            F.regr_sxy(log_quantity, log_price).alias("joint_spread"),
            F.regr_sxx(log_quantity, log_price).alias("price_spread"),
            (F.min("price_per_unit") < F.max("price_per_unit")).alias("price_moved"),
        )
    )
    slope = F.try_divide(F.sum("joint_spread"), F.sum("price_spread"))
    return product_stats.groupBy("category").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("products"),
        F.when(
            F.bool_or("price_moved"),
            F.when(F.abs(slope) < _EPSILON, 0.0).otherwise(slope),
        ).alias("elasticity"),
    )


def price_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history from the facts, since the source exports no product table.

    A product's daily price is the most frequent positive price on its lines, with ties going to the lowest. It
    is valid from ``effective_from`` until ``effective_to``, the next order date with a different price.
    """
    group_keys = ["product_id", "order_date"]
    priced_lines = facts.where(
        all_not_null(*group_keys) & is_positive("price_per_unit")
    )
    price_counts = priced_lines.groupBy(*group_keys, "price_per_unit").count()
    daily_prices = first_n_per_group(
        price_counts, group_keys, [F.desc("count"), "price_per_unit"]
    )
    window = Window.partitionBy("product_id").orderBy("order_date")
    return (
        daily_prices.withColumn(
            "is_unchanged",
            F.lag("price_per_unit").over(window).eqNullSafe(F.col("price_per_unit")),
        )
        .where(~F.col("is_unchanged"))
        .select(
            "product_id",
            "price_per_unit",
            F.col("order_date").alias("effective_from"),
            F.lead("order_date").over(window).alias("effective_to"),
        )
        .withColumn("is_current", F.isnull("effective_to"))
    )
