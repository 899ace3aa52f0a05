"""Approximate aggregates computed from mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, utc_day, week_start
from tallyhouse.functions.rules import all_not_null
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.plans.daily.facts import join_orders_to_customers
from tallyhouse.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000

# Per-partition frequent-items sketches are pre-aggregated into this many groups before the final merge.
_MERGE_GROUPS = 64


def daily_customer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order count and an HLL sketch of distinct customers per day and region."""
    return (
        join_orders_to_customers(orders.where(all_not_null("order_date")), customers)
        .groupBy("order_date", "region")
        .agg(
            F.count("*").alias("order_count"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )


def customers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into weekly and monthly order counts and approximate distinct customers per region."""
    periods = F.create_map(
        F.lit("week"),
        week_start("order_date"),
        F.lit("month"),
        month_start("order_date"),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "region")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and channel."""
    stats = orders.groupBy(
        month_start(utc_day("order_date")).alias("order_month"), "channel"
    ).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx(
            "total_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("values"),
    )
    return stats.withColumns(
        {name: F.col("values")[i] for i, name in enumerate(QUANTILES)}
    ).drop("values")


def frequent_products(items: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return frequently ordered products with approximate line counts.

    Includes every product on at least ``min_support`` of the order lines, and none below half that fraction.
    A frequent-items sketch with k counters has an error of at most 3.5 / k of the lines. It is sized to keep
    the error under a fifth of ``min_support``, and the cutoff is midway between the two bounds.
    """
    max_items_tracked = F.lit(math.ceil(20 / min_support))
    top_k = F.lit(math.ceil(2 / min_support))
    partial_sketches = (
        items.where(all_not_null("product_id"))
        .groupBy(
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("merge_group")
        )
        .agg(
            F.count("*").alias("lines"),
            F.call_function(
                "approx_top_k_accumulate", F.col("product_id"), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail to merge zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("lines").alias("total_lines"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    return (
        merged_sketch.select(
            "total_lines",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .where(F.col("count") >= F.col("total_lines") * min_support * 0.75)
        .select(
            F.col("item").alias("product_id"),
            F.col("count").alias("approx_lines"),
            "total_lines",
        )
    )


def channel_overlap(orders: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of channels.

    Orders are aggregated to one sketch per channel first, so only the sketches are self-joined.
    """
    sketches = (
        orders.where(all_not_null("customer_id", "channel"))
        .groupBy("channel")
        .agg(distinct_sketch("customer_id").alias("audience"))
    )
    channels = materialize(
        with_row_number(sketches, [], ["channel"]), "channel-audiences"
    )
    left_channels = channels.where(F.col("position") < F.col("group_size")).select(
        F.col("channel").alias("channel_a"),
        F.col("audience").alias("audience_a"),
        F.explode(F.sequence(F.col("position") + 1, "group_size")).alias("position"),
    )
    union_size = F.hll_sketch_estimate(F.hll_union("audience_a", "audience"))
    intersection_size = (
        F.hll_sketch_estimate("audience_a")
        + F.hll_sketch_estimate("audience")
        - union_size
    )
    return left_channels.join(channels, "position").select(
        "channel_a",
        F.col("channel").alias("channel_b"),
        union_size.alias("approx_either"),
        F.greatest(F.least(intersection_size, union_size), F.lit(0)).alias(
            "approx_both"
        ),
    )
