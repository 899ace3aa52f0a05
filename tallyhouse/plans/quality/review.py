"""Order amount outlier detection and audit sampling, stratified by month and channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, utc_day
from tallyhouse.functions.money import round_to_cents
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import cumulative_distribution, exact_percentile

STRATUM_KEYS = ("order_month", "channel")

# Digests are uniformly distributed, so their first three hex digits split any stratum into 4,096 even buckets.
_RANGE_DIGITS = 3


def _assign_strata(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        month_start(utc_day("order_date")).alias("order_month"),
        "channel",
        "total_amount",
    )


def find_amount_outliers(orders: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return dated orders more than ``iqr_multiplier`` IQRs above their stratum's exact upper quartile."""
    dated_orders = _assign_strata(orders).where(F.col("order_month").isNotNull())
    q1 = exact_percentile("total_amount", 25)
    q3 = exact_percentile("total_amount", 75)
    fences = (
        cumulative_distribution(dated_orders, STRATUM_KEYS, "total_amount")
        .groupBy(*STRATUM_KEYS)
        .agg(round_to_cents(q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence"))
    )
    return (
        skew_join(dated_orders, fences, STRATUM_KEYS, nulls_match=True)
        .where(F.col("total_amount") > F.col("upper_fence"))
        .select("order_id", "channel", "order_month", "total_amount", "upper_fence")
    )


def draw_audit_sample(orders: DataFrame, sample_divisor: int = 100) -> DataFrame:
    """Sample ``1 / sample_divisor`` of each stratum (rounded up), taking the order ids with the smallest SHA-256.

    The sample is reproducible from the ids alone. To avoid sorting a whole stratum, orders are counted per hash
    bucket to find the few buckets that contain the sample, and only those are ranked, each independently.
    """
    hashed = (
        _assign_strata(orders)
        .where(F.col("order_id").isNotNull())
        .withColumn("digest", F.sha2("order_id", 256))
        .withColumn("digest_range", F.substring("digest", 1, _RANGE_DIGITS))
    )
    bucket_keys = [*STRATUM_KEYS, "digest_range"]
    stratum_window = Window.partitionBy(*STRATUM_KEYS)
    preceding_buckets = stratum_window.orderBy("digest_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sampled_buckets = (
        hashed.groupBy(*bucket_keys)
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("quota", F.ceil(F.col("stratum_size") / sample_divisor))
        .withColumn(
            "places_left",
            F.col("quota") - F.zeroifnull(F.sum("count").over(preceding_buckets)),
        )
        .where(F.col("places_left") > 0)
    )
    return (
        skew_join(hashed, sampled_buckets, bucket_keys, nulls_match=True)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("digest")),
        )
        .where(F.col("place") <= F.col("places_left"))
        .withColumn("weight", F.col("stratum_size") / F.col("quota"))
        .select("order_id", *STRATUM_KEYS, "total_amount", "stratum_size", "weight")
    )
