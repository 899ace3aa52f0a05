"""Customer value metrics with exact global rankings, computed without a single-partition sort."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_to_cents
from tallyhouse.functions.rules import all_not_null, is_finite
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import with_running_sums, with_rank_counts
from tallyhouse.plans.customers.activity import dated_orders
from tallyhouse.workspace import materialize


def recency_frequency_spend(orders: DataFrame, run_date: date) -> DataFrame:
    """Return each customer's days since last order, order count and total spend as of ``run_date``."""
    return (
        dated_orders(orders)
        .where(F.col("order_date") <= run_date)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(run_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.sum("total_amount").alias("monetary"),
        )
    )


def rfm_scores(orders: DataFrame, run_date: date, num_buckets: int = 5) -> DataFrame:
    """Score each customer from 1 to ``num_buckets`` per RFM metric, based on the share of customers ranked lower."""
    rfm = recency_frequency_spend(orders, run_date).withColumn(
        "monetary", round_to_cents("monetary")
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    scores = {
        name: F.expr(f"CAST(1 + ({num_buckets} * {name}) DIV population AS INT)")
        for name in metrics
    }
    return (
        with_rank_counts(rfm, "customer_id", metrics)
        .withColumns(scores)
        .drop("population")
    )


def spend_concentration(orders: DataFrame) -> DataFrame:
    """Return each customer's spend rank and the cumulative sales share of customers who spend at least as much."""
    totals = (
        orders.where(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("spend"))
    )
    customer_spend = materialize(
        totals.withColumn("spend", round_to_cents("spend")), "customer-spend"
    )
    # Scaling by a power of two preserves the shares and prevents overflow when summing finite values.
    scaled_spend = F.when(is_finite("spend"), F.col("spend") / 2.0**64)
    spend_levels = customer_spend.groupBy("spend").agg(
        F.count("*").alias("customers"), F.sum(scaled_spend).alias("sales")
    )
    is_lowest = F.col("customers_before") + F.col("customers") == F.col(
        "customers_total"
    )
    cumulative_sales = F.when(is_lowest, F.col("sales_total")).otherwise(
        F.col("sales_before") + F.col("sales")
    )
    spend_ranks = with_running_sums(
        spend_levels, [], [F.desc("spend")], ["customers", "sales"]
    ).select(
        "spend",
        (F.col("customers_before") + 1).alias("rank"),
        F.try_divide(cumulative_sales, "sales_total").alias("cumulative_share"),
    )
    return skew_join(customer_spend, spend_ranks, ["spend"])
