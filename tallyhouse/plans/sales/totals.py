"""Exact sales totals by month, region, channel and category."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, utc_day
from tallyhouse.functions.money import sum_rounded_to_cents, sum_or_zero
from tallyhouse.plans.daily.facts import ORDER_FACTS_SCHEMA
from tallyhouse.sources import files
from tallyhouse.sources.parquet import read_date_partitions


def compute_subtotals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute a cube of sales, order counts and distinct customers over month, region and channel.

    ``rolled_up`` is the grouping ID bitmask: 4 if month is rolled up, 2 for region and 1 for channel. Orders are
    pre-aggregated by customer, month and channel, so the join and the cube's 8x expansion process far fewer rows.
    """
    customer_totals = orders.groupBy(
        "customer_id",
        month_start(utc_day("order_date")).alias("order_month"),
        "channel",
    ).agg(F.sum("total_amount").alias("sales"), F.count("*").alias("orders"))
    dimensions = ["order_month", "region", "channel"]
    subtotals = (
        customer_totals.join(customers, "customer_id")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("sales").alias("total_sales"),
            F.sum("orders").alias("order_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    return subtotals.select(
        "rolled_up", *dimensions, "total_sales", "order_count", "unique_customers"
    )


def monthly_sales_by_category(
    spark: SparkSession, facts_path: str, month: date
) -> DataFrame:
    """Aggregate one month of stored facts by region and category, without reading or listing other partitions."""
    if not files.exists(spark, facts_path):
        raise FileNotFoundError(f"No order facts are stored at {facts_path}.")
    _, num_days = monthrange(month.year, month.month)
    return (
        read_date_partitions(
            spark,
            facts_path,
            ORDER_FACTS_SCHEMA,
            [month.replace(day=day) for day in range(1, num_days + 1)],
        )
        .groupBy("region", "category")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            sum_or_zero("quantity").alias("units"),
            sum_rounded_to_cents("discount").alias("discount"),
            sum_rounded_to_cents("net_revenue").alias("net_revenue"),
        )
    )
