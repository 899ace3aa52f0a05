"""Sales aggregates for paid orders by day, region and channel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.top import first_n_per_group, top_ranked_per_group
from tallyhouse.plans.daily.facts import join_orders_to_customers
from tallyhouse.tables import DATE, DOUBLE, LONG, STRING, columns

SALES_GROUP_KEYS = ("order_date", "region", "channel")

DAILY_SALES_SCHEMA = columns(
    order_date=DATE,
    region=STRING,
    channel=STRING,
    total_sales=DOUBLE,
    order_count=LONG,
    unique_customers=LONG,
    most_used_payment_method=STRING,
)


def aggregate_daily_sales(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the curated daily sales, weighting each order's amount by its payment count.

    An order's amount is counted once per payment, payment methods tied for most used each get a row,
    and groups with a null date, region or channel are dropped. For totals without double counting, use
    ``aggregate_daily_sales_per_order``.
    """
    method_stats = _aggregate_by_payment_method(
        orders, customers, payments, F.col("payments")
    ).where(all_not_null(*SALES_GROUP_KEYS))
    return top_ranked_per_group(
        method_stats, SALES_GROUP_KEYS, [F.desc("payments")], 1
    ).select(*DAILY_SALES_SCHEMA.names)


def aggregate_daily_sales_per_order(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate daily sales to exactly one row per group, counting each paid order once and keeping null keys."""
    method_stats = _aggregate_by_payment_method(
        orders, customers, payments, F.col("orders")
    )
    order_by = [F.desc("payments"), F.asc_nulls_last("most_used_payment_method")]
    return first_n_per_group(method_stats, SALES_GROUP_KEYS, order_by).select(
        *DAILY_SALES_SCHEMA.names
    )


def _aggregate_by_payment_method(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, weight: Column
) -> DataFrame:
    """Return one row per group and payment method, with the method's ``payments`` count and the group totals.

    Both aggregation levels are computed in one pass over the joined tables. Each order is flagged on exactly
    one of its payment methods, which turns the distinct order count into a sum. Distinct customers are counted
    separately from the sums, so that count only shuffles customer ids.
    """
    is_first_method = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("payment_method"))
        == 1
    )
    order_methods = (
        payments.groupBy("order_id", "payment_method")
        .agg(F.count("*").alias("payments"))
        .withColumn("orders", is_first_method.cast("int"))
    )
    is_method_level = F.col("of_method")
    measures = ("payments", "total_sales", "order_count")
    paid_orders = join_orders_to_customers(
        orders.join(order_methods, "order_id"), customers
    )
    exploded = paid_orders.withColumn(
        "of_method", F.explode(F.lit([True, False]))
    ).where(is_method_level | (F.col("orders") == 1))
    level_keys = [*SALES_GROUP_KEYS, "of_method"]
    partial_aggregates = exploded.groupBy(
        *level_keys,
        F.when(is_method_level, F.col("payment_method")).alias("payment_method"),
        F.when(~is_method_level, F.col("customer_id")).alias("customer_id"),
    ).agg(
        F.sum(F.when(is_method_level, F.col("payments"))).alias("payments"),
        F.sum(F.when(is_method_level, F.col("total_amount") * weight)).alias(
            "total_sales"
        ),
        F.sum(F.when(is_method_level, F.col("orders"))).alias("order_count"),
    )
    level_aggregates = partial_aggregates.groupBy(*level_keys, "payment_method").agg(
        *(F.sum(name).alias(name) for name in measures),
        F.count("customer_id").alias("unique_customers"),
    )
    group_totals = {
        name: F.sum(name).over(Window.partitionBy(*SALES_GROUP_KEYS))
        for name in ("total_sales", "order_count", "unique_customers")
    }
    method_stats = level_aggregates.withColumns(group_totals).where(is_method_level)
    return method_stats.withColumnRenamed("payment_method", "most_used_payment_method")
