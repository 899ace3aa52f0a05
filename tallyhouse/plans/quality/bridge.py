"""Reconciliation of raw order amounts with curated daily sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import round_to_cents, sum_rounded_to_cents, sum_or_zero
from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.cleaning import deduplicate_by_id
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.top import first_n_per_group
from tallyhouse.plans.daily.daily_sales import SALES_GROUP_KEYS
from tallyhouse.tables import ORDERS


def bridge_raw_to_curated_sales(
    raw_orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    daily_sales: DataFrame,
) -> DataFrame:
    """Reconcile raw order amounts with curated sales per order month, itemizing each adjustment.

    ``raw_sales`` minus ``duplicates`` and the four categories of dropped orders, plus the join fan-out from
    ``repeated_payments``, should equal the ``curated_sales`` in ``daily_sales``. An order is attributed to the first
    step that drops it. A non-zero ``unexplained`` means a table is wrong, was corrected, or is from another export.
    """
    known_customers = customers.select(
        "customer_id", "region", F.lit(True).alias("is_known")
    )
    payment_counts = payments.groupBy("order_id").agg(F.count("*").alias("payments"))
    orders = skew_join(
        deduplicate_by_id(raw_orders, ORDERS).join(payment_counts, "order_id", "left"),
        known_customers,
        ["customer_id"],
        "left",
    )
    drop_rules = {
        "invalid_amounts": ~ORDERS.rule.passes(),
        "unknown_customers": F.isnull("is_known"),
        "unpaid": F.isnull("payments"),
        "ungrouped": ~all_not_null(*SALES_GROUP_KEYS),
    }
    outcome = F.coalesce(
        *(F.when(is_dropped, reason) for reason, is_dropped in drop_rules.items()),
        F.lit("curated"),
    )
    raw_sales = raw_orders.select(
        "order_date", F.col("total_amount").alias("raw_amount")
    )
    curated_sales = first_n_per_group(
        daily_sales, SALES_GROUP_KEYS, ["total_sales"]
    ).select("order_date", "total_sales")
    amounts = {
        name: F.when(F.col("fate") == name, F.col("total_amount"))
        for name in (*drop_rules, "curated")
    }
    expected_sales = sum_or_zero(amounts["curated"] * F.col("payments"))
    return (
        orders.withColumn("fate", outcome)
        .unionByName(raw_sales, allowMissingColumns=True)
        .unionByName(curated_sales, allowMissingColumns=True)
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            sum_rounded_to_cents("raw_amount").alias("raw_sales"),
            round_to_cents(
                sum_or_zero("raw_amount") - sum_or_zero("total_amount")
            ).alias("duplicates"),
            *(
                sum_rounded_to_cents(amounts[reason]).alias(reason)
                for reason in drop_rules
            ),
            sum_rounded_to_cents(amounts["curated"] * (F.col("payments") - 1)).alias(
                "repeated_payments"
            ),
            sum_rounded_to_cents("total_sales").alias("curated_sales"),
            round_to_cents(sum_or_zero("total_sales") - expected_sales).alias(
                "unexplained"
            ),
        )
    )
