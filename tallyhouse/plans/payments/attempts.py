"""Payment attempt metrics: duplicate charges, failure and recovery rates, and payment delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, utc_day
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.rules import (
    PAYMENT_TERM_DAYS,
    all_not_null,
    is_accepted_status,
    is_failed_status,
    is_positive,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import (
    cumulative_distribution,
    exact_percentile,
    with_previous_row,
)
from tallyhouse.plans.daily.facts import join_orders_to_customers


def find_repeated_charges(payments: DataFrame, within_days: int = 1) -> DataFrame:
    """Return payments made at most ``within_days`` days after another with the same order, amount and method."""
    charges = payments.where(
        all_not_null("payment_id", "order_id", "payment_date") & is_positive("amount")
    ).select(
        "payment_id",
        "order_id",
        utc_day("payment_date").alias("payment_date"),
        "amount",
        "payment_method",
    )
    sort_columns = ["payment_date", "payment_id"]
    return (
        with_previous_row(
            charges,
            ["order_id", "amount", "payment_method"],
            sort_columns,
            sort_columns,
        )
        .where(F.datediff("payment_date", "previous.payment_date") <= within_days)
        .select(
            "payment_id",
            F.col("previous.payment_id").alias("previous_payment_id"),
            *charges.columns[1:]
        )
    )


def failure_recovery(attempts: DataFrame) -> DataFrame:
    """Compute payment failure and recovery counts and rates per month and method.

    ``attempts`` holds deduplicated payments of all statuses. A failure counts as recovered if the same
    order has a successful payment, by any method, on the same day or later.
    """
    daily_stats = (
        attempts.where(all_not_null("payment_date"))
        .groupBy("order_id", utc_day("payment_date").alias("day"), "payment_method")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failed_status("payment_status")).alias("failures"),
            F.bool_or(
                is_accepted_status("payment_status") & all_not_null("order_id")
            ).alias("order_paid"),
        )
        .withColumn(
            "last_paid",
            F.max(F.when(F.col("order_paid"), F.col("day"))).over(
                Window.partitionBy("order_id")
            ),
        )
    )
    monthly_stats = daily_stats.groupBy(
        month_start("day").alias("payment_month"), "payment_method"
    ).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        sum_or_zero(
            F.when(F.col("last_paid") >= F.col("day"), F.col("failures"))
        ).alias("recovered"),
    )
    return monthly_stats.withColumns(
        {
            "failure_rate": F.col("failures") / F.col("attempts"),
            "recovery_rate": F.try_divide("recovered", "failures"),
        }
    )


def delay_by_segment(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the late payment share and exact median and p95 days to pay per region, channel and method."""
    segment_columns = ["region", "channel", "payment_method"]
    delays = (
        skew_join(payments, join_orders_to_customers(orders, customers), ["order_id"])
        .withColumn("delay", F.datediff(utc_day("payment_date"), "order_date"))
        .where(all_not_null("delay"))
    )
    late_count = sum_or_zero(F.when(F.col("delay") > PAYMENT_TERM_DAYS, F.col("rows")))
    return (
        cumulative_distribution(delays, segment_columns, "delay")
        .groupBy(*segment_columns)
        .agg(
            F.sum("rows").alias("payments"),
            (late_count / F.sum("rows")).alias("late_share"),
            exact_percentile("delay", 50).alias("median_days"),
            exact_percentile("delay", 95).alias("p95_days"),
        )
    )
