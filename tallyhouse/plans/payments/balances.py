"""Reconcile orders against their payments.

Payments are pre-aggregated by order and day, so every window and join in this module processes at most
one row per calendar day for each order or customer.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, utc_day
from tallyhouse.functions.money import round_to_cents, sum_rounded_to_cents, sum_or_zero

# Receivables aging buckets as inclusive (min, max) ages in days. None means no upper bound.
AGING_BUCKETS = {
    "due_0_2": (0, 2),
    "due_3_30": (3, 30),
    "due_31_90": (31, 90),
    "due_over_90": (91, None),
}

# Days after the order date at which the collection curve is evaluated.
COLLECTION_DAYS = (0, 2, 7, 30, 90)


def _is_owed() -> Column:
    return ~F.col("status").eqNullSafe("cancelled")


def _payments_per_day(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id", utc_day("payment_date").alias("paid_on")).agg(
        F.count("*").alias("payments"), sum_or_zero("amount").alias("paid")
    )


def reconcile_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's paid amount, balance, payment state and the date it was first paid in full."""
    dated_amount = F.when(F.col("paid_on").isNotNull(), F.col("paid"))
    daily_payments = _payments_per_day(payments).withColumn(
        "paid_so_far",
        round_to_cents(
            F.sum(dated_amount).over(Window.partitionBy("order_id").orderBy("paid_on"))
        ),
    )
    totals = (
        orders.join(daily_payments, "order_id", "left")
        .groupBy("order_id", "total_amount")
        .agg(
            sum_or_zero("payments").alias("payment_count"),
            sum_rounded_to_cents("paid").alias("paid_amount"),
            F.min(
                F.when(
                    F.col("paid_so_far") >= round_to_cents("total_amount"),
                    F.col("paid_on"),
                )
            ).alias("settled_on"),
        )
        .withColumn(
            "balance", round_to_cents(F.col("total_amount") - F.col("paid_amount"))
        )
    )
    payment_state = (
        F.when(F.col("payment_count") == 0, "unpaid")
        .when(F.col("balance") > 0, "underpaid")
        .when(F.col("balance") < 0, "overpaid")
        .otherwise("paid")
    )
    return totals.withColumn("payment_state", payment_state).select(
        "order_id",
        "total_amount",
        "payment_count",
        "paid_amount",
        "balance",
        "payment_state",
        "settled_on",
    )


def age_receivables(
    orders: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Bucket each customer's receivables by order age as of ``run_date``. Overpayments don't offset other orders."""
    paid_totals = (
        payments.where(utc_day("payment_date") <= run_date)
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"))
    )
    age = F.datediff(F.lit(run_date), utc_day("order_date"))
    open_orders = (
        orders.where((age >= 0) & _is_owed())
        .join(paid_totals, "order_id", "left")
        .withColumn(
            "balance", round_to_cents(F.col("total_amount") - F.zeroifnull("paid"))
        )
        .where(F.col("balance") > 0)
    )
    bucket_totals = [
        sum_rounded_to_cents(
            F.when(
                age >= min_age if max_age is None else age.between(min_age, max_age),
                F.col("balance"),
            )
        ).alias(name)
        for name, (min_age, max_age) in AGING_BUCKETS.items()
    ]
    return open_orders.groupBy("customer_id").agg(
        F.count("*").alias("open_orders"), *bucket_totals
    )


def account_ledger(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each customer's charges, credits and running balance for every day with a ledger entry."""
    customer_orders = orders.where(F.col("customer_id").isNotNull())
    charges = customer_orders.select(
        "customer_id", utc_day("order_date").alias("entry_date"), "total_amount"
    )
    credits = customer_orders.join(_payments_per_day(payments), "order_id").select(
        "customer_id", F.col("paid_on").alias("entry_date"), "paid"
    )
    daily_totals = (
        charges.unionByName(credits, allowMissingColumns=True)
        .where(F.col("entry_date").isNotNull())
        .groupBy("customer_id", "entry_date")
        .agg(
            sum_or_zero("total_amount").alias("charged"),
            sum_or_zero("paid").alias("paid"),
        )
    )
    balance = F.sum(F.col("charged") - F.col("paid")).over(
        Window.partitionBy("customer_id").orderBy("entry_date")
    )
    return daily_totals.withColumns(
        {
            "charged": round_to_cents("charged"),
            "paid": round_to_cents("paid"),
            "balance": round_to_cents(balance),
        }
    )


def collection_curve(
    orders: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Compute the share of the amount due collected by each horizon in ``COLLECTION_DAYS``, per order month.

    An order counts toward a horizon only if it has reached that age by ``run_date``, so recent months are not
    understated. Cancelled orders are excluded, and collections are capped at the order total.
    """
    age, delay = (
        F.datediff(end_date, utc_day("order_date"))
        for end_date in (F.lit(run_date), "paid_on")
    )
    curve_points = [
        F.struct(
            F.lit(days).alias("days_after"),
            sum_or_zero(F.when(delay <= days, F.col("paid"))).alias("paid"),
        )
        for days in COLLECTION_DAYS
    ]
    collected = F.greatest(F.least("paid", "total_amount"), F.lit(0.0))
    return (
        orders.where(_is_owed())
        .join(_payments_per_day(payments), "order_id", "left")
        .groupBy("order_id", "order_date", "total_amount")
        .agg(F.array(*curve_points).alias("points"))
        .select("order_date", "total_amount", F.inline("points"))
        .where(age >= F.col("days_after"))
        .groupBy(month_start(utc_day("order_date")).alias("order_month"), "days_after")
        .agg(
            F.count("*").alias("order_count"),
            sum_rounded_to_cents("total_amount").alias("due"),
            sum_rounded_to_cents(collected).alias("collected"),
        )
        .withColumn("collected_share", F.try_divide("collected", "due"))
    )
