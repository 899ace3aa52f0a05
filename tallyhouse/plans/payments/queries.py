"""Entry points for the payment reports, run against an export source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE
from tallyhouse.plans.payments.anomalies import score_payment_behaviour
from tallyhouse.plans.payments.attempts import (
    delay_by_segment,
    failure_recovery,
    find_repeated_charges,
)
from tallyhouse.plans.payments.balances import (
    account_ledger,
    age_receivables,
    collection_curve,
    reconcile_orders,
)
from tallyhouse.sources.exports import Exports, Source


def order_payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's paid amount, balance, payment state and settlement date."""
    exports = Exports(spark, source)
    return reconcile_orders(exports.orders(), exports.payments())


def receivables_aging(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each customer's outstanding balance, bucketed by order age."""
    exports = Exports(spark, source)
    return age_receivables(exports.orders(), exports.payments(), run_date)


def customer_account_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's daily charges, payments and running balance."""
    exports = Exports(spark, source)
    return account_ledger(exports.orders(), exports.payments())


def cash_collection_curve(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the share of each month's order value collected within 0, 2, 7, 30 and 90 days."""
    exports = Exports(spark, source)
    return collection_curve(exports.orders(), exports.payments(), run_date)


def duplicate_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments that duplicate an earlier payment within one day."""
    return find_repeated_charges(Exports(spark, source).payments())


def payment_failure_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment failure and recovery rates per month and method."""
    return failure_recovery(Exports(spark, source).payment_attempts())


def payment_delay_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return days to pay and the share of late payments per region, channel and method."""
    exports = Exports(spark, source)
    return delay_by_segment(exports.orders(), exports.payments(), exports.customers())


def suspicious_payment_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank orders by payment anomaly score, with the top contributing signal, for manual review."""
    exports = Exports(spark, source).from_raw()
    return score_payment_behaviour(exports.orders(), exports.payment_attempts())
