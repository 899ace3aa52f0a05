"""Replay the streaming jobs over exported data. Each function returns the output table after the last batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE
from tallyhouse.plans.daily.restore import restore_processed_zone
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.zones import read_processed
from tallyhouse.streaming.customers import ActiveSpells, CustomerHistory
from tallyhouse.streaming.ingest import ProcessedTable
from tallyhouse.streaming.orders import DailyOrderTotals, LatestOrders, OrderFacts
from tallyhouse.streaming.payments import (
    DelayedPaymentAlerts,
    PaymentFailureRates,
    UnpaidOrderAlerts,
)
from tallyhouse.streaming.replay import replay_files, replay_rows
from tallyhouse.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS
from tallyhouse.workspace import new_scratch_path


def stream_csv_item_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest order item CSV files as typed rows, appending each file once on arrival."""
    return replay_files(
        Exports(spark, source).landing_lines(),
        ORDER_ITEMS,
        new_scratch_path(spark, "item-ingest"),
    )


def stream_process_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Maintain the processed payments table, resolving duplicate and conflicting records."""
    job = ProcessedTable(spark, new_scratch_path(spark, "processed-payments"), PAYMENTS)
    return replay_rows(job, Exports(spark, source).raw(PAYMENTS))


def stream_order_latest_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest state of each order in the update feed."""
    job = LatestOrders(spark, new_scratch_path(spark, "latest-orders"))
    return replay_rows(job, Exports(spark, source).order_updates())


def stream_order_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Build order facts from streaming order items and static orders and customers."""
    exports = Exports(spark, source)
    zones = restore_processed_zone(exports, [ORDERS, CUSTOMERS])
    orders = read_processed(spark, zones, ORDERS)
    customers = read_processed(spark, zones, CUSTOMERS)
    job = OrderFacts(spark, new_scratch_path(spark, "order-facts"), orders, customers)
    return replay_rows(job, exports.raw(ORDER_ITEMS))


def stream_daily_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate booked sales, orders and customers by day, region and channel."""
    exports = Exports(spark, source)
    customers = read_processed(
        spark, restore_processed_zone(exports, [CUSTOMERS]), CUSTOMERS
    )
    job = DailyOrderTotals(spark, new_scratch_path(spark, "order-totals"), customers)
    return replay_rows(job, exports.raw(ORDERS))


def stream_delayed_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Generate late-payment alerts by matching the payments stream to the orders stream."""
    exports = Exports(spark, source)
    job = DelayedPaymentAlerts(spark, new_scratch_path(spark, "delayed-payments"))
    return replay_rows(job, exports.raw(ORDERS), exports.raw(PAYMENTS))


def stream_unpaid_order_alerts(
    spark: SparkSession, source: Source, today: date = RUN_DATE
) -> DataFrame:
    """Return orders that are past their payment term and have no valid payment."""
    exports = Exports(spark, source)
    job = UnpaidOrderAlerts(spark, new_scratch_path(spark, "unpaid-orders"), today)
    return replay_rows(job, exports.raw(ORDERS), exports.raw(PAYMENTS))


def stream_payment_failure_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the failure rate per payment method over seven-day sliding windows."""
    job = PaymentFailureRates(spark, new_scratch_path(spark, "failure-rates"))
    return replay_rows(job, Exports(spark, source).raw(PAYMENTS))


def stream_customer_active_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's periods of activity."""
    job = ActiveSpells(spark, new_scratch_path(spark, "active-spells"))
    return replay_rows(job, Exports(spark, source).raw(ORDERS))


def stream_customer_scd2(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 customer dimension, correcting history for late-arriving changes."""
    job = CustomerHistory(spark, new_scratch_path(spark, "customer-history"))
    return replay_rows(job, Exports(spark, source).customer_updates())
