"""Daily pipeline tasks as queries over an export source. Each task runs in fresh zones and returns its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE
from tallyhouse.plans.daily import alerts, notices
from tallyhouse.plans.daily.curated import read_curated
from tallyhouse.plans.daily.daily_sales import aggregate_daily_sales_per_order
from tallyhouse.plans.daily.processed import process_table
from tallyhouse.plans.daily.restore import (
    restore_curated_table,
    restore_daily_run,
    restore_processed_zone,
    restored_raw_zone,
)
from tallyhouse.plans.daily.run import control_totals
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.parquet import read_table, store_table
from tallyhouse.sources.zones import read_processed
from tallyhouse.tables import CUSTOMERS, EMPLOYEES, ORDER_ITEMS, ORDERS, PAYMENTS, Table


def _process(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    with restored_raw_zone(Exports(spark, source), [table]) as zones:
        process_table(spark, table.name, zones)
    return read_processed(spark, zones, table)


def _curate(
    spark: SparkSession, source: Source, table_name: str, run_date: date = RUN_DATE
) -> DataFrame:
    return read_curated(
        spark,
        restore_curated_table(Exports(spark, source), table_name, run_date),
        table_name,
    )


def process_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers deduplicated by id, with the signup date as a timestamp."""
    return _process(spark, source, CUSTOMERS)


def process_employees(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees deduplicated by id, with the start date as a timestamp."""
    return _process(spark, source, EMPLOYEES)


def process_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders deduplicated by id, keeping only positive amounts."""
    return _process(spark, source, ORDERS)


def process_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines deduplicated by id."""
    return _process(spark, source, ORDER_ITEMS)


def process_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments deduplicated by id, excluding failed and cancelled payments."""
    return _process(spark, source, PAYMENTS)


def customer_orders_summary(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each customer's order count, spend, first and last order dates and active status."""
    return _curate(spark, source, "customer_orders_summary", run_date)


def order_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order line with its order, customer and net revenue, partitioned by order date."""
    return _curate(spark, source, "order_facts")


def order_facts_with_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order facts with each order's payment totals, partitioned by order date."""
    return _curate(spark, source, "order_facts_with_payments")


def daily_sales_aggregates(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, order and customer counts, and the most used payment methods per day, region and channel."""
    return _curate(spark, source, "daily_sales_aggregates")


def daily_sales_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily sales with each paid order counted once and one payment method per group."""
    exports = Exports(spark, source)
    return aggregate_daily_sales_per_order(
        exports.orders(), exports.customers(), exports.payments()
    )


def delayed_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments made after the payment term expired."""
    exports = Exports(spark, source)
    late_payments = alerts.find_late_payments(exports.orders(), exports.payments())
    return late_payments.select(
        "order_id", "customer_id", "order_date", "payment_date", "days_to_pay"
    )


def payment_alert_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer alert message for each late payment."""
    zones = restore_processed_zone(Exports(spark, source), alerts.ALERT_INPUTS)
    alerts.write_payment_alerts(spark, zones)
    return read_table(
        spark, zones.path("alerts", alerts.ALERT_TABLE), alerts.ALERT_MESSAGES_SCHEMA
    )


def alert_recipients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recipient list for job notices."""
    with restored_raw_zone(Exports(spark, source), [EMPLOYEES]) as zones:
        return store_table(
            notices.read_recipient_list(spark, zones),
            zones.path("alerts", "recipients"),
        )


def daily_run(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full pipeline from raw CSV to alerts and return each table's row count and control total."""
    return control_totals(spark, restore_daily_run(Exports(spark, source), run_date))
