"""Incremental jobs over an export source. Each writes the initial state, then applies updates to it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import (
    CORRECTION_DATE,
    PREVIOUS_RUN_DATE,
    RUN_DATE,
    SECOND_DELIVERY_DATE,
)
from tallyhouse.functions.dates import utc_day
from tallyhouse.plans.corrections import refresh
from tallyhouse.plans.corrections.controls import daily_control_totals
from tallyhouse.plans.corrections.erasure import erase_customers
from tallyhouse.plans.corrections.feed import count_status_transitions, measure_lateness
from tallyhouse.plans.corrections.merge import apply_order_updates
from tallyhouse.plans.corrections.order_book import OrderBook
from tallyhouse.plans.corrections.outbox import queue_alerts, read_outbox
from tallyhouse.plans.daily.alerts import ALERT_INPUTS
from tallyhouse.plans.daily.curated import read_curated
from tallyhouse.plans.daily.daily_sales import aggregate_daily_sales
from tallyhouse.plans.daily.restore import (
    restore_curated_table,
    restore_daily_run,
    restore_processed_zone,
)
from tallyhouse.plans.daily.summary import summarize_customers
from tallyhouse.plans.history.dimension import store_history
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.parquet import overwrite_by_date
from tallyhouse.sources.zones import read_processed
from tallyhouse.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS
from tallyhouse.workspace import materialize, new_scratch_path


def _split_deliveries(
    updates: DataFrame, second_delivery: date
) -> tuple[DataFrame, DataFrame]:
    in_first_batch = F.coalesce(utc_day("received_at") < second_delivery, F.lit(False))
    return updates.where(in_first_batch), updates.where(~in_first_batch)


def orders_upsert(
    spark: SparkSession, source: Source, second_delivery: date = SECOND_DELIVERY_DATE
) -> DataFrame:
    """Return the orders after upserting two batches: updates received before ``second_delivery``, then the rest."""
    exports = Exports(spark, source)
    order_book = OrderBook.create(
        exports.orders(), new_scratch_path(spark, "order-book")
    )
    for batch in _split_deliveries(exports.order_updates(), second_delivery):
        order_book.merge(batch)
    return order_book.read()


def order_corrections_run(
    spark: SparkSession,
    source: Source,
    stored_on: date = RUN_DATE,
    second_delivery: date = SECOND_DELIVERY_DATE,
    run_date: date = CORRECTION_DATE,
) -> DataFrame:
    """Return daily control totals for the orders and all derived tables after each of two update batches."""
    exports, reports = Exports(spark, source), []
    zones = restore_daily_run(exports, stored_on)
    batches = _split_deliveries(exports.order_updates(), second_delivery)
    for batch_number, updates, applied_on in zip(
        (1, 2), batches, (second_delivery - timedelta(1), run_date)
    ):
        apply_order_updates(spark, zones, updates, applied_on)
        totals = daily_control_totals(spark, zones).select(
            F.lit(batch_number).alias("delivery"), "*"
        )
        reports.append(materialize(totals, "control-totals"))
    return DataFrame.unionByName(*reports)


def customer_erasure(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Erase the PII of accounts missing from the next customer snapshot and return the audit report.

    Runs on a fresh copy of the zones.
    """
    exports = Exports(spark, source)
    zones = restore_daily_run(exports, run_date)
    store_history(exports.customer_updates(), zones)
    existing_ids = exports.raw(CUSTOMERS).select("customer_id")
    snapshot_ids = exports.customer_snapshot().select("customer_id")
    return erase_customers(
        spark,
        zones,
        existing_ids.distinct().join(snapshot_ids.distinct(), "customer_id", "anti"),
    )


def order_facts_partition_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order facts after applying order updates, rewriting only the affected date partitions."""
    exports = Exports(spark, source)
    zones = restore_curated_table(exports, "order_facts", RUN_DATE)
    orders, items, customers = (
        read_processed(spark, zones, table)
        for table in (ORDERS, ORDER_ITEMS, CUSTOMERS)
    )
    order_book = OrderBook.create(orders, new_scratch_path(spark, "order-book"))
    updates = exports.order_updates()
    order_book.merge(updates)
    refresh.refresh_order_facts(
        zones.path("curated", "order_facts"), order_book, updates, items, customers
    )
    return read_curated(spark, zones, "order_facts")


def customer_summary_refresh(
    spark: SparkSession,
    source: Source,
    stored_on: date = RUN_DATE,
    run_date: date = CORRECTION_DATE,
) -> DataFrame:
    """Return the customer summary after applying order updates, recomputing only the affected customers."""
    exports = Exports(spark, source)
    order_book = OrderBook.create(
        exports.orders(), new_scratch_path(spark, "order-book")
    )
    updates = exports.order_updates()
    summary = refresh.summary_table(spark, new_scratch_path(spark, "customer-summary"))
    summary.commit(summarize_customers(order_book.read(), stored_on))
    order_book.merge(updates)
    refresh.refresh_customer_summary(summary, order_book, updates, run_date)
    return summary.read()


def daily_sales_restatement(
    spark: SparkSession, source: Source, stored_on: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Return the changes to the stored daily sales caused by payments dated after ``stored_on``."""
    inputs = (ORDERS, CUSTOMERS, PAYMENTS)
    zones = restore_processed_zone(Exports(spark, source), inputs)
    orders, customers, payments = (
        read_processed(spark, zones, table) for table in inputs
    )
    is_new = F.coalesce(utc_day("payment_date") > stored_on, F.lit(False))
    path = zones.path("curated", "daily_sales_aggregates")
    overwrite_by_date(
        aggregate_daily_sales(orders, customers, payments.where(~is_new)),
        path,
        few_rows_per_date=True,
    )
    return refresh.restate_daily_sales(
        path, orders, customers, payments, payments.where(is_new)
    )


def payment_alert_outbox(
    spark: SparkSession,
    source: Source,
    previous_run: date = PREVIOUS_RUN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the late-payment alert outbox after two runs, skipping the days between them."""
    zones = restore_processed_zone(Exports(spark, source), ALERT_INPUTS)
    queue_alerts(spark, zones, previous_run)
    queue_alerts(spark, zones, run_date)
    return read_outbox(spark, zones)


def order_update_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Return late and out-of-order update metrics per received date."""
    return measure_lateness(Exports(spark, source).order_updates())


def order_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and mean duration of each order status transition."""
    return count_status_transitions(Exports(spark, source).order_updates())
