"""Tests for streaming job crash recovery and late-arriving data across micro-batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.streaming import arrivals
from tallyhouse.streaming.customers import ActiveSpells, CustomerHistory
from tallyhouse.streaming.ingest import ProcessedTable
from tallyhouse.streaming.job import STATE_SETTINGS
from tallyhouse.streaming.orders import DailyOrderTotals, OrderFacts
from tallyhouse.streaming.payments import DelayedPaymentAlerts, UnpaidOrderAlerts
from tallyhouse.tables import (
    CUSTOMER_UPDATES_SCHEMA,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
)
from tests.builders import customer, day, frame, item, parse_timestamp, order, payment
from tests.comparison import assert_rows


class MicroBatchFeeder:
    """Feed a streaming job one micro-batch at a time, with one list of rows per input stream."""

    def __init__(self, job, *schemas):
        self.job = job
        self.inboxes = {
            Path(job.folder, f"inbox-{i}"): schema for i, schema in enumerate(schemas)
        }
        for input_dir in self.inboxes:
            input_dir.mkdir()
        self.streams = [
            arrivals.stream_reader(job.spark, schema).parquet(str(path))
            for path, schema in self.inboxes.items()
        ]

    def land(self, *batches):
        for (input_dir, schema), rows in zip(
            self.inboxes.items(), batches, strict=True
        ):
            frame(self.job.spark, schema, rows).write.mode("append").parquet(
                str(input_dir)
            )

    def deliver(self, *batches):
        self.land(*batches)
        self.job.start(*self.streams).awaitTermination()
        return self.job.read()


def test_long_running_job_uses_rocksdb_state_store(spark, tmp_path):
    feeder = MicroBatchFeeder(
        ProcessedTable(spark, str(tmp_path), CUSTOMERS), CUSTOMERS.schema
    )
    query = feeder.job.start(*feeder.streams, every="100 milliseconds")
    try:
        for count, key in enumerate(["C1", "C2"], 1):
            feeder.land([customer(key)])
            query.processAllAvailable()
            assert feeder.job.read().count() == count
        assert any(
            "rocksdb" in metric
            for metric in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def test_failed_duplicate_retracts_payment_and_suppresses_later_duplicates(
    spark, tmp_path
):
    feeder = MicroBatchFeeder(
        ProcessedTable(spark, str(tmp_path), PAYMENTS), PAYMENTS.schema
    )
    assert feeder.deliver([payment("Y1")]).count() == 1
    assert feeder.deliver([payment("Y1", payment_status="failed")]).isEmpty()
    assert feeder.deliver([payment("Y1")]).isEmpty()


def test_late_duplicate_order_item_can_delete_fact_row(spark, tmp_path):
    orders = frame(spark, ORDERS.processed_schema, [order("O1")])
    customers = frame(spark, CUSTOMERS.processed_schema, [customer("C1")])
    feeder = MicroBatchFeeder(
        OrderFacts(spark, str(tmp_path), orders, customers), ORDER_ITEMS.schema
    )
    assert feeder.deliver([item("I1"), item("I2", quantity=3)]).count() == 2
    facts = feeder.deliver([item("I1", "A-unknown"), item("I2", quantity=2)])
    assert_rows(facts.select("order_item_id", "net_revenue"), [("I2", 20.0)])


def test_daily_totals_reflect_order_date_change_and_retraction(spark, tmp_path):
    customers = frame(spark, CUSTOMERS.processed_schema, [customer("C1")])
    feeder = MicroBatchFeeder(
        DailyOrderTotals(spark, str(tmp_path), customers), ORDERS.schema
    )
    for order_date in ("2025-09-03", "2025-09-02"):
        assert_rows(
            feeder.deliver([order("O1", on=order_date)]),
            [(day(order_date), "North", "web", 10.0, 1, 1)],
        )
    assert feeder.deliver([order("O1", on="2025-09-01", total_amount=0.0)]).isEmpty()


def test_alert_is_emitted_once_when_payment_arrives_before_order(spark, tmp_path):
    feeder = MicroBatchFeeder(
        DelayedPaymentAlerts(spark, str(tmp_path)), ORDERS.schema, PAYMENTS.schema
    )
    payments = [payment("Y1", on="2025-09-04"), payment("Y2", on="2025-09-03")]
    alert = ("O1", day("2025-09-01"), "Y1", day("2025-09-04"), 3)
    assert feeder.deliver([], payments).isEmpty()
    assert_rows(feeder.deliver([order("O1")], []), [alert])
    assert_rows(feeder.deliver([order("O1", channel="app")], payments), [alert])


def test_unpaid_alert_fires_after_due_date_and_is_cleared_by_on_time_payment(
    spark, tmp_path
):
    feeder = MicroBatchFeeder(
        UnpaidOrderAlerts(spark, str(tmp_path), day("2025-09-03")),
        ORDERS.schema,
        PAYMENTS.schema,
    )
    next_day_job = UnpaidOrderAlerts(spark, str(tmp_path), day("2025-09-04"))
    assert feeder.deliver([order("O1")], [payment("Y1", on="2025-09-04")]).isEmpty()
    assert_rows(next_day_job.read(), [("O1", day("2025-09-01"), day("2025-09-03"))])
    feeder.deliver([], [payment("Y2", on="2025-09-03")])
    assert next_day_job.read().isEmpty()


def test_late_order_merges_two_active_periods(spark, tmp_path):
    feeder = MicroBatchFeeder(ActiveSpells(spark, str(tmp_path)), ORDERS.schema)
    assert (
        feeder.deliver(
            [order("O1", on="2025-01-01"), order("O2", on="2025-04-02")]
        ).count()
        == 2
    )
    assert_rows(
        feeder.deliver([order("O3", on="2025-04-01")]),
        [("C1", day("2025-01-01"), day("2025-04-02"), 3)],
    )


def test_customer_history_handles_out_of_order_updates(spark, tmp_path):
    def apply_updates(*regions_by_month):
        updates = [
            customer("C1", region=region, changed_at=f"2025-0{month}-01")
            for region, month in regions_by_month
        ]
        return feeder.deliver(updates).select(
            "region", "effective_from", "effective_to"
        )

    feeder = MicroBatchFeeder(
        CustomerHistory(spark, str(tmp_path)), CUSTOMER_UPDATES_SCHEMA
    )
    january, february, march, april = (
        parse_timestamp(f"2025-0{month}-01") for month in range(1, 5)
    )
    assert_rows(apply_updates(("North", 2), ("North", 4)), [("North", february, None)])
    later_versions = [("South", march, april), ("North", april, None)]
    assert_rows(
        apply_updates(("South", 3)), [("North", february, march), *later_versions]
    )
    assert_rows(
        apply_updates(("North", 1)), [("North", january, march), *later_versions]
    )


def corrupt_parquet_rows(directory, unless_holding=None):
    """Corrupt Parquet data pages, preserving footer statistics so readers can still skip the files."""
    paths = list(Path(directory).rglob("*.parquet"))
    if unless_holding:
        paths = [
            path
            for path in paths
            if not pq.read_table(path, filters=[unless_holding]).num_rows
        ]
    for path in paths:
        content = path.read_bytes()
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4].ljust(footer_start, b"\xff") + content[footer_start:]
        )
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    assert paths


def test_late_payments_are_detected_without_scanning_history(spark, tmp_path):
    feeder = MicroBatchFeeder(
        DelayedPaymentAlerts(spark, str(tmp_path)), ORDERS.schema, PAYMENTS.schema
    )
    feeder.deliver(
        [order(f"O{n}") for n in range(500)],
        [payment(f"Y{n}", f"O{n}") for n in range(500)],
    )
    corrupt_parquet_rows(tmp_path / "payments")
    feeder.deliver(
        [],
        [payment("second", "O7", "2025-09-09"), payment("early", "new", "2025-09-05")],
    )
    assert_rows(
        feeder.deliver([order("new")], []).select("payment_id", "days_to_pay"),
        [("second", 8), ("early", 4)],
    )


def test_customer_update_is_merged_without_scanning_older_updates(spark, tmp_path):
    feeder = MicroBatchFeeder(
        CustomerHistory(spark, str(tmp_path)), CUSTOMER_UPDATES_SCHEMA
    )
    feeder.deliver(
        [
            customer("C1", region=f"R{year}", changed_at=f"{year}-01-01")
            for year in range(1975, 2025)
        ]
    )
    corrupt_parquet_rows(tmp_path / "saves")
    versions = feeder.deliver([customer("C1", region="now", changed_at="2025-01-01")])
    assert versions.count() == 51
    changes_df = spark.read.parquet(f"{tmp_path}/customer_dimension/changes/version=1")
    assert_rows(changes_df.select("region"), zip(["R2024", "now"]))


def test_customer_update_is_merged_without_scanning_other_customers(spark, tmp_path):
    feeder = MicroBatchFeeder(
        CustomerHistory(spark, str(tmp_path)), CUSTOMER_UPDATES_SCHEMA
    )
    feeder.deliver([customer(f"B{i}", changed_at="2024-01-01") for i in range(200)])
    feeder.deliver([customer("C1", region="before", changed_at="2024-01-01")])
    corrupt_parquet_rows(
        tmp_path / "customer_dimension", unless_holding=("customer_id", "=", "C1")
    )
    feeder.deliver(
        [customer(key, region="now", changed_at="2025-01-01") for key in ("A1", "C1")]
    )
    changes_df = spark.read.parquet(f"{tmp_path}/customer_dimension/changes/version=2")
    assert_rows(
        changes_df.select("customer_id", "region"),
        [("A1", "now"), ("C1", "before"), ("C1", "now")],
    )


def test_fact_row_is_built_without_scanning_unrelated_orders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.workspace.shared_folder", lambda _: str(tmp_path / "shared")
    )
    orders = frame(spark, ORDERS.processed_schema, [order(f"O{i}") for i in range(500)])
    customers = frame(spark, CUSTOMERS.processed_schema, [customer("C1")])
    feeder = MicroBatchFeeder(
        OrderFacts(spark, str(tmp_path), orders, customers), ORDER_ITEMS.schema
    )
    corrupt_parquet_rows(tmp_path / "shared", unless_holding=("order_id", "=", "O7"))
    assert_rows(
        feeder.deliver([item("I1", "O7"), item("I2", None)]).select(
            "order_item_id", "order_id"
        ),
        [("I1", "O7")],
    )


def test_daily_totals_are_updated_without_scanning_other_dates(spark, tmp_path):
    customers = frame(spark, CUSTOMERS.processed_schema, [customer("C1")])
    feeder = MicroBatchFeeder(
        DailyOrderTotals(spark, str(tmp_path), customers), ORDERS.schema
    )
    feeder.deliver(
        [order(f"O{year}", on=f"{year}-01-01") for year in range(1975, 2025)]
    )
    corrupt_parquet_rows(tmp_path / "bookings")
    assert feeder.deliver([order("new")]).count() == 51


def test_backlog_is_fully_processed_in_multiple_micro_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "BATCH_BYTES_PER_PARTITION", 1000)
    feeder = MicroBatchFeeder(
        ProcessedTable(spark, str(tmp_path), CUSTOMERS), CUSTOMERS.schema
    )
    assert feeder.deliver([customer(f"C{i}") for i in range(40)]).count() == 40
    assert len(list(tmp_path.glob("customers/changes/version=*"))) > 1
