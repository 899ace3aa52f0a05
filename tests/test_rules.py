"""Boundary tests for the business rules, with hand-written expected rows."""

import json
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.sources.exports import Exports
from tallyhouse.tables import TABLES, SchemaMismatch
from tests.builders import customer, day, employee, item, order, payment
from tests.comparison import assert_rows


@pytest.fixture
def run(spark, exports):
    return lambda name, **rows: QUERIES[name](spark, exports(**rows))


def test_deduplication_runs_before_amount_validation(run):
    duplicates = [
        order("vanishes", total_amount=-1.0),
        order("vanishes"),
        order("kept", total_amount=None),
        order("kept"),
    ]
    result = run(
        "process_orders",
        orders=[
            *duplicates,
            order("zero", total_amount=0.0),
            order(None, "C2"),
            order(None),
        ],
    )
    assert_rows(
        result.select("order_id", "customer_id", "total_amount"),
        [("kept", "C1", 10.0), (None, "C1", 10.0)],
    )


def test_payment_statuses_are_matched_exactly(run):
    statuses = ["failed", "cancelled", None, "FAILED", "failed ", "pending"]
    result = run(
        "process_payments",
        payments=[payment(f"Y{i}", payment_status=s) for i, s in enumerate(statuses)],
    )
    assert_rows(result.select("payment_status"), zip(statuses[3:]))


def test_customer_is_active_for_90_days_after_last_order(run):
    last_orders = {
        "day 90": "2025-07-02",
        "future": "2099-12-31",
        "day 91": "2025-07-01",
        "undated": None,
    }
    result = run(
        "customer_orders_summary",
        orders=[order(key, key, date) for key, date in last_orders.items()],
    )
    assert_rows(
        result.select("customer_id", "active_status"),
        zip(last_orders, ["active"] * 2 + ["inactive"] * 2),
    )


def test_order_on_lapse_date_keeps_customer_active(run):
    second_orders = {"just in time": "2025-04-02", "too late": "2025-04-03"}
    orders = [
        order(f"{key} {date}", key, date)
        for key, reorder_date in second_orders.items()
        for date in ("2025-01-01", reorder_date)
    ]
    result = run("daily_active_customers", orders=orders).where(
        "status_date BETWEEN '2025-04-02' AND '2025-04-03'"
    )
    assert_rows(
        result, [(day("2025-04-02"), 1, 0, 0, 1), (day("2025-04-03"), 2, 0, 1, 0)]
    )


def test_trailing_week_includes_start_date(run):
    orders = [
        order("O1", "new", "2025-09-23"),
        order("O2", "old", "2025-09-22"),
        order("O3", "old", "2025-09-30"),
    ]
    assert_rows(
        run("first_time_buyers", orders=orders).select("customer_id"), [("new",)]
    )


def test_alert_message_reports_payment_delay_of_three_days_or_more(run):
    result = run(
        "payment_alert_messages",
        customers=[customer("C1", full_name=None, email="ann@example.com")],
        orders=[order("O1", total_amount=12345678.9, currency=None)],
        payments=[
            payment("Y2", on="2025-09-03"),
            payment("Y3", on="2025-09-04"),
            payment("Y0", on=None),
        ],
    )
    [message] = result.collect()
    assert (message.payment_id, message.recipient, message.currency) == (
        "Y3",
        "ann@example.com",
        "USD",
    )
    assert (
        "order O1 of 2025-09-01, worth 12345678.90 USD, was made 3 days after"
        in message.body
    )


def test_daily_sales_count_per_payment_and_keep_ties_unless_aggregated_per_order(run):
    rows = {
        "customers": [customer("C1")],
        "orders": [order("O1"), order("O2", channel=None), order("unpaid")],
        "payments": [
            payment("Y1"),
            payment("Y2", payment_method=None),
            payment("Y3", "O2"),
        ],
    }
    per_payment = [("web", 20.0, 1, 1, "card"), ("web", 20.0, 1, 1, None)]
    per_order = [("web", 10.0, 1, 1, "card"), (None, 10.0, 1, 1, "card")]
    assert_rows(
        run("daily_sales_aggregates", **rows).drop("order_date", "region"), per_payment
    )
    assert_rows(
        run("daily_sales_per_order", **rows).drop("order_date", "region"), per_order
    )


def test_top_three_customers_include_ties_at_cent_precision(run):
    prices = {"A": [9.0], "B": [8.0], "C": [0.3], "D": [0.1, 0.2], "E": [0.29]}
    result = run(
        "top_customers_by_region",
        customers=[*map(customer, prices)],
        orders=[order(key, key) for key in prices],
        order_items=[
            item(f"{key}{price}", key, price_per_unit=price)
            for key in prices
            for price in prices[key]
        ],
    )
    assert_rows(
        result.select("customer_id", "rank"), [("A", 1), ("B", 2), ("C", 3), ("D", 3)]
    )


def test_settlement_date_is_first_date_order_was_fully_paid(run):
    instalments = [
        ("2025-09-01", 0.1),
        ("2025-09-02", 0.2),
        ("2025-09-03", -0.1),
        (None, 0.05),
    ]
    payments = [
        payment(f"Y{i}", on=date, amount=amount)
        for i, (date, amount) in enumerate(instalments)
    ]
    result = run(
        "order_payment_reconciliation",
        orders=[order("O1", total_amount=0.3)],
        payments=payments,
    )
    assert_rows(result, [("O1", 0.3, 4, 0.25, 0.05, "underpaid", day("2025-09-02"))])


def test_alert_recipients_keep_duplicates_and_skip_inexact_teams_and_null_emails(run):
    employees = [
        employee("b"),
        employee("a"),
        employee("b"),
        employee("c", team="tech team"),
        employee("d", email=None),
    ]
    assert_rows(
        run("alert_recipients", employees=employees),
        [("a@example.com, b@example.com, b@example.com", 3)],
    )


def test_rejected_rows_include_reason_and_original_record(run):
    result = run(
        "rejected_rows_quarantine",
        orders=[
            order("O1", total_amount=-1.0),
            order("O1", currency=None),
            order(None),
            order(None),
        ],
        payments=[payment("Y1", payment_status=None), payment("Y2")],
    )
    reasons = [
        ("orders", "O1", "invalid_amount"),
        ("orders", "O1", "duplicate"),
        ("orders", None, "duplicate"),
    ]
    assert_rows(result.drop("record"), [*reasons, ("payments", "Y1", "invalid_status")])
    record = result.where("record_id = 'O1' AND reason = 'duplicate'").first().record
    assert json.loads(record) == order("O1", currency=None)


def test_rejected_and_processed_counts_reconcile_when_duplicates_span_files(
    spark, awkward_exports, tmp_path
):
    source = Exports(spark, awkward_exports)
    for table in TABLES.values():
        source.raw(table).repartition(4).write.parquet(
            str(tmp_path / f"raw_{table.name}.parquet")
        )
    rejected = Counter(
        row.table_name
        for row in QUERIES["rejected_rows_quarantine"](spark, str(tmp_path)).collect()
    )
    assert rejected == {
        name: source.raw(t).count() - source.cleaned(t).count()
        for name, t in TABLES.items()
    }


def test_quality_report_raises_on_schema_mismatch(spark, exports):
    export_dir = exports()
    pq.write_table(pa.table({"payment_id": [1]}), f"{export_dir}/raw_payments.parquet")
    with pytest.raises(
        SchemaMismatch,
        match="raw_payments .* amount is missing.* payment_id is bigint, not string",
    ):
        QUERIES["raw_quality_report"](spark, export_dir)


def test_control_bridge_reconciles_raw_to_curated_sales(spark, awkward_exports):
    months = QUERIES["sales_control_bridge"](spark, awkward_exports).collect()
    for (
        _,
        raw_sales,
        *deductions,
        repeated_payments,
        curated_sales,
        unexplained,
    ) in months:
        assert unexplained == 0
        assert raw_sales - sum(deductions) + repeated_payments == pytest.approx(
            curated_sales, abs=0.001
        )
    groups = (
        QUERIES["daily_sales_aggregates"](spark, awkward_exports)
        .drop("most_used_payment_method")
        .distinct()
    )
    curated_total = sum(group.total_sales for group in groups.collect())
    assert sum(month.curated_sales for month in months) == pytest.approx(
        curated_total, abs=0.001
    )


def test_volume_check_flags_missing_and_doubled_days_without_skewing_baseline(run):
    counts = [40, 40, 40, 40, 40, 0, 80, 45]
    mondays = [day("2025-08-11") + timedelta(weeks=week) for week in range(len(counts))]
    orders = [
        order(f"{date} {i}", on=date)
        for date, count in zip(mondays, counts)
        for i in range(count)
    ]
    daily_rows = (
        run("daily_volume_check", orders=orders)
        .where("table_name = 'orders'")
        .collect()
    )
    verdicts = {row.day: row.verdict for row in daily_rows}
    assert [verdicts[date] for date in mondays] == [
        *["no_history"] * 3,
        "usual",
        "usual",
        "low",
        "high",
        "usual",
    ]


def test_collection_curve_excludes_orders_younger_than_each_horizon(run):
    result = run(
        "cash_collection_curve",
        orders=[
            order("O1"),
            order("young", on="2025-09-28"),
            order("void", status="cancelled"),
        ],
        payments=[
            payment("Y1", amount=4.0),
            payment("Y2", on="2025-09-08", amount=99.0),
        ],
    )
    assert_rows(
        result.select("days_after", "due", "collected"),
        [(0, 20.0, 4.0), (2, 20.0, 4.0), (7, 10.0, 10.0)],
    )


def test_single_outlier_price_does_not_create_history_version(run):
    prices = {
        "2025-09-01": [5.0],
        "2025-09-02": [5.0, 5.0, 0.5],
        "2025-09-09": [4.0, -4.0],
    }
    result = run(
        "product_price_history",
        customers=[customer("C1")],
        orders=[order(date, on=date) for date in prices],
        order_items=[
            item(f"{date} {i}", date, price_per_unit=p)
            for date in prices
            for i, p in enumerate(prices[date])
        ],
    )
    start_date = day("2025-09-01")
    change_date = day("2025-09-09")
    assert_rows(
        result,
        [
            ("P1", 5.0, start_date, change_date, False),
            ("P1", 4.0, change_date, None, True),
        ],
    )
