"""Tests for merges and incremental refreshes: write scope, idempotency and failure recovery."""

from itertools import permutations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.plans.corrections import refresh
from tallyhouse.plans.corrections.order_book import OrderBook
from tallyhouse.plans.corrections.outbox import queue_alerts, read_outbox
from tallyhouse.plans.daily.alerts import ALERT_INPUTS
from tallyhouse.plans.daily.daily_sales import DAILY_SALES_SCHEMA, aggregate_daily_sales
from tallyhouse.plans.daily.facts import ORDER_FACTS_SCHEMA, build_order_facts
from tallyhouse.plans.daily.restore import restore_processed_zone
from tallyhouse.plans.daily.summary import summarize_customers
from tallyhouse.plans.history.dimension import dimension_table, merge_snapshot
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.parquet import overwrite_by_date, read_table
from tallyhouse.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_UPDATES_SCHEMA,
    ORDERS,
    PAYMENTS,
)
from tests.builders import (
    customer,
    day,
    files_below,
    frame,
    item,
    parse_timestamp,
    order,
    payment,
)
from tests.comparison import assert_rows, collect_rows


def processed(spark, table, *rows):
    return frame(spark, table.processed_schema, rows)


def updates(spark, *rows):
    return frame(spark, ORDER_UPDATES_SCHEMA, rows)


def with_failing_column(df, column):
    return df.repartition(2).withColumn(
        column, F.raise_error("executor lost").cast("string")
    )


@pytest.mark.parametrize("sequence", list(permutations(range(3)))[::2])
def test_order_merge_is_commutative_and_idempotent(spark, tmp_path, sequence):
    early = "2025-10-01 08:00"
    late = "2025-10-02 08:00"
    batches = [
        [
            order("voided", total_amount=0.0, updated_at=late),
            order("changed", channel=None, updated_at=late),
        ],
        [
            order("voided", updated_at=early),
            order("changed", channel="app", updated_at=early),
            order(None),
        ],
        [
            order("new", updated_at=early),
            order("undated", channel="zzz"),
            order("new", channel="app", updated_at=early),
        ],
    ]
    orders_df = processed(
        spark, ORDERS, *map(order, ["voided", "changed", "undated", "untouched", None])
    )
    order_book = OrderBook.create(orders_df, str(tmp_path))
    for batch_index in (*sequence, sequence[0]):
        order_book.merge(updates(spark, *batches[batch_index]))
    expected = [
        ("changed", None, parse_timestamp(late)),
        ("new", "app", parse_timestamp(early)),
        ("undated", "zzz", None),
    ]
    unchanged = [("untouched", "web", None), (None, "web", None)]
    assert_rows(
        order_book.read().select("order_id", "channel", "updated_at"),
        expected + unchanged,
    )
    assert spark.read.parquet(str(tmp_path / "changes/version=4")).isEmpty()


def test_failed_order_merge_preserves_previous_version(spark, tmp_path):
    order_book = OrderBook.create(processed(spark, ORDERS, order("O1")), str(tmp_path))
    updates_df = updates(spark, order("O1", status="shipped"))
    with pytest.raises(SparkRuntimeException, match="executor lost"):
        order_book.merge(with_failing_column(updates_df, "currency"))
    assert_rows(OrderBook(spark, str(tmp_path)).read().select("status"), [("placed",)])
    order_book.merge(updates_df)
    assert_rows(order_book.read().select("status"), [("shipped",)])
    with pytest.raises(FileExistsError):
        OrderBook.create(processed(spark, ORDERS), str(tmp_path))


def test_fact_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    order_dates = dict(
        stays="2025-09-01",
        moves="2025-09-02",
        beside="2025-09-02",
        voided="2025-09-03",
        dated=None,
    )
    orders_df = processed(
        spark, ORDERS, *(order(key, on=date) for key, date in order_dates.items())
    )
    items_df = processed(
        spark, ORDER_ITEMS, *(item(f"I-{key}", key) for key in order_dates)
    )
    customers_df = processed(spark, CUSTOMERS, customer("C1"))
    path = tmp_path / "facts"
    overwrite_by_date(build_order_facts(items_df, orders_df, customers_df), str(path))
    unaffected_files = files_below(path / "order_date=2025-09-01")
    updates_df = updates(
        spark,
        order("moves", on="2025-09-04"),
        order("voided", total_amount=None),
        order("dated", on="2025-09-04"),
    )
    order_book = OrderBook.create(orders_df, str(tmp_path / "book"))
    expected = {
        "stays": "2025-09-01",
        "beside": "2025-09-02",
        "moves": "2025-09-04",
        "dated": "2025-09-04",
    }
    for _ in range(2):
        order_book.merge(updates_df)
        refresh.refresh_order_facts(
            str(path), order_book, updates_df, items_df, customers_df
        )
        facts_df = read_table(spark, str(path), ORDER_FACTS_SCHEMA).select(
            "order_id", "order_date"
        )
        assert_rows(facts_df, [(key, day(date)) for key, date in expected.items()])
        assert {partition.name for partition in path.glob("order_date=*")} == {
            f"order_date={date}" for date in expected.values()
        }
        assert files_below(path / "order_date=2025-09-01") == unaffected_files


def test_summary_refresh_writes_only_affected_and_newly_inactive_customers(
    spark, tmp_path
):
    order_rows = [
        order("O1", "loses"),
        order("O2", "lapses", "2025-07-05"),
        order("O3", "steady"),
        order("O4", None),
    ]
    order_book = OrderBook.create(
        processed(spark, ORDERS, *order_rows), str(tmp_path / "book")
    )
    summary = refresh.summary_table(spark, str(tmp_path / "summary"))
    summary.commit(summarize_customers(order_book.read(), day("2025-09-30")))
    updates_df = updates(spark, order("O1", "gains"), order("O5", None))
    order_book.merge(updates_df)
    refresh.refresh_customer_summary(summary, order_book, updates_df, day("2025-10-07"))
    assert_rows(
        summary.read(),
        collect_rows(summarize_customers(order_book.read(), day("2025-10-07"))),
    )
    expected_changes = [
        ("loses", True),
        ("gains", False),
        ("lapses", False),
        (None, False),
    ]
    assert_rows(
        summary.changes(1).select("customer_id", "is_removed"), expected_changes
    )


def test_sales_restatement_matches_full_rebuild_and_skips_unaffected_partitions(
    spark, tmp_path
):
    orders_df = processed(
        spark,
        ORDERS,
        order("O1"),
        order("O2", on="2025-09-02"),
        order("O3", on="2025-09-03"),
    )
    customers_df = processed(spark, CUSTOMERS, customer("C1"))
    old_payments_df = processed(
        spark, PAYMENTS, payment("Y1", "O1"), payment("Y2", "O2")
    )
    new_payments_df = processed(
        spark, PAYMENTS, payment("Y3", "O2", payment_method="cash"), payment("Y4", "O3")
    )
    overwrite_by_date(
        aggregate_daily_sales(orders_df, customers_df, old_payments_df), str(tmp_path)
    )
    unaffected_files = files_below(tmp_path / "order_date=2025-09-01")
    report_df = refresh.restate_daily_sales(
        str(tmp_path),
        orders_df,
        customers_df,
        old_payments_df.union(new_payments_df),
        new_payments_df,
    )
    expected_changes = [
        (day("2025-09-02"), 10.0, 1, 20.0, 1),
        (day("2025-09-03"), 0.0, 0, 10.0, 1),
    ]
    assert_rows(report_df.drop("region", "channel"), expected_changes)
    rebuilt_df = aggregate_daily_sales(
        orders_df, customers_df, old_payments_df.union(new_payments_df)
    )
    assert_rows(
        read_table(spark, str(tmp_path), DAILY_SALES_SCHEMA), collect_rows(rebuilt_df)
    )
    assert files_below(tmp_path / "order_date=2025-09-01") == unaffected_files


def test_repeated_and_skipped_runs_queue_each_alert_once(spark, exports):
    payment_dates = {
        "Y1": "2025-09-04",
        "Y2": "2025-09-25",
        "Y3": "2025-10-01",
        None: "2025-09-04",
    }
    payments = [payment(key, on=date) for key, date in payment_dates.items()]
    exports_dir = exports(
        customers=[customer("C1")], orders=[order("O1")], payments=payments
    )
    zones = restore_processed_zone(Exports(spark, exports_dir), ALERT_INPUTS)
    for run_date in (
        "2025-09-02",
        "2025-09-23",
        "2025-09-23",
        "2025-09-30",
        "2025-09-23",
    ):
        queue_alerts(spark, zones, day(run_date))
    queued_df = read_outbox(spark, zones).select("payment_id", "queued_on")
    assert_rows(queued_df, [("Y1", day("2025-09-23")), ("Y2", day("2025-09-30"))])


def test_snapshot_merge_handles_reruns_failures_corrections_and_stale_snapshots(
    spark, tmp_path
):
    def make_snapshot(**regions):
        return frame(
            spark,
            CUSTOMERS.schema,
            [customer(key, region=region) for key, region in regions.items()],
        )

    def read_versions():
        return dimension.read().select(
            "customer_id", "region", "effective_from", "effective_to", "is_current"
        )

    dimension = dimension_table(spark, str(tmp_path))
    september = "2025-09-30"
    october = "2025-10-31"
    merge_snapshot(dimension, make_snapshot(moves=None, gone="North"), day(september))
    rows_before = collect_rows(read_versions())
    with pytest.raises(SparkRuntimeException, match="executor lost"):
        merge_snapshot(
            dimension,
            with_failing_column(make_snapshot(moves="East"), "phone"),
            day(october),
        )
    assert_rows(read_versions(), rows_before)

    merge_snapshot(dimension, make_snapshot(moves="Esat"), day(october))
    for _ in range(2):
        merge_snapshot(dimension, make_snapshot(moves="East"), day(october))
    merge_snapshot(dimension, make_snapshot(moves="West"), day("2025-10-15"))
    expired_row = (
        "moves",
        None,
        parse_timestamp(september),
        parse_timestamp(october),
        False,
    )
    current_rows = [
        ("moves", "East", parse_timestamp(october), None, True),
        ("gone", "North", parse_timestamp(september), None, True),
    ]
    assert_rows(read_versions(), [expired_row, *current_rows])
    assert dimension.changes().where("version > 2").isEmpty()
