"""Tests that jobs avoid unnecessary shuffles and writes. All rows are synthetic."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.cleaning import clean
from tallyhouse.operators.pagerank import basket_pagerank
from tallyhouse.operators.sieve import Sieve
from tallyhouse.plans.corrections.erasure import erase_customers
from tallyhouse.plans.corrections.merge import merge_changes
from tallyhouse.plans.corrections.order_book import OrderBook
from tallyhouse.plans.corrections.refresh import refresh_order_facts
from tallyhouse.plans.daily.daily_sales import aggregate_daily_sales
from tallyhouse.plans.daily.processed import store_processed
from tallyhouse.plans.daily.restore import restore_daily_run, restored_raw_zone
from tallyhouse.plans.daily.run import read_stored
from tallyhouse.plans.history.dimension import store_history
from tallyhouse.plans.predictions.recommendations import recommend_products
from tallyhouse.sources import files
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.parquet import store_table
from tallyhouse.sources.rewrite import finish_rewrite, rewrite_table
from tallyhouse.sources.zones import Zones, read_raw
from tallyhouse.streaming.orders import OrderFacts
from tallyhouse.streaming.replay import replay_rows
from tallyhouse.tables import (
    CUSTOMER_UPDATES_SCHEMA,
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
    order,
    payment,
    write_exports,
)
from tests.comparison import assert_rows, collect_rows

NUM_ROWS = 3000
RUN_DATE = day("2025-09-30")


@pytest.fixture(scope="module")
def busy_day(spark, tmp_path_factory):
    """Build exports with many orders on one date and only O1 on a later one, each with one item and a late payment."""
    order_dates = {"O1": "2025-09-01"} | {
        f"B{i}": "2025-08-01" for i in range(NUM_ROWS)
    }
    tables = {
        "customers": [customer("C1"), customer("C2")],
        "orders": [order(order_id, on=date) for order_id, date in order_dates.items()],
        "order_items": [item(f"I{order_id}", order_id) for order_id in order_dates],
        "payments": [
            payment(f"Y{order_id}", order_id, "2025-09-09") for order_id in order_dates
        ],
    }
    return Exports(spark, write_exports(tmp_path_factory, **tables))


@pytest.fixture(scope="module")
def finished_run(busy_day):
    return Path(
        restore_daily_run(busy_day, RUN_DATE).processed.removeprefix("file:")
    ).parent


@pytest.fixture
def zones(finished_run, tmp_path):
    return Zones.under(str(shutil.copytree(finished_run, tmp_path / "shop")))


@pytest.mark.parametrize("blocks", [1, 1000], ids=["overfull", "roomy"])
def test_bloom_filter_has_no_false_negatives(spark, blocks):
    df = spark.range(NUM_ROWS).select(
        "id", F.nullif("id", F.lit(0)).cast("string").alias("key")
    )
    bloom_filter = Sieve.of(df.where("id < 100"), ["key"], blocks)
    candidate_ids, rejected_ids = (
        [row.id for row in filter_fn(df, ["key"]).collect()]
        for filter_fn in (bloom_filter.candidates, bloom_filter.others)
    )
    assert set(range(100)) <= set(candidate_ids) and sorted(
        candidate_ids + rejected_ids
    ) == list(range(NUM_ROWS))
    assert (len(candidate_ids) > 110) == (blocks == 1)


def test_inserting_item_does_not_rewrite_or_shuffle_existing_items(
    spark, zones, traffic
):
    shutil.rmtree(zones.alerts)
    files_before = files_below(zones.path("processed", "order_items"))
    changes = {"order_items": frame(spark, ORDER_ITEMS.schema, [item("new")])}
    metrics = traffic(lambda: merge_changes(spark, zones, changes, RUN_DATE))
    assert metrics["shuffled"] + metrics["written"] < NUM_ROWS / 10
    assert (
        files_before.items()
        < files_below(zones.path("processed", "order_items")).items()
    )
    assert read_stored(spark, zones, "order_facts").count() == NUM_ROWS + 2


def test_rewrite_writes_each_row_once(spark, tmp_path, traffic):
    stored_df = store_table(spark.range(NUM_ROWS), path := f"{tmp_path}/table")
    assert (
        traffic(lambda: rewrite_table(stored_df.where("id > 0"), path))["written"]
        == NUM_ROWS - 1
    )


def test_rewrite_recovers_from_failure_between_file_moves(spark, tmp_path, monkeypatch):
    stored_df, original_move = (
        store_table(spark.range(9), path := f"{tmp_path}/table"),
        files.move_into,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "move_into", lambda *args: (original_move(*args), 1 / 0))
        rewrite_table(stored_df.where("id > 0").repartition(3), path)
    assert not Path(path, "_SUCCESS").exists()
    finish_rewrite(spark, path, stored_df.schema)
    assert_rows(spark.read.parquet(path), zip(range(1, 9)))


def test_correction_does_not_shuffle_rows_from_unaffected_dates(spark, zones, traffic):
    changes = {
        "orders": frame(spark, ORDERS.processed_schema, [order("O1", on="2025-09-02")])
    }
    assert (
        traffic(lambda: merge_changes(spark, zones, changes, RUN_DATE))["shuffled"]
        < NUM_ROWS / 10
    )
    alerts_df = read_stored(spark, zones, "payment_alert_messages")
    assert_rows(
        alerts_df.groupBy("order_date").count(),
        [("2025-08-01", NUM_ROWS), ("2025-09-02", 1)],
    )


def test_erasure_across_all_partitions_writes_facts_once_without_shuffling_them(
    spark, zones, traffic
):
    store_history(
        frame(
            spark, CUSTOMER_UPDATES_SCHEMA, [customer("C1", changed_at="2025-01-01")]
        ),
        zones,
    )
    metrics = traffic(
        lambda: erase_customers(
            spark, zones, frame(spark, "customer_id string", [("C1",)])
        )
    )
    assert (
        metrics["shuffled"] < NUM_ROWS / 10
        and NUM_ROWS < metrics["written"] < 1.1 * NUM_ROWS
    )
    fact_counts_df = (
        read_stored(spark, zones, "order_facts")
        .groupBy("order_date", "customer_name")
        .count()
    )
    assert_rows(
        fact_counts_df,
        [(day("2025-08-01"), None, NUM_ROWS), (day("2025-09-01"), None, 1)],
    )


def test_recommendations_avoid_shuffling_candidates_and_match_bulk_buyer_path(
    spark, traffic
):
    items = [
        ("shop", f"stock{order_index}", f"P{i:02}")
        for order_index in range(20)
        for i in range(30)
    ]
    items += [(f"C{i}", f"O{i}", f"P{i % 30:02}") for i in range(NUM_ROWS)]
    facts_df = frame(
        spark,
        "customer_id string, order_id string, product_id string",
        [*items, ("C", "O", "rare")],
    )
    facts_df = facts_df.withColumn("order_date", F.lit(day("2025-01-01")))
    actual_df = recommend_products(facts_df, RUN_DATE)
    assert traffic(actual_df.collect)["shuffled"] < 6 * NUM_ROWS
    expected = [("shop", 1, "rare")]
    for customer_id, purchased_index in [
        ("C", None),
        *((f"C{i}", i % 30) for i in range(NUM_ROWS)),
    ]:
        recommended = [f"P{i:02}" for i in range(30) if i != purchased_index][:10]
        expected += [
            (customer_id, rank, product) for rank, product in enumerate(recommended, 1)
        ]
    assert sorted(actual_df.collect()) == sorted(expected)
    assert sorted(
        recommend_products(facts_df, RUN_DATE, bulk_products=0).collect()
    ) == sorted(expected)


def test_restored_raw_zone_is_compressed_and_complete(spark, busy_day):
    with restored_raw_zone(busy_day, [ORDER_ITEMS]) as zones:
        part_files = Path(zones.raw_csv(ORDER_ITEMS).removeprefix("file:")).iterdir()
        assert sum(part.stat().st_size for part in part_files) < 10 * NUM_ROWS
        assert sorted(read_raw(spark, zones, ORDER_ITEMS).collect()) == sorted(
            busy_day.raw(ORDER_ITEMS).collect()
        )


def test_stored_tables_are_compressed_with_zstd(zones):
    part_files = [
        part
        for zone in (zones.processed, zones.curated)
        for part in Path(zone).rglob("*.parquet")
    ]
    footers = [
        footer for footer in map(pq.read_metadata, part_files) if footer.num_rows
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_table_load_shuffles_full_rows_only_for_duplicate_ids(spark, tmp_path, traffic):
    ids = [*map(str, range(NUM_ROWS)), "7", "7", None, None]
    items = [
        item(item_id, product_name=random.Random(i).randbytes(100).hex())
        for i, item_id in enumerate(ids)
    ]
    raw_df = frame(spark, ORDER_ITEMS.schema, items)
    zones = Zones.under(str(tmp_path))
    assert (
        traffic(lambda: store_processed(raw_df, ORDER_ITEMS, zones))["bytes"]
        < 30 * NUM_ROWS
    )
    assert_rows(
        read_stored(spark, zones, "order_items"),
        collect_rows(clean(raw_df, ORDER_ITEMS)),
    )


def test_reading_streamed_facts_shuffles_full_rows_only_for_updated_items(
    spark, busy_day, tmp_path, traffic
):
    items = [
        item(str(i), product_name=random.Random(i).randbytes(100).hex())
        for i in range(NUM_ROWS)
    ]
    raw_df = frame(
        spark,
        ORDER_ITEMS.schema,
        [*items, item("x"), item("0", "B0"), item("3", "A lost order")],
    ).coalesce(1)
    facts_df = replay_rows(
        OrderFacts(spark, str(tmp_path), busy_day.orders(), busy_day.customers()),
        raw_df,
    )
    assert traffic(facts_df.collect)["bytes"] < 30 * NUM_ROWS
    assert_rows(facts_df.groupBy("order_id").count(), [("O1", NUM_ROWS - 1), ("B0", 1)])


def test_daily_sales_distinct_count_shuffles_each_customer_once(spark, traffic):
    """The limit includes five shuffles for joining the three tables."""
    ids = list(map(str, range(NUM_ROWS)))
    sales_df = aggregate_daily_sales(
        frame(spark, ORDERS.processed_schema, [order(key, key) for key in ids]),
        frame(spark, CUSTOMERS.processed_schema, map(customer, ids)),
        frame(spark, PAYMENTS.processed_schema, [payment(key, key) for key in ids]),
    )
    assert traffic(sales_df.collect)["shuffled"] < 6.1 * NUM_ROWS
    assert_rows(
        sales_df,
        [
            (
                day("2025-09-01"),
                "North",
                "web",
                10.0 * NUM_ROWS,
                NUM_ROWS,
                NUM_ROWS,
                "card",
            )
        ],
    )


def test_pagerank_shuffles_basket_items_once_and_scores_match_above_size_thresholds(
    spark, traffic
):
    items_df = spark.range(NUM_ROWS).selectExpr(
        "id AS basket", "explode(sequence(id % 3, id % 3 + 1 + id % 2)) AS item"
    )
    baskets = Baskets(items_df, "basket", "item")
    scores = {}
    assert (
        traffic(lambda: scores.update(basket_pagerank(baskets).collect()))["shuffled"]
        < 1.2 * items_df.count()
    )
    assert dict(
        basket_pagerank(baskets, broadcast_items=0, pooled_items=2).collect()
    ) == pytest.approx(scores)


def test_fact_refresh_does_not_shuffle_items_from_unaffected_dates(
    spark, zones, tmp_path, traffic
):
    orders_df, items_df, customers_df = (
        read_stored(spark, zones, name)
        for name in ("orders", "order_items", "customers")
    )
    order_book = OrderBook.create(orders_df, f"{tmp_path}/book")
    updates_df = frame(spark, ORDER_UPDATES_SCHEMA, [order("O1", on=None)])
    order_book.merge(updates_df)
    path = zones.path("curated", "order_facts")
    assert (
        traffic(
            lambda: refresh_order_facts(
                path, order_book, updates_df, items_df, customers_df
            )
        )["shuffled"]
        < NUM_ROWS / 10
    )
    facts_df = read_stored(spark, zones, "order_facts")
    assert_rows(
        facts_df.groupBy("order_date").count(),
        [(day("2025-08-01"), NUM_ROWS), (None, 1)],
    )
