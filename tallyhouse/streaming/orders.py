"""Streaming jobs that maintain the order tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.cleaning import cast_dates_to_timestamps
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.daily.daily_sales import SALES_GROUP_KEYS
from tallyhouse.plans.daily.facts import (
    ORDER_FACTS_SCHEMA,
    join_lines_to_orders,
    join_orders_to_customers,
)
from tallyhouse.sources.parquet import (
    collect_distinct_dates,
    key_pushdown_filter,
    is_in_dates,
)
from tallyhouse.streaming.job import MergingJob
from tallyhouse.streaming.state import first_row_per_key
from tallyhouse.tables import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    ORDER_ITEMS,
    ORDERS,
    STRING,
    TIMESTAMP,
    columns,
    extend_schema,
)
from tallyhouse.workspace import materialize_bucketed

LATEST_ORDERS_SCHEMA = extend_schema(
    ORDERS.processed_schema, updated_at=TIMESTAMP, is_void=BOOLEAN
)
BOOKINGS_SCHEMA = columns(
    order_date=DATE,
    order_id=STRING,
    customer_id=STRING,
    channel=STRING,
    total_amount=DOUBLE,
)
ORDER_TOTALS_SCHEMA = columns(
    order_date=DATE,
    region=STRING,
    channel=STRING,
    total_sales=DOUBLE,
    order_count=LONG,
    unique_customers=LONG,
)


class LatestOrders(MergingJob):
    """Maintains the latest version of each order in the update feed, including voided orders."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = self._table("latest_orders", LATEST_ORDERS_SCHEMA, "order_id")

    def changes(self, updates: DataFrame) -> DataFrame:
        versions = updates.where(all_not_null("order_id")).drop("received_at")
        latest = first_row_per_key(
            versions, ["order_id"], first_by=[-F.unix_micros("updated_at")]
        )
        return cast_dates_to_timestamps(latest, ORDERS).withColumn(
            "is_void", ~ORDERS.rule.passes()
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self._orders.commit(batch, batch_id)

    def read(self) -> DataFrame:
        return self._orders.read()


class OrderFacts(MergingJob):
    """Maintains the order fact table from a stream of raw line items and static processed orders and customers.

    Orders and customers are joined once, then bucketed and sorted by order ID. Batches therefore avoid shuffling
    them and skip buckets and pages that cannot contain their orders. Facts are stored sorted by order date.

    A duplicated line item gets a tombstone in the same commit as its new fact row. Its old fact is therefore
    deleted even if the row now selected by deduplication references an unknown order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, orders: DataFrame, customers: DataFrame
    ):
        super().__init__(spark, folder)
        enriched_orders = join_orders_to_customers(orders, customers).drop(
            "status", "total_amount", "currency"
        )
        self._orders = materialize_bucketed(enriched_orders, ORDERS.key)
        self._facts = self._table(
            "order_facts", ORDER_FACTS_SCHEMA, ORDER_ITEMS.key, sorted_by=["order_date"]
        )

    def changes(self, raw_items: DataFrame) -> DataFrame:
        return first_row_per_key(
            raw_items, [ORDER_ITEMS.key], also=[F.count("*").alias("copies")]
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        items = self._stored(batch)
        order_ids = items.select(ORDERS.key).distinct()
        orders = self._orders.where(key_pushdown_filter(items, ORDERS.key))
        facts = join_lines_to_orders(
            items, orders.join(order_ids.hint("shuffle_hash"), ORDERS.key, "semi")
        )
        tombstones = items.where(F.col("copies") > 1).select(ORDER_ITEMS.key)
        changes = facts.unionByName(tombstones, allowMissingColumns=True)
        self._facts.commit(changes, batch_id, removed=F.isnull("order_id"))

    def read(self) -> DataFrame:
        return self._facts.read_in_place()


class DailyOrderTotals(MergingJob):
    """Aggregates booked sales by date, region and channel from a stream of raw orders and static customers.

    A later duplicate can change an order's date or invalidate it, so the state tracks every date seen for each
    order. A valid order is booked on one of those dates and deleted from the rest, and only those dates are
    reaggregated. Bookings and their snapshots are sorted by date, so reads skip unaffected dates.
    """

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame):
        super().__init__(spark, folder)
        self._regions = customers.select("customer_id", "region")
        self._bookings = self._table(
            "bookings",
            BOOKINGS_SCHEMA,
            "order_date",
            "order_id",
            sorted_by=["order_date"],
        )
        self._totals = self._table(
            "daily_order_totals", ORDER_TOTALS_SCHEMA, "order_date"
        )

    def changes(self, raw_orders: DataFrame) -> DataFrame:
        orders = first_row_per_key(
            raw_orders, [ORDERS.key], also=[F.collect_set("order_date").alias("days")]
        )
        is_booked = ORDERS.rule.passes() & F.col("order_date").eqNullSafe(F.col("day"))
        return orders.withColumn("day", F.explode("days")).withColumns(
            {"is_booked": is_booked, "order_date": F.col("day")}
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self._bookings.commit(batch, batch_id, removed=~F.col("is_booked"))
        affected_dates = (
            self._bookings.changes(batch_id).select("order_date").distinct()
        )
        bookings = self._bookings.read(
            among=is_in_dates(
                F.col("order_date"), collect_distinct_dates(affected_dates)
            )
        )
        totals = (
            skew_join(bookings, self._regions, ["customer_id"])
            .groupBy(*SALES_GROUP_KEYS)
            .agg(
                F.sum("total_amount").alias("total_sales"),
                F.count("*").alias("order_count"),
                F.count_distinct("customer_id").alias("unique_customers"),
            )
        )
        self._totals.commit(
            affected_dates.join(totals, "order_date", "left"),
            batch_id,
            removed=F.isnull("order_count"),
        )

    def read(self) -> DataFrame:
        return self._totals.read()
