"""Streaming jobs that maintain the customer tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.customers.activity import active_spells
from tallyhouse.plans.history.dimension import (
    UPDATE_KEY,
    build_customer_versions,
    dimension_table,
    filter_valid_updates,
)
from tallyhouse.sources.parquet import key_pushdown_filter
from tallyhouse.streaming.job import MergingJob
from tallyhouse.streaming.state import first_row_per_key
from tallyhouse.tables import (
    CUSTOMERS,
    DATE,
    LONG,
    ORDERS,
    STRING,
    TIMESTAMP,
    columns,
    extend_schema,
)
from tallyhouse.workspace import materialize

SPELLS_SCHEMA = columns(
    customer_id=STRING, spell_start=DATE, spell_end=DATE, order_days=LONG
)

# Also store the timestamp as epoch microseconds: Parquet's default timestamps have no statistics for file skipping.
UPDATES_SCHEMA = extend_schema(
    CUSTOMERS.schema, changed_at=TIMESTAMP, changed_micros=LONG
)


class ActiveSpells(MergingJob):
    """Maintains each customer's activity periods (spells) from a stream of raw orders.

    The state holds each customer's distinct order dates. A new order replaces all of that customer's periods,
    so a late-arriving order can merge two of them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._spells = self._table("active_spells", SPELLS_SCHEMA, "customer_id")

    def changes(self, raw_orders: DataFrame) -> DataFrame:
        orders = raw_orders.where(
            ORDERS.rule.passes() & all_not_null("customer_id", "order_date")
        )
        return orders.groupBy("customer_id").agg(
            F.collect_set("order_date").alias("days")
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self._spells.commit(
            active_spells(
                batch.select("customer_id", F.explode("days").alias("order_date"))
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._spells.read()


class CustomerHistory(MergingJob):
    """Maintains the SCD Type 2 customer dimension from a stream of possibly out-of-order updates.

    No-op updates are stored too, because a late change between two identical updates makes the second a new
    version. Each batch rebuilds a customer's history only from their earliest new update onward, starting from
    the version in effect at that time, and writes only the differences. Reads skip files of older updates and
    dimension pages that cannot contain the batch's customers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._saves = self._table(
            "saves",
            UPDATES_SCHEMA,
            "customer_id",
            "changed_micros",
            sorted_by=["changed_micros"],
        )
        self._dimension = dimension_table(spark, f"{folder}/customer_dimension")

    def changes(self, updates: DataFrame) -> DataFrame:
        return first_row_per_key(filter_valid_updates(updates), UPDATE_KEY)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self._saves.commit(
            batch.withColumn("changed_micros", F.unix_micros("changed_at")), batch_id
        )
        affected_customers = (
            self._saves.changes(batch_id)
            .groupBy("customer_id")
            .agg(F.min("changed_at").alias("since"))
        )
        affected_customers = materialize(affected_customers, "customers")
        rebuild_from = F.col("since")
        min_changed_micros = affected_customers.agg(
            F.unix_micros(F.min(rebuild_from))
        ).first()[0]
        recent_updates = self._saves.read(
            among=F.col("changed_micros") >= min_changed_micros
        )
        updates = lookup_join(
            recent_updates, affected_customers, ["customer_id"]
        ).where(F.col("changed_at") >= rebuild_from)

        dimension = self._dimension.read(
            before=batch_id, among=affected_customers.select("customer_id")
        )
        dimension = lookup_join(
            dimension.where(key_pushdown_filter(affected_customers, "customer_id")),
            affected_customers,
            ["customer_id"],
        )
        old_versions = materialize(
            dimension.where(
                F.col("is_current") | (F.col("effective_to") >= rebuild_from)
            ),
            "old",
        )
        seed_updates = old_versions.where(
            F.col("effective_from") < rebuild_from
        ).withColumns(
            {
                "changed_at": F.col("effective_from"),
                "signup_date": utc_day("signup_date"),
            }
        )
        new_versions = build_customer_versions(
            filter_valid_updates(seed_updates).unionByName(
                filter_valid_updates(updates)
            )
        )
        self._dimension.reconcile(new_versions, old_versions, batch_id)

    def read(self) -> DataFrame:
        return self._dimension.read()
