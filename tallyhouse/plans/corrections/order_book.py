"""A versioned table of processed orders, maintained by upserting batches of updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import cast_dates_to_timestamps
from tallyhouse.operators.sieve import Sieve
from tallyhouse.operators.top import tie_break_order, first_n_per_group
from tallyhouse.sources.versioned import UpsertTable
from tallyhouse.tables import BOOLEAN, ORDERS, TIMESTAMP, extend_schema

_STORED_SCHEMA = extend_schema(
    ORDERS.processed_schema, updated_at=TIMESTAMP, is_update=BOOLEAN
)


class OrderBook:
    """A stored order table that converges to the same state regardless of the order in which updates arrive.

    A voided order is kept as a tombstone, hidden from readers, so that a late-arriving older version cannot
    restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _STORED_SCHEMA, ["order_id"])

    @classmethod
    def create(cls, orders: DataFrame, path: str) -> "OrderBook":
        """Create an order book from the processed orders."""
        order_book = cls(orders.sparkSession, path)
        if order_book.exists():
            raise FileExistsError(f"There is an order book at {path} already.")
        order_book._table.commit(
            orders.withColumns(
                {"updated_at": F.lit(None).cast(TIMESTAMP), "is_update": F.lit(False)}
            )
        )
        return order_book

    def exists(self) -> bool:
        return self._table.exists()

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that supersede the stored version. Any update supersedes an order from the full export."""
        incoming = cast_dates_to_timestamps(
            updates.where(F.col("order_id").isNotNull()), ORDERS
        )
        incoming = incoming.withColumn("is_update", F.lit(True)).select(
            *_STORED_SCHEMA.names, F.lit(True).alias("is_new")
        )
        existing = self._table.read_with_removed(
            among=incoming.select("order_id")
        ).where("is_update")
        candidates = existing.select(
            *_STORED_SCHEMA.names, F.lit(False).alias("is_new")
        ).unionByName(incoming)
        sort_order = [
            F.desc_nulls_last("updated_at"),
            *tie_break_order([*ORDERS.schema.names, "is_new"]),
        ]
        self._table.commit(
            first_n_per_group(candidates, ["order_id"], sort_order).where("is_new"),
            removed=~ORDERS.rule.passes(),
        )

    def read(self) -> DataFrame:
        """Return the valid orders, with the ``updated_at`` of their latest update."""
        return self._table.read().drop("is_update")

    def versions_of(self, updates: DataFrame) -> DataFrame:
        """Return every valid version, historical or current, of the orders in ``updates``.

        These are the rows that downstream tables may have included or must now include. The result is
        unchanged when a batch is merged twice, so an interrupted refresh is safe to rerun.
        """
        valid = (
            Sieve.of(updates, ["order_id"])
            .candidates(self._table.changes(), ["order_id"])
            .where("NOT is_removed")
        )
        return valid.join(
            updates.select("order_id").distinct(), "order_id", "semi"
        ).select(*ORDERS.schema.names)
