"""Input tables for the built-in queries. All tables are read from one of three sources, chosen by the caller.

* A folder of archived exports, one Parquet table each, such as ``raw_orders.parquet`` and ``order_updates.parquet``.
* ``Zones``, whose processed and curated tables are read as stored. Newer raw exports do not affect them.
* ``RawFiles``, the CSV files of a raw zone, which are cleaned on read.

In a raw zone, feeds are CSV files named after the exports, such as ``order_updates.csv``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import tables
from tallyhouse.operators.cleaning import (
    clean,
    cast_dates_to_timestamps,
    deduplicate_by_id,
)
from tallyhouse.sources.zones import Zones, read_processed, read_raw
from tallyhouse.tables import Table, require_schema


@dataclass(frozen=True)
class RawFiles:
    zones: Zones


Source = str | Zones | RawFiles


@dataclass(frozen=True)
class Exports:
    """Reads tables from a source and validates their column names and types."""

    spark: SparkSession
    source: Source

    @property
    def stored_zones(self) -> Zones | None:
        return self.source if isinstance(self.source, Zones) else None

    def from_raw(self) -> "Exports":
        """Return a reader whose raw and cleaned rows come from the same export, for reports that compare them."""
        return Exports(self.spark, RawFiles(self.source)) if self.stored_zones else self

    def _open(self, name: str, schema: StructType, prefix: str = "") -> DataFrame:
        if isinstance(self.source, str):
            archived_df = self.spark.read.parquet(
                f"{self.source}/{prefix}{name}.parquet"
            )
            return require_schema(archived_df, schema, prefix + name)
        return read_raw(
            self.spark, self.stored_zones or self.source.zones, Table(name, schema)
        )

    def raw(self, table: Table) -> DataFrame:
        return self._open(table.name, table.schema, prefix="raw_")

    def cleaned(self, table: Table, through: str | None = None) -> DataFrame:
        """Return the table in its processed-zone form, optionally only the columns up to and including ``through``.

        Deduplication orders by columns from left to right, so later columns never affect the values of earlier
        ones. The optimizer cannot infer this, and would otherwise sort and shuffle wide, unused name columns.
        """
        columns = table.schema.names
        selected_columns = columns[: columns.index(through) + 1] if through else columns
        if self.stored_zones:
            return read_processed(self.spark, self.stored_zones, table).select(
                *selected_columns
            )
        return clean(self.raw(table).select(*selected_columns), table)

    def customers(self) -> DataFrame:
        return self.cleaned(tables.CUSTOMERS)

    def orders(self) -> DataFrame:
        return self.cleaned(tables.ORDERS)

    def order_items(self) -> DataFrame:
        return self.cleaned(tables.ORDER_ITEMS)

    def payments(self) -> DataFrame:
        return self.cleaned(tables.PAYMENTS)

    def payment_attempts(self) -> DataFrame:
        """Like ``payments``, but including failed and cancelled payments."""
        return cast_dates_to_timestamps(
            deduplicate_by_id(self.raw(tables.PAYMENTS), tables.PAYMENTS),
            tables.PAYMENTS,
        )

    def customer_snapshot(self) -> DataFrame:
        return self._open("customer_snapshot", tables.CUSTOMERS.schema)

    def customer_updates(self) -> DataFrame:
        return self._open("customer_updates", tables.CUSTOMER_UPDATES_SCHEMA)

    def order_updates(self) -> DataFrame:
        return self._open("order_updates", tables.ORDER_UPDATES_SCHEMA)

    def landing_lines(self) -> DataFrame:
        return self._open("landing_lines", tables.LANDING_LINES_SCHEMA)

    def payment_reviews(self) -> DataFrame:
        return self._open("payment_reviews", tables.PAYMENT_REVIEWS_SCHEMA)
