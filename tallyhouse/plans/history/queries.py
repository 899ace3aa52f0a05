"""Entry points for the customer history jobs, run against an export source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE, SNAPSHOT_DATE
from tallyhouse.operators.cleaning import clean
from tallyhouse.plans.history.dimension import (
    dimension_table,
    merge_snapshot,
    store_history,
)
from tallyhouse.plans.history.drift import count_snapshot_changes
from tallyhouse.plans.history.regions import count_region_moves, with_region_at_order
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.zones import Zones
from tallyhouse.tables import CUSTOMERS
from tallyhouse.workspace import new_scratch_path


def customer_scd2_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the SCD Type 2 dimension from the customer update log, then write and return it."""
    return store_history(
        Exports(spark, source).customer_updates(),
        Zones.under(new_scratch_path(spark, "zones")),
    )


def customer_scd2_merge(
    spark: SparkSession,
    source: Source,
    export_date: date = RUN_DATE,
    snapshot_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Initialize the dimension from the raw customers, merge the next full snapshot, and return the result."""
    exports = Exports(spark, source)
    dimension = dimension_table(spark, new_scratch_path(spark, "customer-dimension"))
    merge_snapshot(dimension, exports.raw(CUSTOMERS), export_date)
    merge_snapshot(dimension, exports.customer_snapshot(), snapshot_date)
    return dimension.read()


def customer_snapshot_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the customers added, missing or changed in the next full snapshot, per column."""
    exports = Exports(spark, source)
    return count_snapshot_changes(
        exports.customers(), clean(exports.customer_snapshot(), CUSTOMERS)
    )


def orders_with_historic_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its customer's region as of the order date."""
    exports = Exports(spark, source)
    return with_region_at_order(exports.orders(), exports.customer_updates())


def customer_region_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer moves between regions per month."""
    return count_region_moves(Exports(spark, source).customer_updates())
