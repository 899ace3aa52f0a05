"""Data quality report queries over an export source."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE, YEAR_START
from tallyhouse.plans.daily.curated import read_curated
from tallyhouse.plans.daily.daily_sales import aggregate_daily_sales
from tallyhouse.plans.daily.restore import restore_processed_zone
from tallyhouse.plans.quality.bridge import bridge_raw_to_curated_sales
from tallyhouse.plans.quality.checks import (
    audit_processed_zone,
    count_violations,
    profile_columns,
)
from tallyhouse.plans.quality.consistency import find_orphans, find_total_mismatches
from tallyhouse.plans.quality.rejects import key_conflicts, rejected_rows
from tallyhouse.plans.quality.review import find_amount_outliers, draw_audit_sample
from tallyhouse.plans.quality.volume import check_daily_volume
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.parquet import store_table
from tallyhouse.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, TABLES, Table
from tallyhouse.workspace import new_scratch_path


def _union_raw_table_reports(
    exports: Exports, build_report: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (build_report(exports.raw(table), table) for table in TABLES.values()),
    )


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return row, null and approximate distinct counts for every raw column."""
    return _union_raw_table_reports(Exports(spark, source), profile_columns)


def raw_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and duplicate keys and invalid dates, amounts and statuses. A schema mismatch raises with a diff."""
    return _union_raw_table_reports(Exports(spark, source), count_violations)


def processed_zone_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Run the ``raw_quality_report`` checks on the stored processed tables."""
    exports = Exports(spark, source)
    return audit_processed_zone(
        spark,
        exports.stored_zones or restore_processed_zone(exports, list(TABLES.values())),
    )


def rejected_rows_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Write every raw row dropped during cleaning to a quarantine table and return that table."""
    rejected = _union_raw_table_reports(Exports(spark, source), rejected_rows)
    return store_table(rejected, new_scratch_path(spark, "rejected-rows"))


def duplicate_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ids with conflicting raw rows, so that the source can be corrected."""
    return _union_raw_table_reports(Exports(spark, source), key_conflicts)


def orphan_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders, lines and payments in the raw export that have no parent record after processing."""
    exports = Exports(spark, source).from_raw()
    customers = exports.cleaned(CUSTOMERS, through="customer_id")
    items = exports.cleaned(ORDER_ITEMS, through="order_id")
    return find_orphans(customers, exports.raw(ORDERS), items, exports.payments())


def order_total_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders whose total does not match their lines."""
    exports = Exports(spark, source)
    return find_total_mismatches(exports.orders(), exports.order_items())


def order_amount_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders whose amount is a high outlier for their channel and month."""
    return find_amount_outliers(Exports(spark, source).orders())


def order_audit_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Draw a deterministic 1% sample stratified by month and channel, with sampling weights."""
    return draw_audit_sample(Exports(spark, source).orders())


def sales_control_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each month's raw order amounts with the curated daily sales, itemizing each adjustment."""
    exports = Exports(spark, source)
    raw_orders = exports.raw(ORDERS)
    customers = exports.from_raw().customers()
    payments = exports.from_raw().payments()
    if exports.stored_zones:
        sales = read_curated(spark, exports.stored_zones, "daily_sales_aggregates")
    else:
        sales = aggregate_daily_sales(exports.orders(), customers, payments)
    return bridge_raw_to_curated_sales(raw_orders, customers, payments, sales)


def daily_volume_check(
    spark: SparkSession,
    source: Source,
    first_day: date = YEAR_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Compare daily raw order and payment counts with their baseline to detect missing or duplicated days."""
    exports = Exports(spark, source)
    checks = (
        check_daily_volume(exports.raw(table), table, first_day, last_day)
        for table in (ORDERS, PAYMENTS)
    )
    return reduce(DataFrame.unionByName, checks)
