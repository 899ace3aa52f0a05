"""Propagate changed rows to the processed, curated and alert tables to keep the zones consistent."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.cleaning import cast_dates_to_timestamps
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.sieve import Sieve
from tallyhouse.operators.top import tie_break_order, first_n_per_group
from tallyhouse.plans.daily.alerts import (
    ALERT_INPUTS,
    ALERT_MESSAGES_SCHEMA,
    ALERT_TABLE,
    build_alert_messages,
)
from tallyhouse.plans.daily.curated import CURATED_TABLES
from tallyhouse.plans.daily.facts import prefilter_by_orders
from tallyhouse.sources import files
from tallyhouse.sources.parquet import (
    DATE_COLUMN,
    Dates,
    collect_distinct_dates,
    is_in_dates,
    read_table,
    replace_dates,
)
from tallyhouse.sources.rewrite import append_to_table, finish_rewrite, rewrite_table
from tallyhouse.sources.versioned import UpsertTable
from tallyhouse.sources.zones import Zones, read_processed
from tallyhouse.tables import (
    CUSTOMERS,
    DATE,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    TABLES,
    Table,
    columns,
)
from tallyhouse.workspace import materialize, short_lived_scratch

Changes = Mapping[str, DataFrame]


def apply_order_updates(
    spark: SparkSession, zones: Zones, updates: DataFrame, run_date: date
) -> None:
    """Merge a batch of order updates into all zones, keeping each order's latest update regardless of arrival order."""
    incoming = cast_dates_to_timestamps(
        updates.where(all_not_null(ORDERS.key)).drop("received_at"), ORDERS
    )
    with short_lived_scratch(spark, "updates"):
        latest = merge_latest_versions(
            incoming, zones.path("processed", "newest/order_updates"), "updated_at"
        )
        merge_changes(spark, zones, {ORDERS.name: latest}, run_date)


def merge_latest_versions(
    incoming: DataFrame, path: str, version_col: str
) -> DataFrame:
    """Return the latest row seen so far for each incoming key (first column), by ``version_col``, which is dropped.

    The latest rows are persisted at ``path``, including invalid ones, so a late-arriving older version cannot
    restore a deleted row.
    """
    key = incoming.columns[:1]
    state_table = UpsertTable(incoming.sparkSession, path, incoming.schema, key)
    candidates = state_table.read(among=incoming.select(*key)).unionByName(incoming)
    sort_order = [F.desc_nulls_last(version_col), *tie_break_order(incoming.columns)]
    latest = materialize(first_n_per_group(candidates, key, sort_order), "newest")
    state_table.commit(latest)
    return latest.drop(version_col)


def merge_changes(
    spark: SparkSession, zones: Zones, changes: Changes, run_date: date
) -> None:
    """Upsert rows into the named processed tables by id, and refresh every stored downstream table.

    A row that fails its table's validation rule deletes its id. In date-partitioned tables, only the affected
    partitions are rewritten. Their dates are marked stale before any data changes and cleared at the end, so the
    merge is idempotent, and rerunning an interrupted one completes it.
    """
    for table in TABLES.values():
        finish_rewrite(
            spark, zones.path("processed", table.name), table.processed_schema
        )
    stale_dates = UpsertTable(
        spark,
        zones.path("curated", "stale_dates"),
        columns(order_date=DATE),
        [DATE_COLUMN],
    )
    names = list(changes)
    replaced = dict(
        zip(
            names,
            run_concurrently(
                spark,
                lambda name: _find_replaced_ids(spark, zones, name, changes[name]),
                names,
            ),
        )
    )
    stale_dates.commit(_affected_dates(spark, zones, changes, replaced))
    run_concurrently(
        spark,
        lambda name: _merge_rows(spark, zones, name, changes[name], replaced[name]),
        names,
    )

    dates = collect_distinct_dates(stale_dates.read())
    refresh_tasks = [
        partial(_refresh_curated, spark, zones, name, dates, run_date)
        for name in CURATED_TABLES
    ]
    run_concurrently(
        spark,
        lambda task: task(),
        [*refresh_tasks, partial(_refresh_alerts, spark, zones, dates)],
    )
    stale_dates.commit(stale_dates.read(), removed=True)


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    return skew_join(
        Sieve.of(keys_df, [key]).candidates(rows, [key]),
        keys_df.select(key),
        [key],
        "semi",
    )


def _find_replaced_ids(
    spark: SparkSession, zones: Zones, table_name: str, rows: DataFrame
) -> DataFrame:
    """Return the ids of the stored rows that ``rows`` replace, plus order id and order date if the table has them."""
    table = TABLES[table_name]
    required_cols = [
        name
        for name in table.schema.names
        if name in (table.key, ORDERS.key, DATE_COLUMN)
    ]
    return materialize(
        _filter_by_keys(read_processed(spark, zones, table), rows, table.key).select(
            *required_cols
        ),
        "replaced",
    )


def _affected_dates(
    spark: SparkSession, zones: Zones, changes: Changes, replaced: Changes
) -> DataFrame:
    """Return the old and new dates of orders that changed, or whose customer, line items or payments changed."""
    orders = read_processed(spark, zones, ORDERS)
    affected, order_ids = [orders.limit(0)], []
    for name, rows in changes.items():
        if name == ORDERS.name:
            affected += [rows, replaced[name]]
        elif name == CUSTOMERS.name:
            affected.append(_filter_by_keys(orders, rows, CUSTOMERS.key))
        else:
            order_ids += [rows.select(ORDERS.key), replaced[name].select(ORDERS.key)]
    if order_ids:
        affected.append(
            _filter_by_keys(
                orders, reduce(DataFrame.union, order_ids).distinct(), ORDERS.key
            )
        )
    date_dfs = (
        rows.select(utc_day(DATE_COLUMN).alias(DATE_COLUMN)) for rows in affected
    )
    return reduce(DataFrame.union, date_dfs).distinct()


def _merge_rows(
    spark: SparkSession,
    zones: Zones,
    table_name: str,
    rows: DataFrame,
    replaced: DataFrame,
) -> None:
    """Upsert the valid rows. Rewrite the table if existing rows are replaced or deleted, otherwise append."""
    table = TABLES[table_name]
    path = zones.path("processed", table_name)
    valid = rows.where(table.rule.passes()) if table.rule else rows
    existing = read_processed(spark, zones, table)
    key = [table.key]
    if not replaced.isEmpty():
        key_filter = Sieve.of(replaced, key)
        false_positives = skew_join(
            key_filter.candidates(existing, key), replaced.select(*key), key, "anti"
        )
        rewrite_table(
            key_filter.others(existing, key)
            .unionByName(false_positives)
            .unionByName(valid),
            path,
        )
    elif not valid.isEmpty():
        append_to_table(existing.limit(0).unionByName(valid), path)


def _read_inputs_for_dates(
    spark: SparkSession, zones: Zones, tables: Sequence[Table], dates: Dates
) -> list[DataFrame]:
    """Read the processed ``tables``, filtering orders to ``dates`` and prefiltering items and payments to match."""
    orders = read_processed(spark, zones, ORDERS).where(
        is_in_dates(utc_day(DATE_COLUMN), dates)
    )

    def read_input(table: Table) -> DataFrame:
        rows = orders if table == ORDERS else read_processed(spark, zones, table)
        return (
            prefilter_by_orders(orders, rows)
            if table in (ORDER_ITEMS, PAYMENTS)
            else rows
        )

    return [read_input(table) for table in tables]


def _refresh_curated(
    spark: SparkSession, zones: Zones, table_name: str, dates: Dates, run_date: date
) -> None:
    curated = CURATED_TABLES[table_name]
    path = zones.path("curated", table_name)
    is_partitioned = DATE_COLUMN in curated.schema.names
    finish_rewrite(spark, path, curated.schema, is_partitioned)
    if not files.exists(spark, path):
        return
    if is_partitioned:
        rows = curated.build(
            *_read_inputs_for_dates(spark, zones, curated.inputs, dates)
        )
        replace_dates(rows, path, dates, curated.few_rows_per_date)
    else:
        rewrite_table(
            curated.build(
                *(read_processed(spark, zones, table) for table in curated.inputs),
                run_date
            ),
            path,
        )


def _refresh_alerts(spark: SparkSession, zones: Zones, dates: Dates) -> None:
    path = zones.path("alerts", ALERT_TABLE)
    finish_rewrite(spark, path, ALERT_MESSAGES_SCHEMA)
    if files.exists(spark, path):
        is_stale = F.coalesce(
            is_in_dates(F.col(DATE_COLUMN).try_cast(DATE), dates), F.lit(False)
        )
        refreshed = build_alert_messages(
            *_read_inputs_for_dates(spark, zones, ALERT_INPUTS, dates)
        )
        rewrite_table(
            read_table(spark, path, ALERT_MESSAGES_SCHEMA)
            .where(~is_stale)
            .unionByName(refreshed),
            path,
        )
