"""Incrementally refresh curated tables by recomputing only the dates or customers that changed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.corrections.order_book import OrderBook
from tallyhouse.plans.daily.daily_sales import (
    DAILY_SALES_SCHEMA,
    SALES_GROUP_KEYS,
    aggregate_daily_sales,
)
from tallyhouse.plans.daily.facts import (
    build_order_facts,
    prefilter_by_orders,
    join_orders_to_customers,
)
from tallyhouse.plans.daily.summary import (
    CUSTOMER_SUMMARY_SCHEMA,
    summarize_customers,
    with_active_status,
)
from tallyhouse.sources.parquet import (
    collect_distinct_dates,
    is_in_dates,
    read_date_partitions,
    replace_dates,
)
from tallyhouse.sources.versioned import UpsertTable
from tallyhouse.workspace import materialize, temporary_folder


def refresh_order_facts(
    path: str,
    order_book: OrderBook,
    updates: DataFrame,
    items: DataFrame,
    customers: DataFrame,
) -> None:
    """Rebuild the order facts partitions for the old and new dates of the updated orders.

    Partitions are rebuilt from the processed tables, not patched, so a rerun also repairs an interrupted refresh.
    """
    dates = collect_distinct_dates(
        order_book.versions_of(updates).withColumn("order_date", utc_day("order_date"))
    )
    with temporary_folder(items.sparkSession, "refresh") as temp_dir:
        orders = materialize(
            order_book.read().where(is_in_dates(utc_day("order_date"), dates)),
            "orders",
            temp_dir,
        )
        replace_dates(
            build_order_facts(prefilter_by_orders(orders, items), orders, customers),
            path,
            dates,
        )


def summary_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, CUSTOMER_SUMMARY_SCHEMA, ["customer_id"])


def refresh_customer_summary(
    summary: UpsertTable, order_book: OrderBook, updates: DataFrame, run_date: date
) -> None:
    """Recompute customers with added, removed or changed orders, and refresh all active statuses as of ``run_date``.

    Customers with no remaining orders are deleted. Unaffected customers are written only if their status changes.
    """
    key = summary.key
    affected = materialize(
        order_book.versions_of(updates).select(*key).distinct(), "affected-customers"
    )
    totals = summarize_customers(
        skew_join(order_book.read(), affected, key, "semi", nulls_match=True), run_date
    )
    recomputed = skew_join(affected, totals, key, "left", nulls_match=True)
    unaffected = skew_join(summary.read(), affected, key, "anti", nulls_match=True)
    refreshed = with_active_status(
        unaffected.withColumn("old_status", F.col("active_status")), run_date
    )
    status_changes = refreshed.where(
        F.col("active_status") != F.col("old_status")
    ).drop("old_status")
    summary.commit(
        recomputed.unionByName(status_changes), removed=F.col("total_orders").isNull()
    )


def restate_daily_sales(
    path: str,
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame,
    new_payments: DataFrame,
) -> DataFrame:
    """Overwrite the daily sales partitions affected by ``new_payments``, and report the changes.

    ``payments`` must contain all payments, including the new ones. The report has one row per group with a new
    payment, with its sales and order count before and after.
    """
    newly_paid = orders.join(
        new_payments.select("order_id").distinct(), "order_id", "semi"
    )
    groups = (
        join_orders_to_customers(newly_paid, customers)
        .where(all_not_null(*SALES_GROUP_KEYS))
        .select(*SALES_GROUP_KEYS)
    )
    groups = materialize(groups.distinct(), "restated-groups")
    dates = collect_distinct_dates(groups)

    def read_totals(prefix: str) -> DataFrame:
        return (
            read_date_partitions(orders.sparkSession, path, DAILY_SALES_SCHEMA, dates)
            .groupBy(*SALES_GROUP_KEYS)
            .agg(
                F.max("total_sales").alias(f"{prefix}_sales"),
                F.max("order_count").alias(f"{prefix}_orders"),
            )
        )

    old_totals = materialize(
        groups.join(read_totals("old"), list(SALES_GROUP_KEYS), "left"), "sales-before"
    )
    affected_orders = orders.where(is_in_dates(utc_day("order_date"), dates))
    restated = aggregate_daily_sales(
        affected_orders, customers, prefilter_by_orders(affected_orders, payments)
    )
    replace_dates(restated, path, dates, few_rows_per_date=True)
    return old_totals.fillna(0, ["old_sales", "old_orders"]).join(
        read_totals("new"), list(SALES_GROUP_KEYS)
    )
