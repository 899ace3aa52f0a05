"""Cross-table checks for referential integrity and for order totals that do not match their lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_to_cents, net_revenue, sum_rounded_to_cents
from tallyhouse.operators.cleaning import deduplicate_by_id
from tallyhouse.operators.joins import skew_join
from tallyhouse.tables import ORDER_ITEMS, ORDERS, PAYMENTS, Table


def _select_child_keys(df: DataFrame, table: Table, foreign_key: str) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("record_id"),
        F.col(foreign_key).alias("parent_id"),
    )


def _find_orphaned_children(children: DataFrame, parents: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("parent_id").isNull(), "null_reference")
        .when(F.col("is_kept").isNull(), "parent_missing")
        .when(~F.col("is_kept"), "parent_filtered")
    )
    flagged = skew_join(children, parents, ["parent_id"], "left").select(
        *children.columns, reason.alias("reason")
    )
    return flagged.where(F.col("reason").isNotNull())


def find_orphans(
    customers: DataFrame, raw_orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the processed rows dropped by the curated tables' inner joins, with the reason for each.

    Raw orders are required to distinguish an order rejected during cleaning from one that is missing from
    the source.
    """
    orders = deduplicate_by_id(raw_orders, ORDERS).withColumn(
        "is_kept", ORDERS.rule.passes()
    )
    orphaned_orders = _find_orphaned_children(
        _select_child_keys(orders.where("is_kept"), ORDERS, "customer_id"),
        customers.select(
            F.col("customer_id").alias("parent_id"), F.lit(True).alias("is_kept")
        ),
    )
    orphaned_items_and_payments = _find_orphaned_children(
        _select_child_keys(items, ORDER_ITEMS, "order_id").unionByName(
            _select_child_keys(payments, PAYMENTS, "order_id")
        ),
        orders.select(F.col("order_id").alias("parent_id"), "is_kept"),
    )
    return orphaned_orders.unionByName(orphaned_items_and_payments)


def find_total_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with no lines, a line with null revenue, or a total that differs from the sum of their lines."""
    line_stats = items.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count(net_revenue()).alias("valued_lines"),
        sum_rounded_to_cents(net_revenue()).alias("lines_total"),
    )
    lines_total = F.zeroifnull("lines_total")
    difference = round_to_cents(F.col("total_amount") - lines_total)
    issue = (
        F.when(F.col("line_count").isNull(), "no_lines")
        .when(F.col("valued_lines") < F.col("line_count"), "incomplete_lines")
        .when(difference != 0, "amount_differs")
    )
    compared = orders.join(line_stats, "order_id", "left").select(
        "order_id",
        "total_amount",
        F.zeroifnull("line_count").alias("line_count"),
        lines_total.alias("lines_total"),
        difference.alias("difference"),
        issue.alias("issue"),
    )
    return compared.where(F.col("issue").isNotNull())
