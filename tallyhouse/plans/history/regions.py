"""Customer region history: point-in-time lookups and moves between regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, utc_day
from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.ordered import find_change_points
from tallyhouse.operators.top import tie_break_order, first_n_per_group
from tallyhouse.plans.history.dimension import (
    TRACKED_COLUMNS,
    deduplicate_updates,
    filter_valid_updates,
)


def with_region_at_order(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each order with the region from its customer's latest update as of the end of the order date."""
    valid_updates = filter_valid_updates(updates).withColumn(
        "order_date", utc_day("changed_at")
    )
    latest_per_day = first_n_per_group(
        valid_updates,
        ["customer_id", "order_date"],
        [F.desc("changed_at"), *tie_break_order(TRACKED_COLUMNS)],
    )
    region_history = latest_per_day.select(
        "customer_id", "order_date", F.struct("region").alias("state")
    )
    order_facts = orders.select(
        "order_id",
        "customer_id",
        utc_day("order_date").alias("order_date"),
        "total_amount",
    )
    return as_of_join(order_facts, region_history, "customer_id", "order_date").select(
        *order_facts.columns,
        F.col("state.region").alias("region_at_order"),
        F.col("state").isNotNull().alias("has_version"),
    )


def count_region_moves(updates: DataFrame) -> DataFrame:
    """Count moves and distinct customers per month and region pair. Null is treated as its own region."""
    region_updates = deduplicate_updates(updates).select(
        "customer_id", "changed_at", "region"
    )
    moves = find_change_points(
        region_updates, ["customer_id"], "changed_at", ["region"]
    ).where(F.col("next_run").isNotNull())
    return moves.groupBy(
        month_start(utc_day("next_run.changed_at")).alias("move_month"),
        F.col("region").alias("from_region"),
        F.col("next_run.region").alias("to_region"),
    ).agg(
        F.count("*").alias("moves"), F.count_distinct("customer_id").alias("customers")
    )
