"""Metrics for the order update feed: arrival lag and order status transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import SECONDS_PER_DAY, seconds_between, utc_day
from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.ordered import find_change_points, with_running_max
from tallyhouse.operators.top import tie_break_order, first_n_per_group

_SECONDS_PER_HOUR = 3600


def measure_lateness(updates: DataFrame) -> DataFrame:
    """Return the counts of distinct, late (over one day) and out-of-order updates and the max lag per received date."""
    update_counts = (
        updates.where(all_not_null("order_id", "updated_at", "received_at"))
        .distinct()
        .groupBy("order_id", "received_at", "updated_at")
        .agg(F.count("*").alias("updates"))
    )
    # Ties on received_at are sorted oldest first, so they are never out of order relative to each other.
    with_prior_max = with_running_max(
        update_counts, ["order_id"], ["received_at", "updated_at"], "updated_at"
    )
    lag_seconds = F.floor(seconds_between("updated_at", "received_at"))
    is_out_of_order = F.col("updated_at_before") > F.col("updated_at")
    return with_prior_max.groupBy(utc_day("received_at").alias("received_date")).agg(
        F.sum("updates").alias("updates"),
        F.sum(
            F.when(lag_seconds > SECONDS_PER_DAY, F.col("updates")).otherwise(0)
        ).alias("over_one_day"),
        F.sum(F.when(is_out_of_order, F.col("updates")).otherwise(0)).alias(
            "out_of_order"
        ),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )


def count_status_transitions(updates: DataFrame) -> DataFrame:
    """Return the transition count, distinct orders and mean hours in ``from_status`` for each status transition."""
    version_key = ["order_id", "updated_at"]
    deduplicated = first_n_per_group(
        updates.where(all_not_null(*version_key)),
        version_key,
        tie_break_order(["customer_id", "order_date", "status"]),
    )
    status_runs = find_change_points(
        deduplicated.select(*version_key, "status"),
        ["order_id"],
        "updated_at",
        ["status"],
    )
    return (
        status_runs.where(F.col("next_run").isNotNull())
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next_run.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("orders"),
            (
                F.avg(seconds_between("updated_at", "next_run.updated_at"))
                / _SECONDS_PER_HOUR
            ).alias("mean_hours"),
        )
    )
