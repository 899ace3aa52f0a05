"""Per-customer order summary."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.rules import ACTIVE_DAYS
from tallyhouse.tables import DOUBLE, LONG, STRING, TIMESTAMP, columns

CUSTOMER_SUMMARY_SCHEMA = columns(
    customer_id=STRING,
    total_orders=LONG,
    total_amount_spent=DOUBLE,
    average_order_value=DOUBLE,
    first_order_date=TIMESTAMP,
    last_order_date=TIMESTAMP,
    active_status=STRING,
)


def summarize_customers(
    orders: DataFrame, run_date: date, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Aggregate orders by customer id across all statuses and currencies, without currency conversion."""
    totals = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_amount_spent"),
        F.avg("total_amount").alias("average_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return with_active_status(totals, run_date, active_days)


def with_active_status(
    summary: DataFrame, run_date: date, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Set ``active_status`` as of ``run_date``. Customers with a null ``last_order_date`` are inactive."""
    ordered_recently = utc_day("last_order_date") >= run_date - timedelta(active_days)
    return summary.withColumn(
        "active_status", F.when(ordered_recently, "active").otherwise("inactive")
    )
