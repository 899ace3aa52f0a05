"""Regional summary report that reads the stored zones without rebuilding any tables."""

from datetime import UTC, date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import sum_rounded_to_cents
from tallyhouse.operators.top import first_n_per_group
from tallyhouse.plans.daily.alerts import ALERT_TABLE
from tallyhouse.plans.daily.daily_sales import SALES_GROUP_KEYS
from tallyhouse.plans.daily.run import read_stored
from tallyhouse.plans.sales.leaders import top_customers
from tallyhouse.sources.zones import Zones
from tallyhouse.workspace import materialize

NEW_BUYER_DAYS = 7


def region_report(
    spark: SparkSession, zones: Zones, report_date: date | None = None
) -> DataFrame:
    """Return revenue, paid sales, top three customers, active and new buyers and late payments per customer region.

    A buyer counts as new for a week after their first order. ``report_date`` defaults to today in UTC.
    """
    read_table = partial(read_stored, spark, zones)
    new_buyer_cutoff = (report_date or datetime.now(UTC).date()) - timedelta(
        NEW_BUYER_DAYS
    )

    revenue = read_table("order_facts").groupBy(
        "customer_id", "customer_name", "region"
    )
    revenue = materialize(
        revenue.agg(F.sum("net_revenue").alias("net_revenue")), "customer-revenue"
    )
    late_payment_counts = (
        read_table(ALERT_TABLE)
        .groupBy("customer_id")
        .agg(F.count("*").alias("late_payments"))
    )
    customers = read_table("customers").join(
        read_table("customer_orders_summary"), "customer_id", "left"
    )
    metric_dfs = [
        customers.join(late_payment_counts, "customer_id", "left").withColumn(
            "is_customer", F.lit(True)
        ),
        revenue.select("region", "net_revenue"),
        top_customers(revenue).select(
            "region", F.struct("rank", "customer_id").alias("leader")
        ),
        first_n_per_group(
            read_table("daily_sales_aggregates"), SALES_GROUP_KEYS, ["total_sales"]
        ).select("region", "total_sales"),
    ]
    by_region = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    ).groupBy("region")
    report = by_region.agg(
        sum_rounded_to_cents("net_revenue").alias("net_revenue"),
        sum_rounded_to_cents("total_sales").alias("paid_sales"),
        F.array_join(F.sort_array(F.collect_list("leader"))["customer_id"], ",").alias(
            "top_customers"
        ),
        F.count_if(F.col("active_status") == "active").alias("active_customers"),
        F.count_if(utc_day("first_order_date") >= new_buyer_cutoff).alias(
            "first_time_buyers"
        ),
        F.zeroifnull(F.sum("late_payments")).alias("late_payments"),
        F.bool_or("is_customer").alias("has_customers"),
    )
    return report.where("has_customers").drop("has_customers")
