"""Customer cohort analysis by signup month or first-order month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_months_between, month_start, utc_day
from tallyhouse.functions.rules import all_not_null
from tallyhouse.plans.customers.activity import dated_orders


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Return buyer count, retention rate and sales per first-order month and month offset."""
    customer_months = (
        dated_orders(orders)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("sales"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    return (
        customer_months.groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("month_offset"),
        )
        .agg(F.count("*").alias("buyers"), F.sum("sales").alias("total_sales"))
        .withColumn(
            "cohort_size",
            F.first("buyers").over(
                Window.partitionBy("cohort_month").orderBy("month_offset")
            ),
        )
        .withColumn("retention", F.col("buyers") / F.col("cohort_size"))
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "buyers",
            "retention",
            "total_sales",
        )
    )


def conversion_by_signup_month(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count signups per month and region by first-order timing: before signup, within 30 days, later or never."""
    first_orders = (
        dated_orders(orders)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"))
    )
    days_to_first_order = F.datediff("first_order", utc_day("signup_date"))
    return (
        customers.where(all_not_null("customer_id", "signup_date"))
        .join(first_orders, "customer_id", "left")
        .groupBy(month_start(utc_day("signup_date")).alias("signup_month"), "region")
        .agg(
            F.count("*").alias("signups"),
            F.count_if(days_to_first_order < 0).alias("ordered_before"),
            F.count_if(days_to_first_order.between(0, 30)).alias("within_30_days"),
            F.count_if(days_to_first_order > 30).alias("later"),
            F.count_if(days_to_first_order.isNull()).alias("never"),
        )
    )
