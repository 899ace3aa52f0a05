"""Sales trends. Window functions run over daily or monthly aggregates, never over individual orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import round_to_cents
from tallyhouse.functions.rules import all_not_null
from tallyhouse.plans.daily.facts import join_orders_to_customers


def rolling_sales(
    orders: DataFrame, customers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return gap-filled daily sales per region, with trailing 7-day, previous 7-day and month-to-date totals.

    Orders before ``first_day`` are included when they fall within one of those windows.
    """
    lookback_start = min(first_day - timedelta(13), first_day.replace(day=1))
    date_in_range = F.when(
        F.col("order_date").between(lookback_start, last_day), F.col("order_date")
    )
    daily_sales = (
        join_orders_to_customers(orders.where(all_not_null("order_date")), customers)
        .groupBy("region", date_in_range.alias("day"))
        .agg(F.sum("total_amount").alias("sales"))
    )
    sales_by_day = F.map_from_entries(
        F.collect_list(F.when(all_not_null("day"), F.struct("day", "sales")))
    )
    gap_filled_sales = (
        daily_sales.groupBy("region")
        .agg(sales_by_day.alias("by_day"))
        .withColumn(
            "sales_date", F.explode(F.sequence(F.lit(lookback_start), F.lit(last_day)))
        )
        .select(
            "region",
            "sales_date",
            F.zeroifnull(F.try_element_at("by_day", "sales_date")).alias("sales"),
        )
    )
    region_window = Window.partitionBy("region").orderBy("sales_date")
    month_to_date_window = Window.partitionBy(
        "region", month_start("sales_date")
    ).orderBy("sales_date")
    return gap_filled_sales.select(
        "region",
        "sales_date",
        round_to_cents("sales").alias("day_sales"),
        round_to_cents(F.sum("sales").over(region_window.rowsBetween(-6, 0))).alias(
            "sales_7d"
        ),
        round_to_cents(F.sum("sales").over(region_window.rowsBetween(-13, -7))).alias(
            "previous_7d"
        ),
        round_to_cents(F.sum("sales").over(month_to_date_window)).alias(
            "month_to_date"
        ),
    ).where(F.col("sales_date") >= first_day)


def category_growth(facts: DataFrame) -> DataFrame:
    """Return monthly net revenue, share of the monthly total and month-over-month growth per category."""
    monthly_revenue = (
        facts.where(all_not_null("order_date", "net_revenue"))
        .groupBy(month_start("order_date").alias("order_month"), "category")
        .agg(round_to_cents(F.sum("net_revenue")).alias("revenue"))
    )
    month_total = round_to_cents(
        F.sum("revenue").over(Window.partitionBy("order_month"))
    )
    category_window = Window.partitionBy("category").orderBy("order_month")
    is_consecutive_month = F.lag("order_month").over(category_window) == F.add_months(
        "order_month", -1
    )
    return (
        monthly_revenue.withColumn("share", F.try_divide("revenue", month_total))
        .withColumn(
            "previous_revenue",
            F.when(is_consecutive_month, F.lag("revenue").over(category_window)),
        )
        .withColumn(
            "growth",
            F.when(
                F.col("previous_revenue") > 0,
                F.col("revenue") / F.col("previous_revenue") - 1,
            ),
        )
    )
