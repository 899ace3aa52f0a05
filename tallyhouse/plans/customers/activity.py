"""Customer purchase activity.

Orders are aggregated to one row per customer and day or week before any window function, so the date range
bounds the size of each window partition, even for a hot key such as the walk-in account.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day, week_start
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.rules import ACTIVE_DAYS, all_not_null
from tallyhouse.operators.calendar import build_date_spine


def dated_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null customer id and order date, with ``order_date`` converted to a date."""
    return orders.where(all_not_null("customer_id", "order_date")).withColumn(
        "order_date", utc_day("order_date")
    )


def order_days(orders: DataFrame) -> DataFrame:
    """Return one row per customer and order date."""
    return dated_orders(orders).select("customer_id", "order_date").distinct()


def _with_gap_days(customer_days: DataFrame) -> DataFrame:
    previous_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return customer_days.withColumn("gap", F.datediff("order_date", previous_date))


def new_buyers(orders: DataFrame, run_date: date, lookback_days: int = 7) -> DataFrame:
    """Return the customers whose first order is no more than ``lookback_days`` before ``run_date``."""
    first_orders = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )
    return first_orders.where(
        utc_day("first_order_date") >= run_date - timedelta(lookback_days)
    )


def reorder_gaps(orders: DataFrame) -> DataFrame:
    """Return the mean, median and maximum gap in days between each repeat buyer's order dates."""
    gaps = _with_gap_days(order_days(orders)).where(all_not_null("gap"))
    return gaps.groupBy("customer_id").agg(
        (F.count("*") + 1).alias("order_days"),
        F.avg("gap").alias("mean_gap"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("max_gap"),
    )


def active_spells(
    customer_days: DataFrame, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Sessionize each customer's order dates, splitting where the gap exceeds ``active_days``. ``spell`` is 1-based."""
    is_spell_start = F.col("gap").isNull() | (F.col("gap") > active_days)
    spell_number = F.count_if(is_spell_start).over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        _with_gap_days(customer_days)
        .withColumn("spell", spell_number)
        .groupBy("customer_id", "spell")
        .agg(
            F.min("order_date").alias("spell_start"),
            F.max("order_date").alias("spell_end"),
            F.count("*").alias("order_days"),
        )
    )


def active_customers_by_day(
    orders: DataFrame, first_day: date, last_day: date, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Count active, new, reactivated and lapsed customers for each day of the period.

    To avoid exploding customers into one row per active day, each spell contributes +1 on its start date and
    -1 on its lapse date. The active count is the running sum of these changes.
    """
    start_event = F.when(F.col("spell") == 1, "new_customers").otherwise("reactivated")
    event_dates = F.create_map(
        start_event,
        "spell_start",
        F.lit("lapsed"),
        F.date_add("spell_end", active_days + 1),
    )
    # Allow one extra day, because an order on the lapse date itself leaves no inactive day in between.
    events = active_spells(order_days(orders), active_days + 1).select(
        F.explode(event_dates).alias("event", "day")
    )
    event_types = ("new_customers", "reactivated", "lapsed")
    daily_counts = (
        events.where(F.col("day") <= last_day)
        .unionByName(
            build_date_spine(orders.sparkSession, first_day, last_day),
            allowMissingColumns=True,
        )
        .groupBy(
            F.greatest("day", F.lit(first_day - timedelta(1))).alias("status_date")
        )
        .agg(
            *(
                F.count_if(F.col("event") == event_type).alias(event_type)
                for event_type in event_types
            )
        )
    )
    net_change = F.col("new_customers") + F.col("reactivated") - F.col("lapsed")
    active_count = F.sum(net_change).over(Window.orderBy("status_date"))
    return daily_counts.select(
        "status_date", active_count.alias("active_customers"), *event_types
    ).where(F.col("status_date") >= first_day)


def new_and_returning_by_week(orders: DataFrame) -> DataFrame:
    """Return weekly buyer counts and sales, split into new buyers (in their first week) and returning buyers."""
    customer_weeks = (
        dated_orders(orders)
        .groupBy("customer_id", week_start("order_date").alias("week_start"))
        .agg(F.sum("total_amount").alias("sales"))
        .withColumn(
            "is_new",
            F.col("week_start")
            == F.min("week_start").over(Window.partitionBy("customer_id")),
        )
    )
    is_new = F.col("is_new")
    return customer_weeks.groupBy("week_start").agg(
        F.count_if(is_new).alias("new_buyers"),
        F.count_if(~is_new).alias("returning_buyers"),
        sum_or_zero(F.when(is_new, F.col("sales"))).alias("new_sales"),
        sum_or_zero(F.when(~is_new, F.col("sales"))).alias("returning_sales"),
    )
