"""Daily control totals for reconciling the stored tables after a correction."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.plans.daily.alerts import ALERT_TABLE
from tallyhouse.plans.daily.run import TASKS, read_stored
from tallyhouse.sources.zones import Zones

_SUMMARY_TABLE = "customer_orders_summary"


def daily_control_totals(spark: SparkSession, zones: Zones) -> DataFrame:
    """Return daily row counts, amounts and active customer counts for the stored orders and their derived tables.

    Rows are grouped by order date, or by last order date for the customer summary.
    """
    day_exprs = {
        "orders": utc_day("order_date"),
        _SUMMARY_TABLE: utc_day("last_order_date"),
        "order_facts": F.col("order_date"),
        "daily_sales_aggregates": F.col("order_date"),
        ALERT_TABLE: F.col("order_date").cast("date"),
    }

    def compute_totals(name: str) -> DataFrame:
        active_count = (
            F.count_if(F.col("active_status") == "active")
            if name == _SUMMARY_TABLE
            else F.lit(None).cast("long")
        )
        per_day = read_stored(spark, zones, name).groupBy(
            F.lit(name).alias("table_name"), day_exprs[name].alias("day")
        )
        amount = F.sum(TASKS[name].amount).alias("amount_total")
        return per_day.agg(
            F.count("*").alias("row_count"),
            amount,
            active_count.alias("active_customers"),
        )

    return reduce(DataFrame.unionByName, map(compute_totals, day_exprs))
