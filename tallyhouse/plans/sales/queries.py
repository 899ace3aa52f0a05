"""Entry points that run the sales reports against an export source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE, YEAR_START
from tallyhouse.plans.daily.restore import restore_curated_table, restore_daily_run
from tallyhouse.plans.products.purchases import read_facts
from tallyhouse.plans.sales import estimates
from tallyhouse.plans.sales.leaders import (
    revenue_per_customer,
    top_customers,
    top_products,
)
from tallyhouse.plans.sales.regions import region_report
from tallyhouse.plans.sales.totals import monthly_sales_by_category, compute_subtotals
from tallyhouse.plans.sales.trends import category_growth, rolling_sales
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.parquet import store_table
from tallyhouse.tables import ORDER_ITEMS
from tallyhouse.workspace import new_scratch_path


def top_customers_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top three customers by net revenue in each region, including ties."""
    exports = Exports(spark, source)
    if exports.stored_zones:
        return top_customers(read_facts(exports))
    return top_customers(
        revenue_per_customer(
            exports.order_items(), exports.orders(), exports.customers()
        )
    )


def top_products_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten products by net revenue in each category, including ties."""
    return top_products(read_facts(Exports(spark, source)))


def month_category_report(
    spark: SparkSession, source: Source, month: date = RUN_DATE
) -> DataFrame:
    """Return one month's revenue by region and category from the stored order facts.

    If the source is not ``Zones``, the fact table is built and written first.
    """
    exports = Exports(spark, source)
    zones = exports.stored_zones or restore_curated_table(
        exports, "order_facts", RUN_DATE
    )
    return monthly_sales_by_category(spark, zones.path("curated", "order_facts"), month)


def stored_zone_report(
    spark: SparkSession, source: Source, report_date: date = RUN_DATE
) -> DataFrame:
    """Return sales, buyers and late payments per region from the stored zones.

    If the source is not ``Zones``, the daily job runs first.
    """
    exports = Exports(spark, source)
    return region_report(
        spark,
        exports.stored_zones or restore_daily_run(exports, report_date),
        report_date,
    )


def sales_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales by month, region and channel, with all subtotals and the grand total."""
    exports = Exports(spark, source)
    return compute_subtotals(exports.orders(), exports.customers())


def rolling_sales_trend(
    spark: SparkSession,
    source: Source,
    first_day: date = YEAR_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Return gap-filled daily sales per region, with rolling and month-to-date totals."""
    exports = Exports(spark, source)
    return rolling_sales(exports.orders(), exports.customers(), first_day, last_day)


def category_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly net revenue, revenue share and month-over-month growth per category."""
    return category_growth(read_facts(Exports(spark, source)))


def approx_unique_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate weekly and monthly distinct customers per region from stored daily sketches."""
    exports = Exports(spark, source)
    sketches = estimates.daily_customer_sketches(exports.orders(), exports.customers())
    return estimates.customers_per_period(
        store_table(sketches, new_scratch_path(spark, "daily-customer-sketches"))
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order value quantiles per month and channel."""
    return estimates.order_value_quantiles(Exports(spark, source).orders())


def approx_frequent_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the products that appear on the most order lines, with approximate counts."""
    return estimates.frequent_products(
        Exports(spark, source).cleaned(ORDER_ITEMS, through="product_id")
    )


def approx_channel_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the customer overlap for each pair of sales channels."""
    return estimates.channel_overlap(Exports(spark, source).orders())
