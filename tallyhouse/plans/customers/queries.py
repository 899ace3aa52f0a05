"""Customer reports over an export source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE, YEAR_START
from tallyhouse.plans.customers import activity, cohorts, identity, value
from tallyhouse.sources.exports import Exports, Source


def first_time_buyers(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the customers whose first order falls in the trailing week."""
    return activity.new_buyers(Exports(spark, source).orders(), run_date)


def daily_active_customers(
    spark: SparkSession,
    source: Source,
    first_day: date = YEAR_START,
    last_day: date = RUN_DATE,
) -> DataFrame:
    """Count active, new, reactivated and lapsed customers for each day of the period."""
    return activity.active_customers_by_day(
        Exports(spark, source).orders(), first_day, last_day
    )


def weekly_new_and_returning_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly buyer counts and sales, split into new and returning buyers."""
    return activity.new_and_returning_by_week(Exports(spark, source).orders())


def customer_reorder_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the gaps in days between each repeat buyer's order dates."""
    return activity.reorder_gaps(Exports(spark, source).orders())


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention for each first-order month cohort."""
    return cohorts.retention_by_cohort(Exports(spark, source).orders())


def signup_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Count each month's signups by time to first order."""
    exports = Exports(spark, source)
    return cohorts.conversion_by_signup_month(exports.customers(), exports.orders())


def customer_rfm_scores(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return value.rfm_scores(Exports(spark, source).orders(), run_date)


def customer_spend_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customers by spend, with their cumulative share of sales."""
    return value.spend_concentration(Exports(spark, source).orders())


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that are linked directly or transitively by a shared email or phone."""
    return identity.identity_groups(Exports(spark, source).customers())


def similar_customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of accounts in the same region whose normalized names are within edit distance 1."""
    return identity.similar_names(Exports(spark, source).customers())
