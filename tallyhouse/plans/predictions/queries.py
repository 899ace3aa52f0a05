"""Prediction queries over an export source. The default cutoffs hold out the end of the year for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import (
    CUSTOMER_CUTOFF,
    DEMAND_CUTOFF,
    PAYMENT_CUTOFF,
    RECOMMENDATION_CUTOFF,
    RUN_DATE,
)
from tallyhouse.plans.predictions.abuse import predict_abuse
from tallyhouse.plans.predictions.categories import predict_categories
from tallyhouse.plans.predictions.customers import (
    predict_churn,
    predict_spend,
    segment_customers,
)
from tallyhouse.plans.predictions.demand import forecast_daily_orders
from tallyhouse.plans.predictions.late_payments import predict_late_payment
from tallyhouse.plans.predictions.recommendations import recommend_products
from tallyhouse.plans.products.purchases import read_purchases
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.tables import ORDER_ITEMS


def late_payment_risk(
    spark: SparkSession, source: Source, cutoff: date = PAYMENT_CUTOFF
) -> DataFrame:
    """Return each order's predicted late payment risk and the actual outcome."""
    exports = Exports(spark, source)
    return predict_late_payment(exports.orders(), exports.payments(), cutoff)


def payment_abuse_risk(
    spark: SparkSession, source: Source, cutoff: date = PAYMENT_CUTOFF
) -> DataFrame:
    """Return each order's predicted payment abuse risk and the actual outcome."""
    exports = Exports(spark, source).from_raw()
    tables = (
        exports.orders(),
        exports.payment_attempts(),
        exports.customers(),
        exports.payment_reviews(),
    )
    return predict_abuse(*tables, cutoff)


def customer_churn_risk(
    spark: SparkSession, source: Source, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each active customer's predicted churn risk (no order in the next 90 days) and the actual outcome."""
    return predict_churn(Exports(spark, source).orders(), cutoff)


def customer_spend_forecast(
    spark: SparkSession, source: Source, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each existing buyer's predicted and actual spend in the next 90 days."""
    return predict_spend(Exports(spark, source).orders(), cutoff)


def customer_segments(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(Exports(spark, source).orders(), run_date)


def daily_order_forecast(
    spark: SparkSession, source: Source, first_day: date = DEMAND_CUTOFF
) -> DataFrame:
    """Return each channel's predicted and actual daily orders over a four-week horizon."""
    return forecast_daily_orders(Exports(spark, source).orders(), first_day)


def product_recommendations(
    spark: SparkSession, source: Source, cutoff: date = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend to each buyer ten products they have not yet purchased."""
    return recommend_products(read_purchases(Exports(spark, source)), cutoff)


def product_category_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each product's category from its name, to impute missing categories and flag likely mislabels."""
    return predict_categories(
        Exports(spark, source).cleaned(ORDER_ITEMS, through="category")
    )
