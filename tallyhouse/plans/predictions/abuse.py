"""Prioritize orders for payment abuse review with a model trained on past manual reviews."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.rules import all_not_null
from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.payments.anomalies import SIGNALS, payment_signals
from tallyhouse.plans.predictions.learning import log_scale, with_predicted_risk
from tallyhouse.workspace import materialize

# Valid review verdicts. Matching ignores case and surrounding spaces.
ABUSIVE, CLEARED = "abusive", "cleared"

_NEW_ACCOUNT_DAYS = 30


def predict_abuse(
    orders: DataFrame,
    attempts: DataFrame,
    customers: DataFrame,
    reviews: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Predict the abuse ``risk`` of each order that was placed on or after ``cutoff`` and has payment attempts.

    ``found_abusive`` reflects the latest verdict, with same-day ties resolved as abusive. The model is trained
    on earlier orders, using only verdicts decided before the cutoff. Unreviewed orders are labelled as not
    abusive, because training on reviewed orders alone would introduce selection bias.
    """
    verdict = normalize_text(F.col("verdict"))
    decision = F.struct("decided_on", (verdict == ABUSIVE).alias("abusive"))
    reviews_by_order = reviews.where(
        all_not_null("decided_on") & verdict.isin(ABUSIVE, CLEARED)
    ).groupBy("order_id")
    labels = reviews_by_order.agg(
        F.max(decision)["abusive"].alias("found_abusive"),
        F.max(F.when(F.col("decided_on") < cutoff, decision))["abusive"].alias(
            "known_abusive"
        ),
    )
    order_dates = orders.select("order_id", utc_day("order_date").alias("order_date"))
    dataset = (
        payment_signals(orders, attempts)
        .join(order_dates, "order_id")
        .join(labels, "order_id", "left")
    )
    dataset = skew_join(
        dataset, customers.select("customer_id", "signup_date"), ["customer_id"], "left"
    )
    is_new_account = (
        F.datediff("order_date", utc_day("signup_date")) <= _NEW_ACCOUNT_DAYS
    )
    dataset = materialize(
        dataset.withColumn("is_new_account", is_new_account).fillna(False),
        "review-cases",
    )

    features = [
        *map(log_scale, (*SIGNALS, "total_amount")),
        F.col("is_new_account").cast("int"),
    ]
    training_df = dataset.where(F.col("order_date") < cutoff)
    scoring_df = dataset.where(F.col("order_date") >= cutoff)
    return with_predicted_risk(
        training_df, scoring_df, features, "known_abusive"
    ).select("order_id", "found_abusive", "risk")
