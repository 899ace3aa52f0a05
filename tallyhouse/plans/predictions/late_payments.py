"""Late payment risk prediction from features available at order time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.rules import PAYMENT_TERM_DAYS, all_not_null
from tallyhouse.operators.joins import as_of_join, skew_join
from tallyhouse.plans.predictions.learning import log_scale, with_predicted_risk
from tallyhouse.workspace import materialize


def _label_payment_outcomes(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Label each dated, paid order with whether its first payment was late and the day after that became known."""
    first_payments = payments.groupBy("order_id").agg(
        utc_day(F.min("payment_date")).alias("paid_on")
    )
    paid_orders = orders.withColumn("order_date", utc_day("order_date")).join(
        first_payments, "order_id"
    )
    return paid_orders.where(all_not_null("order_date", "paid_on")).select(
        "order_id",
        "customer_id",
        "order_date",
        "channel",
        "total_amount",
        (F.datediff("paid_on", "order_date") > PAYMENT_TERM_DAYS).alias("is_late"),
        F.date_add(F.greatest("order_date", "paid_on"), 1).alias("known_from"),
    )


def _outcome_counts() -> tuple[Column, Column]:
    return F.count_if("is_late").alias("late"), F.count_if(~F.col("is_late")).alias(
        "timely"
    )


def _cumulative_payment_history(outcomes: DataFrame) -> DataFrame:
    """Return each customer's running counts of late and on-time orders, with one row per day they changed."""
    daily_counts = outcomes.groupBy(
        "customer_id", F.col("known_from").alias("order_date")
    ).agg(*_outcome_counts())
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    running_counts = F.struct(
        *(F.sum(name).over(customer_window).alias(name) for name in ("late", "timely"))
    )
    return daily_counts.select(
        "customer_id", "order_date", running_counts.alias("state")
    )


def _late_log_odds(late_column: str, timely_column: str) -> Column:
    """Return the smoothed log odds of late payment, using a prior late rate of 1/6."""
    return F.log(
        (F.zeroifnull(late_column) + 0.5) / (F.zeroifnull(timely_column) + 2.5)
    )


def predict_late_payment(
    orders: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Score paid orders placed on or after ``cutoff`` by amount and by channel and customer payment history.

    To avoid target leakage, the model trains only on outcomes known before the cutoff, and history features use
    only outcomes known before the order date. No order's risk depends on its own or any later payment.
    """
    outcomes = materialize(
        _label_payment_outcomes(orders, payments), "payment-outcomes"
    )
    examples = materialize(
        as_of_join(
            outcomes, _cumulative_payment_history(outcomes), "customer_id", "order_date"
        ),
        "examples",
    )
    is_known_at_cutoff = F.col("known_from") <= cutoff
    channel_counts = (
        outcomes.where(is_known_at_cutoff).groupBy("channel").agg(*_outcome_counts())
    )
    examples = skew_join(examples, channel_counts, ["channel"], "left")
    features = [
        log_scale("total_amount"),
        _late_log_odds("late", "timely"),
        _late_log_odds("state.late", "state.timely"),
        1 / (1 + F.zeroifnull(F.col("state.late") + F.col("state.timely"))),
    ]
    training_df = examples.where(is_known_at_cutoff)
    scoring_df = examples.where(F.col("order_date") >= cutoff)
    return with_predicted_risk(training_df, scoring_df, features, "is_late").select(
        "order_id", "is_late", "risk"
    )
