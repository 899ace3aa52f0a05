"""Customer churn prediction, spend forecasting and segmentation.

The forecasts compute customer features as of two dates: the cutoff and one horizon earlier. Outcomes for the
earlier date are known by the cutoff, so the models train on that snapshot and score the one at the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.rules import ACTIVE_DAYS, is_finite
from tallyhouse.plans.customers.activity import dated_orders
from tallyhouse.plans.customers.value import recency_frequency_spend
from tallyhouse.plans.predictions.learning import (
    LARGEST_FINITE,
    log_scale,
    with_expected_value,
    with_predicted_risk,
)
from tallyhouse.workspace import materialize

HORIZON_DAYS = 90

# Order counts are bucketed by age in days. Fixed buckets keep both snapshots comparable regardless of history length.
_AGE_BUCKETS = {
    "orders_0_30": (0, 30),
    "orders_31_90": (31, 90),
    "orders_91_180": (91, 180),
}
_MAX_AGE_DAYS = max(max_age for _, max_age in _AGE_BUCKETS.values())

_SEGMENT_FEATURES = ("recency_days", "frequency", "monetary")


def _build_profiles(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return buyer features and next-horizon outcomes as of one horizon before the cutoff and as of the cutoff."""
    training_date = cutoff - timedelta(horizon_days)
    age = F.datediff("seen_on", "order_date")
    is_past = age >= 0
    in_horizon = age.between(-horizon_days, -1)
    past_amount = F.when(is_past & is_finite("total_amount"), F.col("total_amount"))
    profiles = (
        dated_orders(orders)
        .withColumn("seen_on", F.explode(F.array(F.lit(training_date), F.lit(cutoff))))
        .groupBy("customer_id", "seen_on")
        .agg(
            F.min(F.when(is_past, age)).alias("recency"),
            F.least(F.max(age), F.lit(_MAX_AGE_DAYS)).alias("tenure"),
            F.zeroifnull(F.avg(F.log1p(past_amount))).alias("log_amount"),
            *(
                F.count_if(age.between(*bounds)).alias(name)
                for name, bounds in _AGE_BUCKETS.items()
            ),
            F.count_if(is_past).alias("past_orders"),
            F.avg(past_amount).alias("mean_amount"),
            F.count_if(in_horizon).alias("next_orders"),
            sum_or_zero(F.when(in_horizon, F.col("total_amount"))).alias("next_spend"),
        )
    )
    profiles = materialize(
        profiles.where(F.col("past_orders") > 0), "customer-profiles"
    )
    return profiles.where(F.col("seen_on") == training_date), profiles.where(
        F.col("seen_on") == cutoff
    )


def predict_churn(
    orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the churn ``risk`` and actual ``churned`` label for each customer active at the cutoff.

    A customer has churned if they place no order within the horizon.
    """
    features = [log_scale(name) for name in ("recency", "tenure", *_AGE_BUCKETS)]
    training_df, scoring_df = (
        profiles.where(F.col("recency") <= ACTIVE_DAYS).withColumn(
            "churned", F.col("next_orders") == 0
        )
        for profiles in _build_profiles(orders, cutoff, horizon_days)
    )
    return with_predicted_risk(training_df, scoring_df, features, "churned").select(
        "customer_id", "churned", "risk"
    )


def predict_spend(
    orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the predicted and actual spend within the horizon for each buyer known at the cutoff.

    Predicted spend is the expected order count times the customer's typical order value. The count is linear in
    recent order counts, which holds for both infrequent buyers and the walk-in account. The typical order value
    is a geometric mean, which limits the impact of outliers such as a mistyped amount. It is bias-corrected by
    the ratio of arithmetic to geometric mean, itself averaged geometrically across customers. Only non-finite
    amounts are excluded.
    """
    features = [F.col(name) for name in _AGE_BUCKETS]
    training_df, scoring_df = _build_profiles(orders, cutoff, horizon_days)
    recent_orders = sum(features)
    if training_df.isEmpty():
        forecast = scoring_df.withColumn(
            "expected", recent_orders * horizon_days / _MAX_AGE_DAYS
        )
    else:
        forecast = with_expected_value(
            training_df,
            scoring_df,
            features,
            "next_orders",
            weight=1 / (1 + recent_orders),
        )
    typical_order_value = F.expm1("log_amount")
    weighted_log_ratio = F.col("past_orders") * (
        log_scale(F.zeroifnull("mean_amount")) - F.col("log_amount")
    )
    bias_correction = (
        scoring_df.agg(
            F.exp(F.try_divide(F.sum(weighted_log_ratio), F.sum("past_orders")))
        ).first()[0]
        or 1.0
    )
    predicted = F.least(
        F.col("expected") * typical_order_value * bias_correction, F.lit(LARGEST_FINITE)
    )
    return forecast.select(
        "customer_id",
        F.col("next_spend").alias("actual_spend"),
        predicted.alias("predicted_spend"),
    )


def segment_customers(
    orders: DataFrame, run_date: date, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster buyers with k-means on standardized log recency, frequency and spend. Segment 0 has the lowest spend."""
    buyers = materialize(recency_frequency_spend(orders, run_date), "buyers")
    feature_stats = buyers.agg(
        *(
            F.array(F.avg(log_scale(name)), F.stddev_pop(log_scale(name))).alias(name)
            for name in _SEGMENT_FEATURES
        )
    ).first()
    if not any(std for _, std in feature_stats):
        return buyers.withColumn("segment", F.lit(0))
    standardized = (
        (log_scale(name) - mean) / std if std else F.lit(0.0)
        for name, (mean, std) in feature_stats.asDict().items()
    )
    features_df = buyers.withColumn("features", array_to_vector(F.array(*standardized)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    centroid_spends = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )
