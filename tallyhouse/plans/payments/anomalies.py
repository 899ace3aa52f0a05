"""Rank orders by how anomalous their payment behaviour is.

No labels are available, so each signal is scored by its negative log tail probability, based on the share
of orders that are at least as extreme. A baseline value scores 0, signals need no weighting or
scaling, and the largest term explains the score (Li et al., "ECOD", 2022).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import sum_rounded_to_cents
from tallyhouse.functions.rules import (
    all_not_null,
    is_accepted_status,
    is_failed_status,
    is_positive,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import with_rank_counts
from tallyhouse.workspace import materialize

# Per-order anomaly signals. Higher values are always more anomalous.
SIGNALS = (
    "failures",
    "busiest_day_attempts",
    "methods",
    "odd_amounts",
    "amount_gap",
    "days_early",
)


def payment_signals(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the anomaly signals for each order with at least one payment attempt, including failed attempts.

    ``odd_amounts`` counts attempts without a positive amount. ``amount_gap`` is the absolute difference between
    accepted payments and the order total, as a fraction of the total. ``days_early`` is the number of days by
    which the first attempt precedes the order.
    """
    per_day_and_method = attempts.groupBy(
        "order_id", utc_day("payment_date").alias("day"), "payment_method"
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(is_failed_status("payment_status")).alias("failures"),
        F.count_if(~is_positive("amount")).alias("odd_amounts"),
        F.bool_or(is_accepted_status("payment_status")).alias("is_paid"),
        F.sum(F.when(is_accepted_status("payment_status"), F.col("amount"))).alias(
            "paid"
        ),
    )
    day_window = (
        Window.partitionBy("order_id")
        .orderBy("day")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    totals = (
        per_day_and_method.withColumn(
            "that_day", F.when(all_not_null("day"), F.sum("attempts").over(day_window))
        )
        .groupBy("order_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "failures", "odd_amounts")
            ),
            F.count_distinct("payment_method").alias("methods"),
            F.bool_or("is_paid").alias("is_paid"),
            sum_rounded_to_cents("paid").alias("paid"),
            F.max("that_day").alias("busiest_day"),
            F.min("day").alias("first_day"),
        )
    )
    relative_gap = F.round(F.abs(F.col("paid") / F.col("total_amount") - 1), 2)
    return (
        orders.join(totals, "order_id")
        .withColumns(
            {
                "busiest_day_attempts": F.coalesce("busiest_day", F.lit(1)),
                "amount_gap": F.when(F.col("is_paid"), relative_gap).otherwise(0.0),
                "days_early": F.greatest(
                    F.datediff(utc_day("order_date"), "first_day"), F.lit(0)
                ),
                "methods": F.greatest("methods", F.lit(1)),
            }
        )
        .select("order_id", "customer_id", "total_amount", "attempts", *SIGNALS)
    )


def score_payment_behaviour(orders: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each order's signals, total anomaly ``score``, ``rank`` and top contributing signal.

    Most orders share the same signal values, so each distinct combination is scored once and joined back.
    """
    signals = materialize(payment_signals(orders, attempts), "payment-signals")
    signals = signals.withColumn("behaviour", F.concat_ws(",", *SIGNALS))
    behaviours = signals.groupBy("behaviour", *SIGNALS).count()
    signal_ranks = with_rank_counts(
        behaviours,
        "behaviour",
        {f"below_{name}": F.col(name) for name in SIGNALS},
        F.col("count"),
    )
    population = F.col("population")
    signal_scores = {
        name: F.log(population / (population - F.col(f"below_{name}")))
        for name in SIGNALS
    }
    top_signal = F.greatest(
        *(
            F.struct(score.alias("rarity"), F.lit(name).alias("signal"))
            for name, score in signal_scores.items()
        )
    )
    scored = signal_ranks.select(
        "behaviour",
        "count",
        F.round(sum(signal_scores.values()), 4).alias("score"),
        F.when(top_signal["rarity"] > 0, top_signal["signal"]).alias("main_reason"),
    )
    ranked = with_rank_counts(
        scored, "behaviour", {"more_unusual": -F.col("score")}, F.col("count")
    )
    score_lookup = ranked.select(
        "behaviour", "score", "main_reason", (F.col("more_unusual") + 1).alias("rank")
    )
    return skew_join(signals, score_lookup, ["behaviour"]).drop("behaviour")
