"""Test the models for accuracy on held-out data, leakage of future data and handling of edge cases."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import defaults
from tallyhouse.crosscheck import prepend_cleaning_ctes
from tallyhouse.functions.dates import midnight_utc, utc_day
from tallyhouse.plans.payments.anomalies import SIGNALS
from tallyhouse.plans.payments.queries import suspicious_payment_scores
from tallyhouse.plans.predictions import queries
from tallyhouse.plans.predictions.customers import predict_churn, predict_spend
from tallyhouse.plans.predictions.demand import forecast_daily_orders
from tallyhouse.plans.predictions.late_payments import predict_late_payment
from tallyhouse.plans.predictions.learning import LARGEST_FINITE, log_scale
from tallyhouse.sources.exports import Exports
from tests.builders import frame, item, order, payment
from tests.comparison import assert_matches_sql, assert_rows, connect, collect_rows


@pytest.fixture
def year_of_trade(data_dir):
    return f"{data_dir}/sf0.01"


def table(df):
    return df.toArrow().to_pandas()


def run_reference_sql(folder, statement):
    result = connect(folder).sql(prepend_cleaning_ctes(statement))
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_late_payment_risk_meets_auc_threshold_and_is_calibrated(spark, year_of_trade):
    result = table(queries.late_payment_risk(spark, year_of_trade))
    assert roc_auc(result.is_late, result.risk) >= 0.68
    assert result.risk.mean() == pytest.approx(result.is_late.mean(), abs=0.05)


def test_abuse_model_outperforms_anomaly_score_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    result = table(
        queries.payment_abuse_risk(spark, folder).join(
            suspicious_payment_scores(spark, folder), "order_id"
        )
    )
    model_auc, anomaly_auc = (
        roc_auc(result.found_abusive, result[name]) for name in ("risk", "score")
    )
    assert model_auc > anomaly_auc > 0.7
    assert result.risk.mean() == pytest.approx(result.found_abusive.mean(), rel=0.25)


def test_abuse_label_uses_latest_verdict_ignoring_case(spark, exports):
    reviews = [
        *[
            (1, "reopened", "2025-09-05", "cleared"),
            (2, "reopened", "2025-09-09", " ABUSIVE"),
        ],
        *[
            (3, "cleared", "2025-09-05", "abusive"),
            (4, "cleared", "2025-09-09", "cleared"),
        ],
        (5, "cleared", None, "abusive"),
    ]
    expected = {"reopened": True, "cleared": False, "unseen": False}
    folder = exports(
        orders=map(order, expected),
        payments=map(payment, expected, expected),
        payment_reviews=reviews,
    )
    assert_rows(
        queries.payment_abuse_risk(spark, folder).drop("risk"), expected.items()
    )


def test_churn_risk_meets_auc_threshold(spark, year_of_trade):
    result = table(queries.customer_churn_risk(spark, year_of_trade))
    assert roc_auc(result.churned, result.risk) >= 0.65


def test_spend_forecast_tracks_actual_ranking_and_total(spark, year_of_trade):
    result = table(queries.customer_spend_forecast(spark, year_of_trade))
    assert result.actual_spend.rank().corr(result.predicted_spend.rank()) >= 0.4
    assert 0.5 <= result.predicted_spend.sum() / result.actual_spend.sum() <= 2


def test_segments_are_compact_and_numbered_by_spend(spark, year_of_trade):
    result = table(queries.customer_segments(spark, year_of_trade))
    features = np.log1p(result[["recency_days", "frequency", "monetary"]].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_order_forecast_outperforms_trailing_mean_baseline(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    result = table(queries.daily_order_forecast(spark, folder))
    recent = run_reference_sql(
        folder,
        "SELECT channel FROM clean_orders WHERE order_date BETWEEN '2025-08-06' AND '2025-09-02'",
    )
    baseline = result.channel.map(recent.channel.value_counts() / 28).fillna(0)
    baseline_error = (baseline - result.actual_orders).abs().sum()
    assert (
        result.predicted_orders - result.actual_orders
    ).abs().sum() <= 0.7 * baseline_error


def test_recommendations_outperform_popularity_baseline(spark, year_of_trade):
    result = table(queries.product_recommendations(spark, year_of_trade))
    purchases_sql = "SELECT DISTINCT customer_id, product_id FROM facts WHERE product_id IS NOT NULL AND order_date"
    train, holdout = (
        run_reference_sql(year_of_trade, f"{purchases_sql} {op} '2025-08-01'")
        for op in ("<", ">=")
    )
    buyer_counts = train.product_id.value_counts()
    bestsellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = [
        (customer_id, product)
        for customer_id, purchased in train.groupby("customer_id")
        .product_id.agg(set)
        .items()
        for product in [product for product in bestsellers if product not in purchased][
            :10
        ]
    ]
    assert len(result.merge(holdout)) >= 1.2 * len(
        pd.DataFrame(baseline, columns=holdout.columns).merge(holdout)
    )


def test_recommendations_exclude_past_purchases_and_fill_available_ranks(
    spark, awkward_exports
):
    result = table(queries.product_recommendations(spark, awkward_exports))
    train = run_reference_sql(
        awkward_exports,
        "SELECT * FROM facts WHERE product_id IS NOT NULL AND order_date < '2025-08-01'",
    )
    assert set(result.customer_id) <= set(train.customer_id)
    for customer_id, purchased in train.groupby("customer_id").product_id:
        recommended = result[result.customer_id == customer_id]
        candidates = set(train.product_id) - set(purchased)
        assert sorted(recommended["rank"]) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert (
            recommended.product_id.is_unique
            and set(recommended.product_id) <= candidates
        )


def test_category_prediction_meets_accuracy_threshold(spark, year_of_trade):
    result = table(queries.product_category_prediction(spark, year_of_trade))
    labelled = result.dropna(subset="known_category")
    assert (labelled.predicted_category == labelled.known_category).mean() >= 0.65
    assert set(result.predicted_category) <= set(labelled.known_category)


@pytest.mark.parametrize(
    "products",
    [
        [("red kettle", "Kitchen", "Kitchen")] * 3
        + [("RED kettle", "Toys", "Kitchen"), ("?!", None, "Kitchen")],
        [
            ("kettle", "Kitchen", "Toys"),
            ("kite", "Toys", "Kitchen"),
            ("kite", None, "Toys"),
        ],
        [("kettle", "Kitchen", None), ("kite", None, "Kitchen")],
        [("kettle", None, None)],
    ],
)
def test_category_prediction_does_not_leak_own_label(spark, exports, products):
    items = [
        item(f"I{i}", "O1", f"P{i}", product_name=name, category=known_category)
        for i, (name, known_category, _) in enumerate(products)
    ]
    assert_rows(
        queries.product_category_prediction(spark, exports(order_items=items)).drop(
            "product_id"
        ),
        products,
    )


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [(predict_churn, "churned"), (predict_spend, "actual_spend")],
)
def test_orders_after_cutoff_do_not_leak_into_customer_predictions(
    spark, sample_exports, predict, outcome
):
    orders_df = Exports(spark, sample_exports).orders()
    cutoff = defaults.CUSTOMER_CUTOFF
    expected_df = predict(
        orders_df.where(utc_day("order_date") <= cutoff), cutoff
    ).drop(outcome)
    assert dict(predict(orders_df, cutoff).drop(outcome).collect()) == pytest.approx(
        dict(expected_df.collect())
    )


def test_orders_in_forecast_horizon_do_not_leak_into_forecast(spark, sample_exports):
    orders_df = Exports(spark, sample_exports).orders()
    cutoff = defaults.DEMAND_CUTOFF
    expected_df = forecast_daily_orders(
        orders_df.where(utc_day("order_date") < cutoff), cutoff
    )
    assert_rows(
        forecast_daily_orders(orders_df, cutoff).drop("actual_orders"),
        collect_rows(expected_df.drop("actual_orders")),
    )


def test_payments_on_or_after_order_date_do_not_leak_into_late_payment_risk(
    spark, sample_exports
):
    source = Exports(spark, sample_exports)
    cutoff = defaults.RECOMMENDATION_CUTOFF
    orders_df = source.orders().where(utc_day("order_date") <= cutoff)
    payments_df = source.payments()
    paid_on = utc_day("payment_date")
    delayed_df = payments_df.withColumn(
        "payment_date",
        midnight_utc(paid_on + F.when(paid_on >= cutoff, 9).otherwise(0)),
    )
    risks = [
        dict(
            predict_late_payment(orders_df, variant_df, defaults.PAYMENT_CUTOFF)
            .drop("is_late")
            .collect()
        )
        for variant_df in (payments_df, delayed_df)
    ]
    assert risks[0] and risks[0] == pytest.approx(risks[1])


# Query name -> (prediction column, validity predicate, reference SQL for the remaining columns).
DETERMINISTIC_CHECKS = {
    "late_payment_risk": (
        "risk",
        "risk BETWEEN 0 AND 1",
        """SELECT order_id, min(payment_date) - order_date > 2 AS is_late
           FROM clean_orders JOIN clean_payments USING (order_id)
           WHERE order_date >= '2025-07-01' AND payment_date IS NOT NULL GROUP BY order_id, order_date""",
    ),
    "customer_churn_risk": (
        "risk",
        "risk BETWEEN 0 AND 1",
        """SELECT customer_id, NOT bool_or(order_date BETWEEN '2025-07-03' AND '2025-09-30') AS churned
           FROM dated_orders GROUP BY 1 HAVING bool_or(order_date BETWEEN '2025-04-03' AND '2025-07-02')""",
    ),
    "customer_spend_forecast": (
        "predicted_spend",
        f"predicted_spend BETWEEN 0 AND {LARGEST_FINITE}",
        """SELECT customer_id,
                  coalesce(sum(total_amount) FILTER (order_date BETWEEN '2025-07-03' AND '2025-09-30'), 0)
                      AS actual_spend
           FROM dated_orders GROUP BY 1 HAVING min(order_date) <= '2025-07-02'""",
    ),
    "customer_segments": (
        "segment",
        "segment BETWEEN 0 AND 4",
        """SELECT customer_id, CAST(DATE '2025-09-30' - max(order_date) AS INTEGER) AS recency_days,
                  count(*) AS frequency, sum(total_amount) AS monetary
           FROM dated_orders WHERE order_date <= '2025-09-30' GROUP BY 1""",
    ),
    "daily_order_forecast": (
        "predicted_orders",
        "predicted_orders BETWEEN 0 AND 1e300",
        """SELECT channel, forecast_date, count(*) FILTER (order_date = forecast_date) AS actual_orders
           FROM (SELECT *, DATE '2025-09-03' + CAST(unnest(range(28)) AS INTEGER) AS forecast_date FROM clean_orders)
           WHERE channel IS NOT NULL GROUP BY 1, 2 HAVING min(order_date) < '2025-09-03'""",
    ),
    "product_category_prediction": (
        "predicted_category",
        "predicted_category IN ('Toys', 'Bath, Body')",
        """SELECT product_id, first(product_name ORDER BY same_name DESC, product_name) AS product_name,
                  first(category ORDER BY same_category DESC, category) AS known_category
           FROM (SELECT *, count(product_name) OVER (PARTITION BY product_id, product_name) AS same_name,
                        count(category) OVER (PARTITION BY product_id, category) AS same_category FROM clean_items)
           WHERE product_id IS NOT NULL GROUP BY 1 HAVING max(same_name) > 0""",
    ),
}


@pytest.mark.parametrize("name", DETERMINISTIC_CHECKS)
def test_edge_case_rows_get_valid_predictions_and_correct_labels(
    spark, awkward_exports, name
):
    prediction_col, validity_expr, statement = DETERMINISTIC_CHECKS[name]
    result_df = getattr(queries, name)(spark, awkward_exports)
    assert_rows(result_df.selectExpr(validity_expr).distinct(), [(True,)])
    assert_matches_sql(
        result_df.drop(prediction_col),
        prepend_cleaning_ctes(statement),
        awkward_exports,
    )


@pytest.mark.parametrize(
    "amounts", [[10.0], [10.0, np.inf, np.nan, 1e308, 1e308]], ids=["one", "unbounded"]
)
@pytest.mark.parametrize("name", list(DETERMINISTIC_CHECKS)[:4])
def test_minimal_data_produces_valid_predictions(spark, exports, name, amounts):
    dates = ("2025-03-01", "2025-07-01")
    specs = [
        (f"C{min(i, 3)}", date, amount)
        for i, amount in enumerate(amounts)
        for date in dates
    ]
    orders = [
        order(f"O{i}", customer, date, total_amount=amount)
        for i, (customer, date, amount) in enumerate(specs)
    ]
    payments = [
        payment(f"Y{i}", f"O{i}", date[:-1] + str(1 + i % 5))
        for i, (_, date, _) in enumerate(specs)
    ]
    result_df = getattr(queries, name)(spark, exports(orders=orders, payments=payments))
    assert_rows(
        result_df.selectExpr(DETERMINISTIC_CHECKS[name][1]).distinct(), [(True,)]
    )


def test_finite_outlier_amount_affects_only_its_own_customer(spark, exports):
    amounts = {"small": 10.0, "huge": 1e20}
    orders = [
        order(customer, customer, "2025-07-01", total_amount=amount)
        for customer, amount in amounts.items()
    ]
    result_df = queries.customer_spend_forecast(spark, exports(orders=orders)).drop(
        "actual_spend"
    )
    assert_rows(
        result_df, [(customer, amount / 2) for customer, amount in amounts.items()]
    )


def test_only_non_finite_amounts_are_clamped(spark):
    df = frame(spark, "amount double", zip([0.0, 1e30, 1e300, np.inf, np.nan]))
    assert_rows(
        df.select(log_scale("amount")),
        zip(np.log1p([0, 1e30, 1e300, *[LARGEST_FINITE] * 2]).tolist()),
    )


def test_oldest_week_contributes_to_order_forecast(spark, exports):
    def forecast_thursday(*extra_dates):
        wednesdays = [
            defaults.DEMAND_CUTOFF - timedelta(weeks=weeks_ago)
            for weeks_ago in range(1, 9)
        ]
        folder = exports(
            orders=[
                order(f"O{i}", on=date)
                for i, date in enumerate([*wednesdays, *extra_dates])
            ]
        )
        forecast_df = queries.daily_order_forecast(spark, folder)
        return (
            forecast_df.where("forecast_date = '2025-09-04'").first().predicted_orders
        )

    assert forecast_thursday() == 0 < forecast_thursday("2024-09-05") < 0.1


def test_anomalous_payments_rank_first_and_report_main_reason(spark, exports):
    normal_ids = [f"O{i}" for i in range(30)]
    payments = [
        *(payment(f"Y-{key}", key) for key in (*normal_ids, "hopping")),
        *(
            payment(
                f"Y{n}",
                "hopping",
                payment_method=f"method {n}",
                payment_status="failed",
            )
            for n in range(4)
        ),
        payment("Y-over", "overpaid", amount=1000.0),
        payment("Y-early", "early", on="2025-08-01"),
    ]
    folder = exports(
        orders=[*map(order, [*normal_ids, "hopping", "overpaid", "early", "unpaid"])],
        payments=payments,
    )
    result_df = suspicious_payment_scores(spark, folder).select(
        "order_id", "rank", "main_reason"
    )
    anomalies = [
        ("hopping", 1, "methods"),
        ("overpaid", 2, "amount_gap"),
        ("early", 2, "days_early"),
    ]
    assert_rows(result_df, [*anomalies, *((key, 4, None) for key in normal_ids)])


def test_payment_scores_sum_negative_log_tail_probabilities_of_signals(
    spark, awkward_exports
):
    result = table(suspicious_payment_scores(spark, awkward_exports))
    tail_counts = result[list(SIGNALS)].rank(ascending=False, method="max")
    assert list(result.score) == pytest.approx(
        list(np.log(len(result) / tail_counts).sum(axis=1)), abs=1e-4
    )
    assert list(result["rank"]) == list(
        result.score.rank(ascending=False, method="min")
    )
