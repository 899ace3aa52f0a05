"""Report tests on small synthetic datasets, with hand-calculated expected results."""

import math

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.plans.products.bought_together import bundle_candidates
from tallyhouse.tables import TABLES
from tests.builders import customer, day, file_lines, item, order, payment
from tests.comparison import assert_rows

JULY, AUGUST, SEPTEMBER = (day(f"2025-0{month}-01") for month in (7, 8, 9))


@pytest.fixture
def report(spark, exports):
    """Run a query on the given tables. Customers default to C1 (North) and C2 (South)."""

    def run_query(name, dates=None, **tables):
        export_dir = exports(
            **{"customers": [customer("C1"), customer("C2", region="South")], **tables}
        )
        return QUERIES[name](spark, export_dir, **(dates or {}))

    return run_query


def make_orders(*specs):
    """Build orders with sequential IDs from (customer_id, order_date, amount) tuples."""
    return [
        order(f"O{i}", customer_id, date, total_amount=float(amount))
        for i, (customer_id, date, amount) in enumerate(specs, 1)
    ]


def test_order_facts_with_payments(report):
    payments = [
        payment("Y1", on="2025-09-02", amount=12.5),
        payment("Y2", on="2025-09-05", amount=-2.0),
        payment("Y3", on=None, amount=None),
        payment("Y4", on="2025-09-09", payment_status="failed"),
    ]
    items = [item("I1"), item("I2", quantity=3, discount=1.0), item("I3", "O2")]
    result = report(
        "order_facts_with_payments",
        orders=[order("O1"), order("O2")],
        order_items=items,
        payments=payments,
    )
    payment_summary = 10.5, 3, day("2025-09-05")
    assert_rows(
        result.select(
            "order_item_id",
            "net_revenue",
            "paid_amount",
            "payment_count",
            "last_payment_date",
        ),
        [
            ("I1", 10.0, *payment_summary),
            ("I2", 29.0, *payment_summary),
            ("I3", 10.0, 0.0, 0, None),
        ],
    )


DIRTY_PAYMENTS = [
    *[payment("Y1")] * 3,
    *[payment(None, on=None)] * 2,
    payment("Y2", amount=0.0),
    payment("Y3", amount=None, payment_status=None),
    payment("Y4", payment_status="FAILED"),
]


@pytest.mark.parametrize(
    ("name", "violations", "rows"),
    [
        ("raw_quality_report", (2, 2, 2, 2, 1), 8),
        ("processed_zone_audit", (1, 0, 1, 1, 0), 4),
    ],
)
def test_violations_before_and_after_cleaning(report, name, violations, rows):
    result = report(name, payments=DIRTY_PAYMENTS)
    checks = (
        "null_key",
        "duplicate_key",
        "invalid_date",
        "invalid_amount",
        "invalid_status",
    )
    assert_rows(
        result.where("table_name = 'payments'"),
        [("payments", *row, rows) for row in zip(checks, violations)],
    )
    assert_rows(result.groupBy("table_name").count(), zip(TABLES, (3, 3, 4, 3, 5)))


SCHEMA_DRIFT_LINES = [
    *file_lines(
        "payments/a.csv",
        "amount,payment_id,amount,note",
        '1.50,"Y,1",9,é😀',
        " ",
        "1e3,Y2",
    ),
    *file_lines("payments/b.csv", "payment_id"),
    *file_lines("payments/c.csv", "Y3,O1", first_line=2),
]


def test_csv_payments_load_by_header(report):
    result = report("csv_payments_load_by_header", landing_lines=SCHEMA_DRIFT_LINES)
    assert_rows(
        result.select("payment_id", "order_id", "amount"),
        [("Y,1", None, 1.5), ("Y2", None, None), (None,) * 3],
    )


def test_csv_text_profile(report):
    expected = [
        ("amount", 1, 2, 2, 4),
        ("payment_id", 2, 2, 2, 3),
        ("note", 1, 2, 1, 2),
    ]
    assert_rows(
        report("csv_text_profile", landing_lines=SCHEMA_DRIFT_LINES).drop("folder"),
        expected,
    )


def test_duplicate_key_conflicts(report):
    orders = [
        *[order("O1"), order("O2")] * 2,
        order("O1", channel="Web", currency=None),
        order(None),
        order(None, "C2"),
    ]
    assert_rows(
        report("duplicate_key_conflicts", orders=orders),
        [("orders", "O1", 3, 2, "channel,currency")],
    )


def test_orphan_records(report):
    orders = [
        order("O1", "gone"),
        order("O2", "gone", total_amount=0.0),
        order("O3", None),
    ]
    result = report(
        "orphan_records",
        orders=orders,
        order_items=[item("I1"), item("I2", "O2")],
        payments=[payment("Y1", "O9")],
    )
    orphan_orders = [
        ("orders", "O1", "gone", "parent_missing"),
        ("orders", "O3", None, "null_reference"),
    ]
    assert_rows(
        result,
        [
            *orphan_orders,
            ("order_items", "I2", "O2", "parent_filtered"),
            ("payments", "Y1", "O9", "parent_missing"),
        ],
    )


def test_order_total_mismatches(report):
    items = [
        item("I1"),
        item("I2", "O2", discount=0.01),
        item("I3", "O3"),
        item("I4", "O3", quantity=None),
    ]
    result = report(
        "order_total_mismatches",
        orders=[order(f"O{n}") for n in range(1, 5)],
        order_items=items,
    )
    expected = [
        ("O2", 1, 9.99, 0.01, "amount_differs"),
        ("O3", 2, 10.0, 0.0, "incomplete_lines"),
        ("O4", 0, 0.0, 10.0, "no_lines"),
    ]
    assert_rows(result.drop("total_amount"), expected)


def test_order_amount_outliers(report):
    """With eight amounts, Q1 and Q3 are the second and sixth values, so the upper IQR fence is 6 + 3 * (6 - 2)."""
    orders = make_orders(
        *(("C1", SEPTEMBER, amount) for amount in (1, 2, 3, 4, 5, 6, 18, 19)),
        ("C1", AUGUST, 99),
    )
    assert_rows(
        report("order_amount_outliers", orders=orders),
        [("O8", "web", SEPTEMBER, 19.0, 18.0)],
    )


def test_order_audit_sample(report):
    """The SHA-256 digests of a, b and c begin with ca97, 3e23 and 2e7d."""
    result = report(
        "order_audit_sample",
        orders=[*map(order, ["a", "b", "c", None]), order("d", on=None)],
    )
    assert_rows(
        result,
        [("c", SEPTEMBER, "web", 10.0, 3, 3.0), ("d", None, "web", 10.0, 1, 1.0)],
    )
    assert_rows(
        report(
            "order_audit_sample", orders=[order(f"O{n}") for n in range(101)]
        ).select("weight"),
        [(50.5,)] * 2,
    )


def test_customer_snapshot_changes(report):
    snapshot = [
        customer(
            "C1",
            full_name=" ANN TEST",
            email="a@example.com",
            signup_date=None,
            region="West",
        ),
        customer("C3"),
    ]
    changes = {
        "full_name": "respelled",
        "email": "filled",
        "signup_date": "emptied",
        "region": "changed",
    }
    expected = [*changes.items(), ("customer_id", "added"), ("customer_id", "missing")]
    assert_rows(
        report("customer_snapshot_changes", customer_snapshot=snapshot),
        [(*row, 1) for row in expected],
    )


CUSTOMER_UPDATE_ROWS = [
    customer("C1", region=region, changed_at=f"2025-{changed_at}")
    for region, timestamps in {
        "North": ("08-01 23:59:59", "08-05", "09-02"),
        None: ("09-01", "09-03"),
    }.items()
    for changed_at in timestamps
]


def test_orders_with_historic_region(report):
    orders = make_orders(
        ("C1", "2025-07-31", 1),
        ("C1", AUGUST, 1),
        ("C1", SEPTEMBER, 1),
        ("C1", None, 1),
    )
    result = report(
        "orders_with_historic_region",
        orders=orders,
        customer_updates=CUSTOMER_UPDATE_ROWS,
    )
    expected = [
        ("O1", None, False),
        ("O2", "North", True),
        ("O3", None, True),
        ("O4", None, False),
    ]
    assert_rows(result.select("order_id", "region_at_order", "has_version"), expected)


def test_customer_region_moves(report):
    expected = [(SEPTEMBER, "North", None, 2, 1), (SEPTEMBER, None, "North", 1, 1)]
    assert_rows(
        report("customer_region_moves", customer_updates=CUSTOMER_UPDATE_ROWS), expected
    )


ORDER_UPDATE_ROWS = [
    order(
        "O1",
        status=status,
        updated_at=f"2025-10-01 {updated_at}",
        received_at=f"2025-10-{received_at}",
    )
    for status, updated_at, received_at in [
        *[("placed", "00:00:00", "02 00:00:01")] * 2,
        ("placed", "01:00:00", "02 01:00:00"),
        ("shipped", "04:30:00", "01 04:30:10"),
    ]
]


def test_order_update_lateness(report):
    expected = [(day("2025-10-01"), 1, 0, 0, 10), (day("2025-10-02"), 2, 1, 2, 86401)]
    assert_rows(
        report("order_update_lateness", order_updates=ORDER_UPDATE_ROWS), expected
    )


def test_order_status_transitions(report):
    assert_rows(
        report("order_status_transitions", order_updates=ORDER_UPDATE_ROWS),
        [("placed", "shipped", 1, 1, 4.5)],
    )


def test_receivables_aging(report):
    """The orders are 2, 3, 30, 31, 90 and 91 days old, and one is future-dated."""
    order_dates = "09-28", "09-27", "08-31", "08-30", "07-02", "07-01", "10-01"
    orders = make_orders(
        *(("C1", f"2025-{date}", 2**i) for i, date in enumerate(order_dates))
    )
    orders += [order("overpaid"), order("called off", status="cancelled")]
    payments = [
        payment("Y1", "O6", amount=2.0),
        payment("Y2", "O1", "2025-10-01"),
        payment("Y3", "overpaid", amount=99.0),
    ]
    assert_rows(
        report("receivables_aging", orders=orders, payments=payments),
        [("C1", 6, 1.0, 6.0, 24.0, 30.0)],
    )


def test_customer_account_ledger(report):
    orders = make_orders(("C1", JULY, 10), ("C1", SEPTEMBER, 5), ("C1", None, 99))
    payments = [
        payment("Y1", "O1", JULY, amount=4.0),
        payment("Y2", "O3", AUGUST, amount=7.0),
    ]
    expected = [
        (JULY, 10.0, 4.0, 6.0),
        (AUGUST, 0.0, 7.0, -1.0),
        (SEPTEMBER, 5.0, 0.0, 4.0),
    ]
    assert_rows(
        report("customer_account_ledger", orders=orders, payments=payments).drop(
            "customer_id"
        ),
        expected,
    )


def test_duplicate_charges(report):
    payments = [
        payment(f"Y{i}", on=f"2025-09-0{day_of_month}")
        for i, day_of_month in enumerate((1, 1, 2, 4), 1)
    ]
    result = report(
        "duplicate_charges",
        payments=[
            *payments,
            payment("Y5", amount=9.0),
            payment("Y6", payment_method=None),
        ],
    )
    assert_rows(
        result.select("payment_id", "previous_payment_id"), [("Y2", "Y1"), ("Y3", "Y2")]
    )


def test_payment_failure_recovery(report):
    payments = [
        payment("Y1", payment_status="failed"),
        payment("Y2", payment_method="cash"),
        payment("Y3", on="2025-09-02", payment_status="cancelled"),
        *(payment(key, on="2025-09-03", payment_status=None) for key in ("Y4", "Y5")),
    ]
    expected = [
        (SEPTEMBER, "card", 4, 2, 1, 0.5, 0.5),
        (SEPTEMBER, "cash", 1, 0, 0, 0.0, None),
    ]
    assert_rows(report("payment_failure_recovery", payments=payments), expected)


def test_payment_delay_by_segment(report):
    payments = [
        payment(date, on=f"2025-{date}")
        for date in ("08-31", "09-03", "09-04", "09-21")
    ]
    result = report("payment_delay_by_segment", orders=[order("O1")], payments=payments)
    assert_rows(result, [("North", "web", "card", 4, 0.5, 2, 20)])


def test_top_products_by_category(report):
    prices = [*range(20, 11, -1), 5, 5, 4]
    items = [
        item(f"I{i}", "O1", f"P{i}", price_per_unit=float(price))
        for i, price in enumerate(prices)
    ]
    result = report(
        "top_products_by_category",
        orders=[order("O1")],
        order_items=[*items, item("X", category=None, quantity=-2)],
    )
    tied_for_tenth = [("Kitchen", product, 1, 1, 5.0, 10) for product in ("P9", "P10")]
    assert_rows(
        result.where("revenue < 12"), [*tied_for_tenth, (None, "P1", -2, 1, -20.0, 1)]
    )
    assert result.count() == 12


def test_month_category_report(report):
    orders = make_orders(
        ("C1", SEPTEMBER, 1), ("C1", "2025-09-30", 1), ("C1", "2025-08-31", 1)
    )
    items = [
        item("I1", quantity=2, discount=0.5),
        item("I2", price_per_unit=None),
        item("I3", "O2"),
        item("I4", "O3"),
    ]
    assert_rows(
        report("month_category_report", orders=orders, order_items=items),
        [("North", "Kitchen", 3, 2, 4, 0.5, 29.5)],
    )


def test_sales_subtotals(report):
    result = report(
        "sales_subtotals",
        orders=make_orders(
            ("C1", AUGUST, 1), ("C1", None, 2), ("C2", AUGUST, 4), ("X", JULY, 8)
        ),
    )
    by_month = [(3, AUGUST, None, 5.0, 2, 2), (3, None, None, 2.0, 1, 1)]
    by_region = [(5, None, "North", 3.0, 2, 1)]
    expected = [
        *by_month,
        *by_region,
        (5, None, "South", 4.0, 1, 1),
        (7, None, None, 7.0, 3, 2),
    ]
    assert_rows(result.where("rolled_up IN (3, 5, 7)").drop("channel"), expected)
    assert result.count() == 16


def test_rolling_sales_trend(report):
    orders = make_orders(
        ("C1", "2025-08-18", 1), ("C1", "2025-08-25", 2), ("C1", "2025-08-31", 4)
    )
    result = report(
        "rolling_sales_trend",
        {"first_day": day("2025-08-31"), "last_day": SEPTEMBER},
        orders=orders,
    )
    assert_rows(
        result,
        [
            ("North", day("2025-08-31"), 4.0, 6.0, 1.0, 7.0),
            ("North", SEPTEMBER, 0.0, 4.0, 2.0, 0.0),
        ],
    )


def test_category_monthly_growth(report):
    orders = make_orders(("C1", JULY, 1), ("C1", AUGUST, 1), ("C1", SEPTEMBER, 1))
    items = [
        item("I1"),
        item("I2", category="Toys", quantity=3),
        item("I3", "O2", quantity=2),
        item("I4", "O3", category="Toys"),
    ]
    july_rows = [
        (JULY, "Kitchen", 10.0, 0.25, None, None),
        (JULY, "Toys", 30.0, 0.75, None, None),
    ]
    later_rows = [
        (AUGUST, "Kitchen", 20.0, 1.0, 10.0, 1.0),
        (SEPTEMBER, "Toys", 10.0, 1.0, None, None),
    ]
    assert_rows(
        report("category_monthly_growth", orders=orders, order_items=items),
        july_rows + later_rows,
    )


# 2025-09-01 is a Monday.
CUSTOMER_ACTIVITY_ORDERS = make_orders(
    ("C1", "2025-08-31", 1),
    ("C1", SEPTEMBER, 2),
    ("C1", SEPTEMBER, 4),
    ("C1", "2025-09-07", 8),
    ("C2", "2025-09-02", 16),
)


def test_weekly_new_and_returning_buyers(report):
    expected = [(day("2025-08-25"), 1, 0, 1.0, 0.0), (SEPTEMBER, 1, 1, 16.0, 14.0)]
    assert_rows(
        report("weekly_new_and_returning_buyers", orders=CUSTOMER_ACTIVITY_ORDERS),
        expected,
    )


def test_customer_reorder_gaps(report):
    assert_rows(
        report("customer_reorder_gaps", orders=CUSTOMER_ACTIVITY_ORDERS),
        [("C1", 3, 3.5, 3.5, 6)],
    )
    assert_rows(
        report(
            "customer_reorder_gaps",
            orders=[*CUSTOMER_ACTIVITY_ORDERS, order("X", on="2025-09-09")],
        ),
        [("C1", 4, 3.0, 2.0, 6)],
    )


def test_cohort_retention(report):
    expected = [
        (AUGUST, 0, 2, 2, 1.0, 11.0),
        (AUGUST, 1, 2, 1, 0.5, 14.0),
        (SEPTEMBER, 0, 1, 1, 1.0, 16.0),
    ]
    assert_rows(
        report(
            "cohort_retention",
            orders=[*CUSTOMER_ACTIVITY_ORDERS, order("X", "C3", AUGUST)],
        ),
        expected,
    )


def test_signup_conversion(report):
    orders = make_orders(
        ("C1", "2024-12-31", 1),
        ("C2", "2025-01-01", 1),
        ("C3", "2025-01-31", 1),
        ("C4", "2025-02-01", 1),
    )
    result = report(
        "signup_conversion",
        customers=[customer(f"C{n}") for n in range(1, 6)],
        orders=[*orders, order("X", "C5", None)],
    )
    assert_rows(result, [(day("2025-01-01"), "North", 5, 1, 2, 1, 1)])


def test_customer_rfm_scores(report):
    expected = [
        ("C1", 23, 4, 15.0, 4, 4, 2),
        ("C2", 28, 1, 16.0, 2, 1, 4),
        ("C3", 60, 1, 10.0, 1, 1, 1),
    ]
    assert_rows(
        report(
            "customer_rfm_scores",
            orders=[*CUSTOMER_ACTIVITY_ORDERS, order("X", "C3", AUGUST)],
        ),
        expected,
    )


@pytest.mark.parametrize("unit", [1.0, 1e30, 2e307])
def test_customer_spend_concentration_with_any_finite_amounts(report, unit):
    spend_stats = {
        "A": (5, 1, 0.5),
        "B": (2, 2, 0.9),
        "C": (2, 2, 0.9),
        "D": (1, 4, 1.0),
    }
    result = report(
        "customer_spend_concentration",
        orders=make_orders(
            *((key, None, stats[0] * unit) for key, stats in spend_stats.items())
        ),
    )
    assert_rows(
        result,
        [
            (key, spend * unit, rank, share)
            for key, (spend, rank, share) in spend_stats.items()
        ],
    )


def test_category_price_elasticity(report):
    """Doubling the price reduces the quantity sold to a quarter, giving an elasticity of -2."""
    items = [
        item("I1", quantity=4),
        item("I2", price_per_unit=20.0),
        item("I3", "O1", "P2"),
        item("I4", category="Toys"),
    ]
    assert_rows(
        report("category_price_elasticity", order_items=items),
        [("Kitchen", 3, 2, -2.0), ("Toys", 1, 1, None)],
    )


def test_product_return_rates(report):
    """When all n orders are returned, the Wilson lower bound is n / (n + z * z)."""
    orders = [
        order(f"O{i}", status=status)
        for i, status in enumerate(("returned", "delivered", "placed"), 1)
    ]
    items = [
        item("I1"),
        item("I2"),
        item("I3", "O3"),
        item("I4", "O1", "P2"),
        item("I5", "O2", "P2"),
    ]
    p2_lower_bound = 0.5 - 1.96 / (2 * math.sqrt(2 + 1.96**2))
    result = report("product_return_rates", orders=orders, order_items=items)
    assert_rows(
        result,
        [("P1", 1, 1, 1.0, 1 / (1 + 1.96**2)), ("P2", 2, 1, 0.5, p2_lower_bound)],
    )


def test_frequent_itemsets_require_minimum_support(spark):
    """With 25,001 baskets and a minimum support of 1/5,000, six occurrences qualify and five do not."""
    basket_expr = "CASE WHEN id < 6 THEN array('a', 'b') WHEN id < 11 THEN array('c', 'd') ELSE array('bag') END"
    facts = spark.range(25_001).selectExpr(
        "id AS order_id", f"explode({basket_expr}) AS product_id"
    )
    assert_rows(bundle_candidates(facts), [("a,b", 2, 6, 6 / 25_001)])
