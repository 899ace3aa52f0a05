"""Order facts: one row per order line, with its order, customer and net revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import net_revenue, sum_rounded_to_cents
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.sieve import Sieve
from tallyhouse.tables import DATE, DOUBLE, INT, LONG, STRING, columns, extend_schema

ORDER_FACTS_SCHEMA = columns(
    order_date=DATE,
    order_id=STRING,
    order_item_id=STRING,
    customer_id=STRING,
    customer_name=STRING,
    region=STRING,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    quantity=INT,
    price_per_unit=DOUBLE,
    discount=DOUBLE,
    net_revenue=DOUBLE,
    channel=STRING,
)
PAID_ORDER_FACTS_SCHEMA = extend_schema(
    ORDER_FACTS_SCHEMA, paid_amount=DOUBLE, payment_count=LONG, last_payment_date=DATE
)


def join_orders_to_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to customers, adding ``customer_name`` and ``region``, with ``order_date`` as a date."""
    customer_dim = customers.select(
        "customer_id", F.col("full_name").alias("customer_name"), "region"
    )
    return skew_join(
        orders.withColumn("order_date", utc_day("order_date")),
        customer_dim,
        ["customer_id"],
    )


def prefilter_by_orders(orders: DataFrame, df: DataFrame) -> DataFrame:
    """Prefilter lines or payments to reduce the shuffle when joining to a few orders. False positives may remain."""
    return Sieve.of(orders, ["order_id"]).candidates(df, ["order_id"])


def join_lines_to_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join order lines to their orders and add ``net_revenue``.

    Full builds join all other tables to the orders first, so that the order lines, by far the largest table,
    are joined only once.
    """
    return skew_join(items, orders, ["order_id"]).withColumn(
        "net_revenue", net_revenue()
    )


def build_order_facts(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build facts for order lines with a matching order and customer, regardless of order status or payments."""
    return join_lines_to_orders(
        items, join_orders_to_customers(orders, customers)
    ).select(*ORDER_FACTS_SCHEMA.names)


def build_paid_order_facts(
    items: DataFrame, orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build order facts with the order-level payment totals repeated on each order line."""
    payment_totals = payments.groupBy("order_id").agg(
        sum_rounded_to_cents("amount").alias("paid_amount"),
        F.count("*").alias("payment_count"),
        utc_day(F.max("payment_date")).alias("last_payment_date"),
    )
    enriched_orders = orders.join(payment_totals, "order_id", "left").withColumns(
        {
            "paid_amount": F.zeroifnull("paid_amount"),
            "payment_count": F.zeroifnull("payment_count"),
        }
    )
    return join_lines_to_orders(
        items, join_orders_to_customers(enriched_orders, customers)
    ).select(*PAID_ORDER_FACTS_SCHEMA.names)
