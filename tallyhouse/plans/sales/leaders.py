"""Top customers and products by revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import round_to_cents, net_revenue
from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.top import top_ranked_per_group


def revenue_per_customer(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sum net revenue per customer, matching the order facts without building the fact table.

    Pre-aggregating makes both joins one-to-one, which avoids key skew and repeating customer names on every line.
    """
    order_revenue = items.groupBy("order_id").agg(
        F.sum(net_revenue()).alias("net_revenue")
    )
    customer_revenue = (
        orders.join(order_revenue, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    return customer_revenue.join(customers, "customer_id").select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        "region",
        "net_revenue",
    )


def top_customers(facts: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top customers by revenue in each region, including ties. ``facts`` may be pre-aggregated."""
    totals = facts.groupBy("customer_id", "customer_name", "region").agg(
        round_to_cents(F.sum("net_revenue")).alias("total_revenue")
    )
    return top_ranked_per_group(
        totals, ["region"], [F.desc_nulls_last("total_revenue")], limit
    )


def top_products(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue per category, including ties. Uses the category on each order line."""
    totals = (
        facts.where(all_not_null("product_id", "net_revenue"))
        .groupBy("category", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
            round_to_cents(F.sum("net_revenue")).alias("revenue"),
        )
    )
    return top_ranked_per_group(totals, ["category"], [F.desc("revenue")], limit)
