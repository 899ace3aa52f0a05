"""Order return rates per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.joins import skew_join

# The statuses of orders that reached the customer. They are matched exactly.
KEPT_STATUS = "delivered"
RETURNED_STATUS = "returned"

# The standard normal quantile for a 95% confidence interval.
_Z_SCORE = 1.96


def return_rates(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each product's return rate among the orders that reached the customer.

    ``rate_at_least`` is the lower bound of the Wilson score interval. Sort by it so that a product with one
    order and one return does not outrank one that is returned consistently.
    """
    fulfilled_orders = orders.where(
        F.col("status").isin(KEPT_STATUS, RETURNED_STATUS)
    ).select("order_id", "status")
    order_products = (
        items.where(all_not_null("product_id"))
        .select("order_id", "product_id")
        .distinct()
    )
    counts = (
        skew_join(order_products, fulfilled_orders, ["order_id"])
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("status") == RETURNED_STATUS).alias("returned"),
        )
    )
    total = F.col("order_count")
    returned = F.col("returned")
    margin = _Z_SCORE * F.sqrt(returned * (1 - returned / total) + _Z_SCORE**2 / 4)
    lower_bound = F.greatest(
        (returned + _Z_SCORE**2 / 2 - margin) / (total + _Z_SCORE**2), F.lit(0.0)
    )
    return counts.withColumns(
        {"return_rate": returned / total, "rate_at_least": lower_bound}
    )
