"""Readers for a source's order facts, in full or only the purchase columns. Stored facts are reused if available."""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.daily.curated import read_curated
from tallyhouse.plans.daily.facts import build_order_facts, join_orders_to_customers
from tallyhouse.sources.exports import Exports
from tallyhouse.tables import ORDER_ITEMS

_PURCHASE_COLUMNS = ("order_date", "order_id", "customer_id", "product_id")


def read_facts(exports: Exports) -> DataFrame:
    if exports.stored_zones:
        return read_curated(exports.spark, exports.stored_zones, "order_facts")
    return build_order_facts(
        exports.order_items(), exports.orders(), exports.customers()
    )


def read_purchases(exports: Exports) -> DataFrame:
    """Return the date, order, customer and product of each fact, without reading line item names or prices."""
    if exports.stored_zones:
        return read_facts(exports).select(*_PURCHASE_COLUMNS)
    orders = join_orders_to_customers(exports.orders(), exports.customers())
    lines = exports.cleaned(ORDER_ITEMS, through="product_id")
    return skew_join(lines, orders, ["order_id"]).select(*_PURCHASE_COLUMNS)
