"""Expressions for monetary amounts. Amounts are doubles, so sums are rounded to cents before comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_rounded_to_cents(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group and round to cents, returning 0 if there are none."""
    return round_to_cents(sum_or_zero(amount))


def net_revenue() -> Column:
    """Return the net revenue of an order line. The discount is an amount for the whole line, not a rate."""
    return F.col("quantity") * F.col("price_per_unit") - F.col("discount")
