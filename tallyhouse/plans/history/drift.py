"""Measure drift in a new customer snapshot to catch a broken export before it is merged into history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import all_not_null
from tallyhouse.functions.text import normalize_text
from tallyhouse.plans.history.dimension import TRACKED_COLUMNS


def _change_type(column_name: str) -> Column:
    old = F.col("old")[column_name]
    new = F.col("new")[column_name]
    return (
        F.when(~all_not_null("old", "new") | old.eqNullSafe(new), None)
        .when(old.isNull(), "filled")
        .when(new.isNull(), "emptied")
        .when(
            normalize_text(old.cast("string")) == normalize_text(new.cast("string")),
            "respelled",
        )
        .otherwise("changed")
    )


def count_snapshot_changes(
    old_customers: DataFrame, new_customers: DataFrame
) -> DataFrame:
    """Compare two processed customer tables and count customers by column and change type.

    A ``customer_id`` is ``added`` or ``missing``. A value is ``filled`` (was null), ``emptied`` (now null),
    ``respelled`` (differs only in case or surrounding spaces) or ``changed``.
    """
    old, new = (
        df.where(all_not_null("customer_id")).select(
            "customer_id", F.struct(*TRACKED_COLUMNS).alias(side)
        )
        for side, df in (("old", old_customers), ("new", new_customers))
    )
    key_change = F.when(F.isnull("old"), "added").when(F.isnull("new"), "missing")
    return (
        old.join(new, "customer_id", "full")
        .select(
            key_change.alias("customer_id"),
            *(_change_type(name).alias(name) for name in TRACKED_COLUMNS)
        )
        .unpivot([], None, "column_name", "change")
        .where(all_not_null("change"))
        .groupBy("column_name", "change")
        .agg(F.count("*").alias("customers"))
    )
