"""Erase the PII of closed accounts from the stored tables and produce an audit report. Sales figures are preserved."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.joins import BROADCAST_ROWS, lookup_join
from tallyhouse.plans.daily.alerts import ALERT_MESSAGES_SCHEMA, ALERT_TABLE
from tallyhouse.plans.daily.facts import ORDER_FACTS_SCHEMA
from tallyhouse.plans.history.dimension import CUSTOMER_DIMENSION_SCHEMA, HISTORY_TABLE
from tallyhouse.sources.parquet import (
    DATE_COLUMN,
    collect_distinct_dates,
    is_in_dates,
    read_table,
)
from tallyhouse.sources.rewrite import finish_rewrite, rewrite_table
from tallyhouse.sources.zones import Zones
from tallyhouse.tables import CUSTOMERS
from tallyhouse.workspace import materialize


@dataclass(frozen=True)
class PiiTable:
    """A stored table with PII. Erasure nulls its ``personal`` columns, or deletes the row if ``is_deleted`` is set."""

    zone: str
    table_name: str
    schema: StructType
    personal: tuple[str, ...]
    by_date: bool = False
    is_deleted: bool = False


PII_TABLES = (
    PiiTable(
        "processed",
        CUSTOMERS.name,
        CUSTOMERS.processed_schema,
        ("full_name", "email", "phone"),
    ),
    PiiTable(
        "curated",
        HISTORY_TABLE,
        CUSTOMER_DIMENSION_SCHEMA,
        ("full_name", "email", "phone"),
    ),
    PiiTable(
        "curated", "order_facts", ORDER_FACTS_SCHEMA, ("customer_name",), by_date=True
    ),
    PiiTable(
        "alerts",
        ALERT_TABLE,
        ALERT_MESSAGES_SCHEMA,
        ("recipient", "customer_name", "body"),
        is_deleted=True,
    ),
)

_COUNT_COLUMNS = ("rows_before", "rows_after", "values_before", "values_after")


def erase_customers(
    spark: SparkSession, zones: Zones, accounts: DataFrame
) -> DataFrame:
    """Erase the PII of each ``customer_id`` in ``accounts`` from all ``PII_TABLES``, rewriting the files that held it.

    Returns an audit report of stored row and non-null PII value counts before and after: per table and erased
    account, with all other rows totalled under a null id. Erasure is idempotent, and rerunning an interrupted
    one completes it. Raw exports, deliveries and the records kept of them are not modified, so the accounts must
    also be erased in the source system, or the next full run will restore them.
    """
    erased = accounts.where(all_not_null("customer_id")).select(
        "customer_id", F.lit(True).alias("is_erased")
    )
    erase = partial(
        _erase_from_table,
        spark,
        zones,
        materialize(erased.distinct(), "erased-accounts"),
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, erase, PII_TABLES))


def _erase_from_table(
    spark: SparkSession, zones: Zones, erased: DataFrame, holder: PiiTable
) -> DataFrame:
    path = zones.path(holder.zone, holder.table_name)
    is_erased = all_not_null("is_erased")
    pii_count = sum(all_not_null(name).cast("long") for name in holder.personal)

    def read_with_erasure_flag() -> DataFrame:
        return lookup_join(
            read_table(spark, path, holder.schema), erased, ["customer_id"], "left"
        )

    def count_by_account(df: DataFrame, suffix: str) -> DataFrame:
        by_account = df.groupBy(
            F.when(is_erased, F.col("customer_id")).alias("customer_id")
        )
        return by_account.agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.sum(pii_count).alias(f"values_{suffix}"),
        )

    finish_rewrite(spark, path, holder.schema, holder.by_date)
    df = read_with_erasure_flag()
    counts_before = materialize(count_by_account(df, "before"), "before-erasure")
    to_erase = df.where(is_erased & ((pii_count > 0) | F.lit(holder.is_deleted)))
    if not to_erase.isEmpty():
        if holder.by_date:
            # A full rewrite writes rows once and a partial one twice, so filter only if a small share is affected.
            is_affected = is_in_dates(
                F.col(DATE_COLUMN), collect_distinct_dates(to_erase)
            )
            table = read_table(spark, path, holder.schema)
            if (
                table.select(F.avg(F.when(is_affected, 1).otherwise(0))).first()[0]
                <= 0.5
            ):
                df = df.where(is_affected)
            if erased.count() > BROADCAST_ROWS:
                # Above the broadcast threshold the join shuffles, scattering each date's rows across partitions.
                df = df.hint("rebalance", DATE_COLUMN)
        if holder.is_deleted:
            df = df.where(~is_erased)
        redacted = df.withColumns(
            {name: F.when(~is_erased, F.col(name)) for name in holder.personal}
        )
        rewrite_table(redacted.drop("is_erased"), path, holder.by_date)

    null_id_row = spark.range(1).select(F.lit(None).cast("string").alias("customer_id"))
    count_dfs = (
        counts_before,
        count_by_account(read_with_erasure_flag(), "after"),
        null_id_row,
    )
    counts = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
    grouped = counts.groupBy(
        F.lit(holder.table_name).alias("table_name"), "customer_id"
    )
    return materialize(
        grouped.agg(*(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS)),
        "erasure-receipt",
    )
