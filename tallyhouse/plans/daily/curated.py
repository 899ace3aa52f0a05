"""Build the curated zone from the processed zone."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.plans.daily.daily_sales import DAILY_SALES_SCHEMA, aggregate_daily_sales
from tallyhouse.plans.daily.facts import (
    ORDER_FACTS_SCHEMA,
    PAID_ORDER_FACTS_SCHEMA,
    build_order_facts,
    build_paid_order_facts,
)
from tallyhouse.plans.daily.summary import CUSTOMER_SUMMARY_SCHEMA, summarize_customers
from tallyhouse.sources.parquet import (
    DATE_COLUMN,
    overwrite_by_date,
    overwrite_table,
    read_table,
)
from tallyhouse.sources.zones import Zones, read_processed
from tallyhouse.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, Table


@dataclass(frozen=True)
class CuratedTable:
    """Definition of a curated table. ``build`` receives the processed ``inputs``, then the run date if required.

    Tables with an order date column are partitioned by date.
    """

    schema: StructType
    inputs: tuple[Table, ...]
    build: Callable[..., DataFrame]
    needs_run_date: bool = False
    few_rows_per_date: bool = False


CURATED_TABLES = {
    "customer_orders_summary": CuratedTable(
        CUSTOMER_SUMMARY_SCHEMA, (ORDERS,), summarize_customers, needs_run_date=True
    ),
    "order_facts": CuratedTable(
        ORDER_FACTS_SCHEMA, (ORDER_ITEMS, ORDERS, CUSTOMERS), build_order_facts
    ),
    "order_facts_with_payments": CuratedTable(
        PAID_ORDER_FACTS_SCHEMA,
        (ORDER_ITEMS, ORDERS, CUSTOMERS, PAYMENTS),
        build_paid_order_facts,
    ),
    "daily_sales_aggregates": CuratedTable(
        DAILY_SALES_SCHEMA,
        (ORDERS, CUSTOMERS, PAYMENTS),
        aggregate_daily_sales,
        few_rows_per_date=True,
    ),
}


def get_curated_table(name: str) -> CuratedTable:
    if name not in CURATED_TABLES:
        raise ValueError(
            f"Unknown curated table {name!r}; expected one of {', '.join(CURATED_TABLES)}."
        )
    return CURATED_TABLES[name]


def curate_table(
    spark: SparkSession, table_name: str, zones: Zones, run_date: date
) -> None:
    """Rebuild one curated table from the processed zone and fully overwrite it."""
    spec = get_curated_table(table_name)
    inputs = [read_processed(spark, zones, table) for table in spec.inputs]
    df = spec.build(*inputs, run_date) if spec.needs_run_date else spec.build(*inputs)
    if DATE_COLUMN in spec.schema.names:
        overwrite_by_date(df, zones.path("curated", table_name), spec.few_rows_per_date)
    else:
        overwrite_table(df, zones.path("curated", table_name))


def read_curated(spark: SparkSession, zones: Zones, table_name: str) -> DataFrame:
    return read_table(
        spark, zones.path("curated", table_name), get_curated_table(table_name).schema
    )
