"""Table-wide counts of nulls, distinct values and rule violations, from one scan per table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rules import all_not_null, is_accepted_status, is_positive
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.sources.zones import Zones, read_processed
from tallyhouse.tables import PAYMENTS, TABLES, Table

# The amount column that must be positive in each table.
AMOUNT_COLUMNS = {
    "orders": "total_amount",
    "order_items": "price_per_unit",
    "payments": "amount",
}


def profile_columns(rows: DataFrame, table: Table) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
        )
        for name in table.schema.names
    ]
    summary = rows.agg(F.array(*profiles).alias("profiles"))
    return summary.select(F.lit(table.name).alias("table_name"), F.inline("profiles"))


def _build_checks(table: Table) -> dict[str, Column]:
    checks = {
        "null_key": F.count_if(F.col(table.key).isNull()),
        "duplicate_key": F.count(table.key) - F.count_distinct(table.key),
    }
    if table.date_columns:
        checks["invalid_date"] = F.count_if(~all_not_null(*table.date_columns))
    if table.name in AMOUNT_COLUMNS:
        checks["invalid_amount"] = F.count_if(~is_positive(AMOUNT_COLUMNS[table.name]))
    if table is PAYMENTS:
        checks["invalid_status"] = F.count_if(~is_accepted_status("payment_status"))
    return checks


def count_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Count violations in a raw or processed table, with one row per applicable check, including zero counts."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            violations.alias("violations"),
            F.count("*").alias("rows_checked"),
        )
        for name, violations in _build_checks(table).items()
    ]
    summary = rows.agg(F.array(*results).alias("results"))
    return summary.select(F.lit(table.name).alias("table_name"), F.inline("results"))


def audit_processed_zone(spark: SparkSession, zones: Zones) -> DataFrame:
    """Count violations in the stored processed tables. Raise ``SchemaMismatch`` if the columns do not match."""
    reports = (
        count_violations(read_processed(spark, zones, table), table)
        for table in TABLES.values()
    )
    return reduce(DataFrame.unionByName, reports)
