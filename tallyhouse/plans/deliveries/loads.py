"""Load delivered files into typed DataFrames without deduplicating them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.csv_text import parse_typed_value
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.deliveries.headers import (
    parse_file_headers,
    line_fields,
    validate_headers,
)
from tallyhouse.sources import landing
from tallyhouse.sources.lines import Paths
from tallyhouse.sources.parquet import overwrite_table, read_table, store_table
from tallyhouse.tables import DATE, DOUBLE, INT, Table

QUARANTINE_TABLE = "quarantine"


def load_by_position(
    spark: SparkSession, landing_path: str, table: Table, paths: Paths | None = None
) -> DataFrame:
    """Load all data lines, with their file names, from a table's delivered files or from ``paths`` if given.

    Fields are mapped to schema columns by position, ignoring the header. Missing, empty and malformed fields
    become null, and extra fields are dropped.
    """
    lines = landing.read_lines(
        spark, landing_path, f"{landing_path}/{table.name}" if paths is None else paths
    )
    return _with_fields(lines, table).select(
        "file_name", *landing.cast_to_declared_types(table)
    )


def _with_fields(lines: DataFrame, table: Table) -> DataFrame:
    # Split inside a generator (explode) so downstream filters don't re-split the line for every predicate.
    return (
        lines.where(landing.belongs_to_table(table) & landing.is_data_line())
        .withColumn("fields", F.explode(F.array(line_fields())))
        .withColumns(
            {
                name: F.get("fields", position)
                for position, name in enumerate(table.schema.names)
            }
        )
    )


def load_by_header(lines: DataFrame, table: Table) -> DataFrame:
    """Load all of a table's data lines, mapping fields to columns using each file's header.

    Columns missing from a file are null. If a header has duplicate names, the first occurrence is used.
    """
    lines = lines.where(landing.belongs_to_table(table))
    columns = table.schema.names
    positions = parse_file_headers(lines).select(
        "file_name",
        *(
            (F.array_position("names", name) - 1).cast("int").alias(name)
            for name in columns
        ),
    )
    joined = skew_join(
        lines.where(landing.is_data_line()), positions, ["file_name"], "left"
    )
    parsed = joined.withColumn("fields", line_fields()).withColumns(
        {name: F.get("fields", name) for name in columns}
    )
    return parsed.select("file_name", *landing.cast_to_declared_types(table))


def validate_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse a table's data lines by position and add the first failed check as ``reason`` (null if valid)."""

    def any_malformed(*data_types: DataType) -> Column:
        malformed = F.lit(False)
        for field in table.schema:
            if field.dataType in data_types:
                raw_value = F.col(field.name)
                malformed |= (
                    raw_value.isNotNull()
                    & parse_typed_value(raw_value, field.dataType).isNull()
                )
        return malformed

    reason = (
        F.when(F.size("fields") != len(table.schema), "field_count")
        .when(F.col(table.key).isNull(), "null_key")
        .when(any_malformed(DATE), "bad_date")
        .when(any_malformed(INT, DOUBLE), "bad_number")
    )
    return _with_fields(lines, table).withColumn("reason", reason)


def quarantine_bad_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Write valid lines to typed tables and invalid lines to a shared quarantine table, and return the latter."""
    validated = {
        table.name: validate_lines(lines, table) for table in landing.DELIVERED_TABLES
    }
    outputs = {
        table.name: validated[table.name]
        .where(F.col("reason").isNull())
        .select(*landing.cast_to_declared_types(table))
        for table in landing.DELIVERED_TABLES
    }
    line_results = (
        df.select("file_name", "line_no", "reason", "line_text")
        for df in validated.values()
    )
    outputs[QUARANTINE_TABLE] = reduce(DataFrame.unionByName, line_results).where(
        F.col("reason").isNotNull()
    )
    spark = lines.sparkSession
    run_concurrently(
        spark,
        lambda name: overwrite_table(outputs[name], f"{output_path}/{name}"),
        list(outputs),
    )
    return read_table(
        spark, f"{output_path}/{QUARANTINE_TABLE}", outputs[QUARANTINE_TABLE].schema
    )


def check_landing_area(
    spark: SparkSession, landing_path: str, output_path: str
) -> DataFrame:
    """Route delivered lines to typed tables or quarantine, then write and return the header validation results."""
    lines = store_table(
        landing.read_lines(spark, landing_path), f"{output_path}/landing_lines"
    )
    quarantine_bad_lines(lines, output_path)
    return store_table(validate_headers(lines), f"{output_path}/header_verdicts")
