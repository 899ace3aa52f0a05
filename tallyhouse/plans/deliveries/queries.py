"""Entry points for the CSV jobs, run against an export source."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.defaults import CORRECTION_DATE, RUN_DATE, SECOND_DELIVERY_DATE
from tallyhouse.plans.daily.restore import restore_daily_run
from tallyhouse.plans.deliveries.headers import profile_text_columns, validate_headers
from tallyhouse.plans.deliveries.intake import build_ingestion_report, ingest_deliveries
from tallyhouse.plans.deliveries.loads import (
    load_by_header,
    load_by_position,
    quarantine_bad_lines,
)
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.landing import DELIVERED_TABLES, restore_files
from tallyhouse.sources.parquet import store_table
from tallyhouse.tables import ORDERS, PAYMENTS, STRING
from tallyhouse.workspace import materialize, new_scratch_path, temporary_folder


def csv_orders_typed_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the delivered order files into one typed table. Malformed values become null and no rows are dropped."""
    landing_path = new_scratch_path(spark, "landing")
    restore_files(Exports(spark, source).landing_lines(), ORDERS, landing_path)
    return store_table(
        load_by_position(spark, landing_path, ORDERS),
        new_scratch_path(spark, "delivered-orders"),
    )


def csv_payments_load_by_header(spark: SparkSession, source: Source) -> DataFrame:
    """Load the delivered payment files into one typed table, regardless of each file's column order."""
    payments = load_by_header(Exports(spark, source).landing_lines(), PAYMENTS)
    return store_table(payments, new_scratch_path(spark, "delivered-payments"))


def csv_text_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the completeness and value length of each delivered column before type casting."""
    return profile_text_columns(Exports(spark, source).landing_lines())


def csv_schema_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the header validation result for each delivered file."""
    return validate_headers(Exports(spark, source).landing_lines())


def csv_bad_line_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delivered lines that violate their table's schema, with file name, line number and reason."""
    return quarantine_bad_lines(
        Exports(spark, source).landing_lines(), new_scratch_path(spark, "checked-lines")
    )


def landing_deliveries_run(
    spark: SparkSession,
    source: Source,
    stored_on: date = RUN_DATE,
    second_delivery: date = SECOND_DELIVERY_DATE,
    run_date: date = CORRECTION_DATE,
) -> DataFrame:
    """Run ingestion twice and report ingested line counts and control totals for all tables after each run."""
    exports, reports = Exports(spark, source), []
    zones = restore_daily_run(exports, stored_on)
    lines = exports.landing_lines()
    with temporary_folder(spark, "landing") as landing_path:
        run_concurrently(
            spark,
            lambda table: restore_files(lines, table, landing_path),
            DELIVERED_TABLES,
        )
        for ingestion_date in (second_delivery - timedelta(1), run_date):
            ingest_deliveries(spark, landing_path, zones, ingestion_date)
            reports.append(
                materialize(
                    build_ingestion_report(spark, zones, ingestion_date),
                    "intake-report",
                )
            )
    return DataFrame.unionByName(*reports)


def processed_orders_csv_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export the processed orders to CSV and read them back, keeping dates as the written strings."""
    path = new_scratch_path(spark, "orders-csv")
    write_csv(Exports(spark, source).orders(), path)
    return read_csv(spark, path, ORDERS.schema_with_dates_as(STRING))
