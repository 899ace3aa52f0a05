"""Command-line interface. Each task is also exposed as a subcommand, so any scheduler can run it."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import QUERIES, shift_default_dates
from tallyhouse.plans.corrections.erasure import erase_customers
from tallyhouse.plans.corrections.merge import apply_order_updates
from tallyhouse.plans.corrections.outbox import queue_alerts
from tallyhouse.plans.daily.alerts import ALERT_TABLE
from tallyhouse.plans.daily.curated import CURATED_TABLES
from tallyhouse.plans.daily.run import TASKS, run_day, build_run_report, run_task
from tallyhouse.plans.deliveries.intake import build_ingestion_report, ingest_deliveries
from tallyhouse.plans.deliveries.loads import check_landing_area
from tallyhouse.plans.history.dimension import (
    dimension_table,
    merge_snapshot,
    store_history,
)
from tallyhouse.plans.quality.checks import audit_processed_zone
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.exports import Exports, RawFiles
from tallyhouse.sources.parquet import overwrite_table
from tallyhouse.sources.zones import ZONE_NAMES, Zones, read_raw
from tallyhouse.streaming.watch import STREAM_JOBS, run_stream
from tallyhouse.tables import CUSTOMERS, ORDER_UPDATES_SCHEMA, STRING, TABLES, columns

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def _resolve_zones(args: Arguments) -> Zones:
    overrides = {
        zone: getattr(args, zone) for zone in ZONE_NAMES if getattr(args, zone)
    }
    if not args.root and len(overrides) < len(ZONE_NAMES):
        raise SystemExit("Name the zones: --root, or each of them by its own option.")
    return replace(Zones.under(args.root), raw_name=args.raw_name, **overrides)


def _resolve_run_date(args: Arguments) -> date:
    return args.run_date or datetime.now(UTC).date()


def _parse_named_date(text: str) -> tuple[str, date]:
    name, _, iso_date = text.partition("=")
    return name, date.fromisoformat(iso_date)


def _run_daily_job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the full daily job and report what was written."""
    zones = _resolve_zones(args)
    run_date = _resolve_run_date(args)
    run_day(spark, zones, run_date, args.resume, args.stop_after)
    return build_run_report(spark, zones, run_date)


def _run_daily_task(spark: SparkSession, args: Arguments) -> None:
    """Run one task of the daily job, write its notification, and mark it complete on success."""
    run_task(spark, args.table, _resolve_zones(args), _resolve_run_date(args))


def _queue_alerts(spark: SparkSession, args: Arguments) -> None:
    """Append late-payment alerts to the outbox, skipping those already queued."""
    queue_alerts(spark, _resolve_zones(args), _resolve_run_date(args))


def _merge_customers(spark: SparkSession, args: Arguments) -> None:
    """Merge the raw customer export into the SCD Type 2 customer dimension, as of the run date."""
    zones = _resolve_zones(args)
    dimension = dimension_table(spark, zones.path("curated", "customer_dimension"))
    merge_snapshot(
        dimension, read_raw(spark, zones, CUSTOMERS), _resolve_run_date(args)
    )


def _build_history(spark: SparkSession, args: Arguments) -> None:
    """Build the customer history from the raw customer change log."""
    zones = _resolve_zones(args)
    store_history(Exports(spark, zones).customer_updates(), zones)


def _apply_updates(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of order updates into the processed orders and refresh all downstream tables."""
    apply_order_updates(
        spark,
        _resolve_zones(args),
        read_csv(spark, args.updates, ORDER_UPDATES_SCHEMA),
        _resolve_run_date(args),
    )


def _ingest_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate newly landed CSV files, merge their rows into all zones, and report line counts and totals."""
    zones = _resolve_zones(args)
    run_date = _resolve_run_date(args)
    ingest_deliveries(spark, args.landing, zones, run_date)
    return build_ingestion_report(spark, zones, run_date)


def _erase_personal_data(spark: SparkSession, args: Arguments) -> DataFrame:
    """Erase the given accounts' names and contact details from stored tables and log the erasure in the alerts zone."""
    zones = _resolve_zones(args)
    audit_df = erase_customers(
        spark, zones, read_csv(spark, args.accounts, columns(customer_id=STRING))
    )
    audit_df.withColumn("erased_at", F.current_timestamp()).write.parquet(
        zones.path("alerts", "erasures"), "append"
    )
    return audit_df


def _run_streaming_job(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on the CSV files in a landing area."""
    return run_stream(spark, args.job, args.landing, _resolve_zones(args), args.every)


def _audit_processed_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run data quality checks on the stored processed tables."""
    return audit_processed_zone(spark, _resolve_zones(args))


def _validate_landing_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse landed CSV files into typed tables, quarantine invalid lines, and report invalid headers."""
    return check_landing_area(spark, args.landing, args.output).where("verdict != 'ok'")


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a built-in query against the stored zones or an archive, and write or preview its result."""
    query = QUERIES[args.name]
    source = args.exports or (
        RawFiles(_resolve_zones(args)) if args.from_raw else _resolve_zones(args)
    )
    dates = (
        shift_default_dates(query, _resolve_run_date(args))
        if args.run_date or not args.exports
        else {}
    )
    result_df = query(spark, source, **(dates | dict(args.date)))
    if args.output:
        overwrite_table(result_df, args.output)
        return None
    result_df.printSchema()
    return result_df


def build_parser() -> argparse.ArgumentParser:
    zone_options = argparse.ArgumentParser(add_help=False)
    zone_options.add_argument("--root", help="the folder that holds the zones")
    for zone in ZONE_NAMES:
        zone_options.add_argument(
            f"--{zone}", help=f"the {zone} zone, if it is not ROOT/{zone}"
        )
    zone_options.add_argument(
        "--raw-name",
        default=Zones.raw_name,
        help="how raw files are named (default: %(default)s)",
    )
    date_options = argparse.ArgumentParser(add_help=False)
    date_options.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in UTC"
    )
    landing_options = argparse.ArgumentParser(add_help=False)
    landing_options.add_argument(
        "--landing", required=True, help="the folder that files are delivered to"
    )

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Retail order analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run_daily_job, zone_options, date_options)
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep what earlier attempts finished for this date",
    )
    run_parser.add_argument(
        "--stop-after",
        choices=TASKS,
        default=ALERT_TABLE,
        metavar="TABLE",
        help="the last task to run",
    )
    add_command("process", _run_daily_task, zone_options, date_options).add_argument(
        "table", choices=TABLES
    )
    add_command("curate", _run_daily_task, zone_options, date_options).add_argument(
        "table", choices=CURATED_TABLES
    )
    add_command("alerts", _run_daily_task, zone_options, date_options).set_defaults(
        table=ALERT_TABLE
    )
    add_command("queue-alerts", _queue_alerts, zone_options, date_options)
    add_command("merge-customers", _merge_customers, zone_options, date_options)
    add_command("build-history", _build_history, zone_options)
    updates_parser = add_command(
        "apply-updates", _apply_updates, zone_options, date_options
    )
    updates_parser.add_argument(
        "--updates", required=True, help="the delivered CSV file or folder"
    )
    add_command(
        "take-deliveries",
        _ingest_deliveries,
        zone_options,
        date_options,
        landing_options,
    )
    add_command("erase", _erase_personal_data, zone_options).add_argument(
        "--accounts", required=True, help="a CSV file with the column customer_id"
    )
    stream_parser = add_command(
        "stream", _run_streaming_job, zone_options, landing_options
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "1 minute" or the like',
    )
    add_command("audit", _audit_processed_tables, zone_options)
    landing_parser = add_command(
        "check-landing", _validate_landing_files, landing_options
    )
    landing_parser.add_argument(
        "--output", required=True, help="the folder for the resulting tables"
    )
    query_parser = add_command("query", _run_query, zone_options, date_options)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=f"one of: {', '.join(QUERIES)}"
    )
    source_group = query_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--exports",
        help="read this folder of Parquet exports, with the sample dates by default",
    )
    source_group.add_argument(
        "--from-raw",
        action="store_true",
        help="clean the raw files instead of reading stored tables",
    )
    query_parser.add_argument(
        "--date",
        type=_parse_named_date,
        action="append",
        default=[],
        metavar="NAME=DAY",
        help="such as run_date=2025-09-30",
    )
    query_parser.add_argument(
        "--output", help="overwrite this Parquet table with the result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    result_df = args.command(SparkSession.getActiveSession() or build_session(), args)
    if result_df is not None:
        result_df.show(args.rows, truncate=False)
