"""Validate newly landed CSV files and ingest them into all zones, counting every data line as accepted or rejected."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.csv_text import parse_typed_value
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.corrections.merge import merge_changes, merge_latest_versions
from tallyhouse.plans.daily.run import control_totals
from tallyhouse.plans.deliveries.headers import validate_headers
from tallyhouse.plans.deliveries.loads import QUARANTINE_TABLE, validate_lines
from tallyhouse.sources import files, landing
from tallyhouse.sources.versioned import BatchLog
from tallyhouse.sources.zones import Zones
from tallyhouse.tables import DATE, LONG, STRING, Table, columns
from tallyhouse.workspace import materialize, short_lived_scratch

INGESTED_FILES_SCHEMA = columns(
    run_date=DATE, file_name=STRING, accepted_lines=LONG, rejected_lines=LONG
)
REJECTED_LINES_SCHEMA = columns(
    run_date=DATE, file_name=STRING, line_no=LONG, reason=STRING, line_text=STRING
)

_LINE_COUNT_COLUMNS = ("accepted_lines", "rejected_lines")


def ingested_files_log(spark: SparkSession, zones: Zones) -> BatchLog:
    return BatchLog(
        spark, zones.path("processed", "taken_files"), INGESTED_FILES_SCHEMA
    )


def rejected_lines_log(spark: SparkSession, zones: Zones) -> BatchLog:
    return BatchLog(
        spark, zones.path("processed", QUARANTINE_TABLE), REJECTED_LINES_SCHEMA
    )


def ingest_deliveries(
    spark: SparkSession, landing_area: str, zones: Zones, run_date: date
) -> None:
    """Ingest files under ``<table>/<day>/...`` dated up to ``run_date``, skipping those already ingested.

    Malformed lines, and all lines of a file whose header does not match the schema, are quarantined. The rest
    are deduplicated by id, keeping the latest delivery date. The ingested files log is written last, so
    rerunning an interrupted ingestion completes it, and rerunning a completed one changes no rows.
    """
    ingestion_log = ingested_files_log(spark, zones)
    version = max(ingestion_log.versions(), default=-1) + 1
    is_eligible = landing.folder_name().isin(
        [table.name for table in landing.DELIVERED_TABLES]
    ) & (_delivery_date() <= run_date)
    with short_lived_scratch(spark, "intake"):
        new_files = (
            landing.list_files(spark, landing_area)
            .where(is_eligible)
            .join(ingestion_log.read(), "file_name", "anti")
        )
        new_files = materialize(new_files, "files")
        lines = landing.read_lines(spark, landing_area, files.collect_paths(new_files))
        header_statuses = materialize(
            validate_headers(lines).select("file_name", "verdict"), "verdicts"
        )

        def validate_and_merge(table: Table) -> tuple[DataFrame, DataFrame]:
            reason = F.when(F.col("verdict") != "ok", "bad_header").otherwise(
                F.col("reason")
            )
            validated = lookup_join(
                validate_lines(lines, table), header_statuses, ["file_name"]
            ).withColumn("reason", reason)
            validated = materialize(
                validated.drop("fields").withColumn("run_date", F.lit(run_date)),
                "judged",
            )
            accepted = validated.where(F.isnull("reason")).select(
                *landing.cast_to_declared_types(table), _delivery_date().alias("day")
            )
            latest_records = merge_latest_versions(
                accepted, zones.path("processed", f"newest/{table.name}"), "day"
            )
            return validated.select(*REJECTED_LINES_SCHEMA.names), latest_records

        validated, latest_records = zip(
            *run_concurrently(spark, validate_and_merge, landing.DELIVERED_TABLES)
        )
        validated = reduce(DataFrame.unionByName, validated)
        rejected_lines_log(spark, zones).write(
            validated.where(F.isnotnull("reason")), version
        )
        changes = {
            table.name: df
            for table, df in zip(landing.DELIVERED_TABLES, latest_records)
        }
        merge_changes(spark, zones, changes, run_date)

        line_counts = validated.groupBy("file_name").agg(
            F.count_if(F.isnull("reason")), F.count("reason")
        )
        ingested_files = new_files.select(
            "file_name", F.lit(run_date).alias("run_date")
        ).distinct()
        ingestion_log.write(
            ingested_files.join(
                line_counts.toDF("file_name", *_LINE_COUNT_COLUMNS), "file_name", "left"
            ).fillna(0),
            version,
        )


def build_ingestion_report(
    spark: SparkSession, zones: Zones, run_date: date
) -> DataFrame:
    """Report each daily table's accepted and rejected lines for ``run_date``, stored row count and control total."""
    ingested_files = (
        ingested_files_log(spark, zones).read().where(F.col("run_date") == run_date)
    )
    line_counts = ingested_files.groupBy(landing.folder_name().alias("table_name"))
    line_counts = line_counts.agg(
        *(sum_or_zero(name).alias(name) for name in _LINE_COUNT_COLUMNS)
    )
    report = (
        control_totals(spark, zones)
        .join(line_counts, "table_name", "left")
        .fillna(0, list(_LINE_COUNT_COLUMNS))
    )
    return report.select(
        F.lit(run_date).alias("run_date"),
        "table_name",
        *_LINE_COUNT_COLUMNS,
        "row_count",
        "amount_total",
    )


def _delivery_date() -> Column:
    return utc_day(
        parse_typed_value(F.regexp_extract("file_name", "^[^/]+/([^/]+)/", 1), DATE)
    )
