"""Restore archived exports into fresh zones to replay a daily run without modifying the live tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from tallyhouse.concurrency import run_concurrently
from tallyhouse.plans.daily.curated import curate_table, get_curated_table
from tallyhouse.plans.daily.processed import store_processed
from tallyhouse.plans.daily.run import run_day
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.parquet import overwrite_table
from tallyhouse.sources.zones import Zones
from tallyhouse.tables import TABLES, Table
from tallyhouse.workspace import new_scratch_path, temporary_folder


def restore_raw_table(exports: Exports, table: Table, zones: Zones) -> None:
    """Write a table's exported rows, unchanged, to the raw zone as compressed CSV."""
    write_csv(exports.raw(table), zones.raw_csv(table), compressed=True)


@contextmanager
def restored_raw_zone(exports: Exports, tables: Sequence[Table]) -> Iterator[Zones]:
    """Yield new zones with the given tables restored unchanged as raw CSV. The raw zone is deleted on exit."""
    with temporary_folder(exports.spark, "raw") as raw_path:
        zones = replace(
            Zones.under(new_scratch_path(exports.spark, "zones")), raw=raw_path
        )
        run_concurrently(
            exports.spark,
            lambda table: restore_raw_table(exports, table, zones),
            tables,
        )
        yield zones


def restore_processed_zone(exports: Exports, tables: Sequence[Table]) -> Zones:
    """Return new zones with the given tables cleaned and loaded from the archive directly into the processed zone."""
    zones = Zones.under(new_scratch_path(exports.spark, "zones"))

    def restore_table(table: Table) -> None:
        if exports.stored_zones:
            overwrite_table(exports.cleaned(table), zones.path("processed", table.name))
        else:
            store_processed(exports.raw(table), table, zones)

    run_concurrently(exports.spark, restore_table, tables)
    return zones


def restore_curated_table(exports: Exports, table_name: str, run_date: date) -> Zones:
    """Return new zones containing one curated table and its processed input tables."""
    zones = restore_processed_zone(exports, get_curated_table(table_name).inputs)
    curate_table(exports.spark, table_name, zones, run_date)
    return zones


def restore_daily_run(exports: Exports, run_date: date) -> Zones:
    """Run the daily job on restored raw CSV and return the new zones containing all of its output."""
    with restored_raw_zone(exports, list(TABLES.values())) as zones:
        run_day(exports.spark, zones, run_date)
    return zones
