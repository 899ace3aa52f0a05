"""Run the daily job in full or one task at a time, and resume interrupted runs.

Each successful task writes a completion marker with its run date and attempt to its table's folder. Overwriting
the table deletes the marker along with the data, so a partially written table is never treated as complete.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.plans.daily.alerts import (
    ALERT_MESSAGES_SCHEMA,
    ALERT_TABLE,
    write_payment_alerts,
)
from tallyhouse.plans.daily.curated import CURATED_TABLES, curate_table
from tallyhouse.plans.daily.notices import NoticeBoard, read_recipient_list
from tallyhouse.plans.daily.processed import store_processed
from tallyhouse.sources import files
from tallyhouse.sources.parquet import read_table
from tallyhouse.sources.rewrite import FINISHED_MARKER
from tallyhouse.sources.zones import Zones, read_raw
from tallyhouse.tables import TABLES
from tallyhouse.workspace import short_lived_scratch

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Task:
    """A task that writes one table. ``amount`` names the column summed for its control total."""

    zone: str
    table_name: str
    schema: StructType
    amount: str | None


def _processed_task(name: str, amount: str | None = None) -> Task:
    return Task("processed", name, TABLES[name].processed_schema, amount)


def _curated_task(name: str, amount: str) -> Task:
    return Task("curated", name, CURATED_TABLES[name].schema, amount)


STAGES = (
    (
        _processed_task("customers"),
        _processed_task("employees"),
        _processed_task("orders", "total_amount"),
        _processed_task("order_items", "discount"),
        _processed_task("payments", "amount"),
    ),
    (
        _curated_task("customer_orders_summary", "total_amount_spent"),
        _curated_task("order_facts", "net_revenue"),
        _curated_task("daily_sales_aggregates", "total_sales"),
    ),
    (Task("alerts", ALERT_TABLE, ALERT_MESSAGES_SCHEMA, "total_amount"),),
)
TASKS = {task.table_name: task for stage in STAGES for task in stage}

# order_facts_with_payments can be scheduled on its own but is not part of the full run.
SINGLE_TASKS = {
    **TASKS,
    "order_facts_with_payments": _curated_task(
        "order_facts_with_payments", "net_revenue"
    ),
}

# Step labels used in job notices: one per target zone, plus one for opening a raw file.
_STEP_LABELS = {
    "processed": "Raw to Processed",
    "curated": "Processed to Curated",
    "alerts": "Processed to Alerts",
}
_READ_STEP_LABEL = "Read Raw to Processed"


def run_day(
    spark: SparkSession,
    zones: Zones,
    run_date: date,
    resume: bool = False,
    stop_after: str = ALERT_TABLE,
) -> None:
    """Run the stages sequentially and each stage's tasks concurrently, up to and including the task ``stop_after``.

    Every task records a notice. A failure is raised after the other tasks in its stage have finished, and
    downstream stages do not start. With ``resume``, tables already completed for this date are skipped.
    """
    if stop_after not in TASKS:
        raise ValueError(
            f"Unknown task {stop_after!r}; expected one of {', '.join(TASKS)}."
        )
    task_names = list(TASKS)
    pending = set(task_names[: task_names.index(stop_after) + 1])
    if resume:
        pending -= get_finished_tasks(spark, zones, run_date).keys()
    board = NoticeBoard.for_new_attempt(
        spark, zones, run_date, _resolve_recipients(spark, zones)
    )
    for stage in STAGES:
        tasks = [task for task in stage if task.table_name in pending]
        run_concurrently(spark, partial(_run_task, board), tasks)


def run_task(
    spark: SparkSession, table_name: str, zones: Zones, run_date: date
) -> None:
    """Run a single task as a new attempt. Tasks in the same stage may run concurrently in separate processes.

    As in a full run, the task records a notice, raises on failure and writes a completion marker on success.
    """
    if table_name not in SINGLE_TASKS:
        raise ValueError(
            f"Unknown task {table_name!r}; expected one of {', '.join(SINGLE_TASKS)}."
        )
    _run_task(
        NoticeBoard.for_new_attempt(
            spark, zones, run_date, _resolve_recipients(spark, zones)
        ),
        SINGLE_TASKS[table_name],
    )


def get_finished_tasks(
    spark: SparkSession, zones: Zones, run_date: date
) -> dict[str, int]:
    """Map each table that is complete for ``run_date`` to the attempt that completed it.

    A table is excluded if an upstream stage is incomplete or was rebuilt after it.
    """
    finished = {}
    for stage in STAGES:
        latest_upstream_attempt = max(finished.values(), default=0)
        for task in stage:
            for marker in files.glob_paths(
                spark, _marker_path(zones, task, run_date, "*")
            ):
                attempt = int(marker.rpartition("_")[2])
                if attempt >= latest_upstream_attempt:
                    finished[task.table_name] = attempt
        if any(task.table_name not in finished for task in stage):
            break
    return finished


def build_run_report(spark: SparkSession, zones: Zones, run_date: date) -> DataFrame:
    """Return the row count and control total of each completed table, computed from the stored data."""
    finished = get_finished_tasks(spark, zones, run_date)
    if not finished:
        raise LookupError(f"No table is finished for {run_date}.")
    attempt_by_table = F.create_map(
        *(F.lit(item) for pair in finished.items() for item in pair)
    )
    return control_totals(spark, zones, finished).withColumn(
        "finished_in", attempt_by_table[F.col("table_name")]
    )


def control_totals(
    spark: SparkSession, zones: Zones, table_names: Iterable[str] = TASKS
) -> DataFrame:
    """Return the row count and control total of each given table, computed from the stored data."""

    def compute_totals(task: Task) -> DataFrame:
        return read_stored(spark, zones, task.table_name).select(
            F.lit(task.zone).alias("zone"),
            F.lit(task.table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            (F.sum(task.amount) if task.amount else F.lit(None).cast("double")).alias(
                "amount_total"
            ),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, compute_totals, [TASKS[name] for name in table_names]),
    )


def read_stored(spark: SparkSession, zones: Zones, table_name: str) -> DataFrame:
    task = SINGLE_TASKS[table_name]
    return read_table(spark, zones.path(task.zone, table_name), task.schema)


def _marker_path(zones: Zones, task: Task, run_date: date, attempt: int | str) -> str:
    return f"{zones.path(task.zone, task.table_name)}/{FINISHED_MARKER}_{run_date}_{attempt}"


def _resolve_recipients(spark: SparkSession, zones: Zones) -> str:
    """Fall back to no recipients if the employees export is unreadable, so its task's failure is still recorded."""
    try:
        return read_recipient_list(spark, zones).first().recipient_list
    except (PySparkException, Py4JJavaError, ValueError) as error:
        logger.warning("Notices will have no recipients: %s", error)
        return ""


def _run_task(board: NoticeBoard, task: Task) -> None:
    spark = board.spark
    zones = board.zones
    name = task.table_name
    step = _READ_STEP_LABEL if task.zone == "processed" else _STEP_LABELS[task.zone]
    try:
        match task.zone:
            case "processed":
                with short_lived_scratch(spark, "records"):
                    raw_df, step = (
                        read_raw(spark, zones, TABLES[name]),
                        _STEP_LABELS[task.zone],
                    )
                    store_processed(raw_df, TABLES[name], zones)
            case "curated":
                curate_table(spark, name, zones, board.run_date)
            case "alerts":
                write_payment_alerts(spark, zones)
        row_count = read_stored(spark, zones, name).count()
    except Exception as error:
        board.failed(task.zone, step, name, error)
        raise
    board.succeeded(task.zone, step, name, row_count)
    files.touch(spark, _marker_path(zones, task, board.run_date, board.attempt))
