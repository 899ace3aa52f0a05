"""Run the streaming jobs on a landing zone, where each feed's CSV files arrive in a directory named after it."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.zones import Zones, read_processed
from tallyhouse.streaming.arrivals import CsvFeed, watch_files
from tallyhouse.streaming.customers import ActiveSpells, CustomerHistory
from tallyhouse.streaming.ingest import CsvIngest, ProcessedTable
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.orders import DailyOrderTotals, LatestOrders, OrderFacts
from tallyhouse.streaming.payments import (
    DelayedPaymentAlerts,
    PaymentFailureRates,
    UnpaidOrderAlerts,
)
from tallyhouse.tables import (
    CUSTOMER_UPDATES_SCHEMA,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_UPDATES_SCHEMA,
    ORDERS,
    PAYMENTS,
    Table,
)

_FEED_SCHEMAS = {
    **{table.name: table.schema for table in (ORDERS, ORDER_ITEMS, PAYMENTS)},
    "order_updates": ORDER_UPDATES_SCHEMA,
    "customer_updates": CUSTOMER_UPDATES_SCHEMA,
}

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamJobSpec:
    """A ``job`` factory, its input ``feeds``, and the processed tables it uses as ``lookups``."""

    job: Callable[..., StreamJob]
    feeds: tuple[str, ...] = ()
    lookups: tuple[Table, ...] = ()


STREAM_JOBS = {
    "csv_item_ingest": StreamJobSpec(partial(CsvIngest, table=ORDER_ITEMS)),
    "process_payments": StreamJobSpec(
        partial(ProcessedTable, table=PAYMENTS), ("payments",)
    ),
    "order_latest_state": StreamJobSpec(LatestOrders, ("order_updates",)),
    "order_facts": StreamJobSpec(OrderFacts, ("order_items",), (ORDERS, CUSTOMERS)),
    "daily_order_totals": StreamJobSpec(DailyOrderTotals, ("orders",), (CUSTOMERS,)),
    "delayed_payments": StreamJobSpec(DelayedPaymentAlerts, ("orders", "payments")),
    "unpaid_order_alerts": StreamJobSpec(UnpaidOrderAlerts, ("orders", "payments")),
    "payment_failure_rates": StreamJobSpec(PaymentFailureRates, ("payments",)),
    "customer_active_spells": StreamJobSpec(ActiveSpells, ("orders",)),
    "customer_scd2": StreamJobSpec(CustomerHistory, ("customer_updates",)),
}


def run_stream(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    zones: Zones,
    every: str | None = None,
) -> DataFrame:
    """Process all available data and return the output table, or keep running with trigger interval ``every``.

    The checkpoint and tables are stored under ``streams/<name>`` in the curated zone; the next run resumes from there.
    """
    if name not in STREAM_JOBS:
        raise ValueError(
            f"Unknown streaming job {name!r}; expected one of {', '.join(STREAM_JOBS)}."
        )
    spec = STREAM_JOBS[name]
    job_dir = zones.path("curated", f"streams/{name}")
    if not spec.feeds:
        job = spec.job(spark, job_dir, landing_dir)
        _run_in_order([(job, job.arrivals())], every)
        return job.read()

    job = spec.job(
        spark, job_dir, *(read_processed(spark, zones, table) for table in spec.lookups)
    )
    feeds = {
        feed: CsvFeed(spark, f"{job_dir}/feeds/{feed}", _FEED_SCHEMAS[feed])
        for feed in spec.feeds
    }
    parse_steps = [
        (feeds[feed], watch_files(spark, f"{landing_dir}/{feed}")) for feed in feeds
    ]
    _run_in_order(
        [*parse_steps, (job, *(feed.rows() for feed in feeds.values()))], every
    )
    return job.read()


def _run_in_order(
    steps: list[tuple[StreamJob, *tuple[DataFrame, ...]]], every: str | None
) -> None:
    """Run each job to completion in order or, if ``every`` is set, keep all running until one fails or is stopped."""
    with ExitStack() as stack:
        queries = []
        for job, *streams in steps:
            queries.append(job.start(*streams, every=every))
            stack.callback(queries[-1].stop)
            if not every:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            pass
