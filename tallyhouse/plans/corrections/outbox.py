"""An outbox in which each late-payment alert is queued exactly once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.plans.daily.alerts import ALERT_INPUTS, find_late_payments, with_contact
from tallyhouse.sources import files
from tallyhouse.sources.parquet import read_table
from tallyhouse.sources.zones import Zones, read_processed
from tallyhouse.tables import DATE, INT, STRING, columns

OUTBOX_TABLE = "payment_alert_outbox"
OUTBOX_SCHEMA = columns(
    payment_id=STRING,
    order_id=STRING,
    customer_id=STRING,
    recipient=STRING,
    days_to_pay=INT,
    queued_on=DATE,
)


def read_outbox(spark: SparkSession, zones: Zones) -> DataFrame:
    return read_table(spark, zones.path("alerts", OUTBOX_TABLE), OUTBOX_SCHEMA)


def queue_alerts(spark: SparkSession, zones: Zones, run_date: date) -> None:
    """Append alerts for late payments dated up to ``run_date`` that are not already in the outbox.

    Alerts are deduplicated against the outbox itself, so skipped days, reruns, late-arriving payments
    and partial appends need no special handling.
    """
    orders, payments, customers = (
        read_processed(spark, zones, table) for table in ALERT_INPUTS
    )
    path = zones.path("alerts", OUTBOX_TABLE)
    candidates = payments.where(
        F.col("payment_id").isNotNull() & (utc_day("payment_date") <= run_date)
    )
    if files.exists(spark, path):
        candidates = candidates.join(read_outbox(spark, zones), "payment_id", "anti")
    alerts = with_contact(find_late_payments(orders, candidates), customers).withColumn(
        "queued_on", F.lit(run_date)
    )
    alerts.select(*OUTBOX_SCHEMA.names).write.mode("append").parquet(path)
