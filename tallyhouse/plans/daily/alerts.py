"""Late payment alerts. Messages are written to a table for a downstream mailer; nothing is sent here."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.rules import PAYMENT_TERM_DAYS
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.parquet import overwrite_table
from tallyhouse.sources.zones import Zones, read_processed
from tallyhouse.tables import CUSTOMERS, DOUBLE, INT, ORDERS, PAYMENTS, STRING, columns

ALERT_TABLE = "payment_alert_messages"
ALERT_INPUTS = (ORDERS, PAYMENTS, CUSTOMERS)
ALERT_MESSAGES_SCHEMA = columns(
    payment_id=STRING,
    order_id=STRING,
    customer_id=STRING,
    recipient=STRING,
    customer_name=STRING,
    order_date=STRING,
    days_to_pay=INT,
    total_amount=DOUBLE,
    currency=STRING,
    subject=STRING,
    body=STRING,
)

DEFAULT_CURRENCY = "USD"

_SUBJECT_TEMPLATE = "Late payment for order %s"
_BODY_TEMPLATE = (
    "Dear %s,\n\n"
    "A payment for your order %s of %s, worth %.2f %s, was made %d days after the order.\n"
    "Payments are due within %d days. Please get in touch if something kept you from paying sooner.\n"
)


def find_late_payments(
    orders: DataFrame, payments: DataFrame, term_days: int = PAYMENT_TERM_DAYS
) -> DataFrame:
    """Return payments made more than ``term_days`` after their order, with the order columns and ``days_to_pay``."""
    order_payments = skew_join(
        payments.select("payment_id", "order_id", "payment_date"), orders, ["order_id"]
    )
    days_to_pay = F.datediff(utc_day("payment_date"), utc_day("order_date"))
    return order_payments.withColumn("days_to_pay", days_to_pay).where(
        F.col("days_to_pay") > term_days
    )


def with_contact(alerts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the ``recipient`` email and ``customer_name``, dropping alerts with no matching customer."""
    contacts = customers.select(
        "customer_id",
        F.col("email").alias("recipient"),
        F.col("full_name").alias("customer_name"),
    )
    return skew_join(alerts, contacts, ["customer_id"])


def build_alert_messages(
    orders: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    term_days: int = PAYMENT_TERM_DAYS,
) -> DataFrame:
    """Build one message per late payment by a known customer. Bodies are plain text, so names need no escaping."""
    alerts = with_contact(
        find_late_payments(orders, payments, term_days), customers
    ).withColumns(
        {
            "order_date": utc_day("order_date").cast("string"),
            "currency": F.coalesce("currency", F.lit(DEFAULT_CURRENCY)),
        }
    )
    greeting_name = F.coalesce("customer_name", F.lit("customer"))
    body = F.format_string(
        _BODY_TEMPLATE,
        greeting_name,
        "order_id",
        "order_date",
        "total_amount",
        "currency",
        "days_to_pay",
        F.lit(term_days),
    )
    messages = alerts.withColumns(
        {"subject": F.format_string(_SUBJECT_TEMPLATE, "order_id"), "body": body}
    )
    return messages.select(*ALERT_MESSAGES_SCHEMA.names)


def write_payment_alerts(spark: SparkSession, zones: Zones) -> None:
    """Overwrite the alert table from the processed zone. The table is empty if there are no late payments."""
    inputs = [read_processed(spark, zones, table) for table in ALERT_INPUTS]
    overwrite_table(build_alert_messages(*inputs), zones.path("alerts", ALERT_TABLE))
