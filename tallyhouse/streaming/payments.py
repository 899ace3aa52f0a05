"""Streaming payment alerts and failure rates. Raw rows are evaluated individually, without deduplication by ID."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.rules import PAYMENT_TERM_DAYS, all_not_null, is_failed_status
from tallyhouse.operators.joins import skew_join
from tallyhouse.streaming.job import MergingJob
from tallyhouse.streaming.state import flag_new_rows
from tallyhouse.tables import DATE, DOUBLE, INT, LONG, ORDERS, PAYMENTS, STRING, columns

EVENTS_SCHEMA = columns(
    order_id=STRING, order_date=DATE, payment_id=STRING, payment_date=DATE
)
DELAY_ALERTS_SCHEMA = columns(
    order_id=STRING,
    order_date=DATE,
    payment_id=STRING,
    payment_date=DATE,
    days_to_pay=INT,
)
UNPAID_ORDERS_SCHEMA = columns(order_id=STRING, order_date=DATE, due_date=DATE)
FAILURE_RATES_SCHEMA = columns(
    window_start=DATE,
    payment_method=STRING,
    attempts=LONG,
    failures=LONG,
    failure_rate=DOUBLE,
)


def _union_order_payment_events(
    raw_orders: DataFrame, raw_payments: DataFrame
) -> DataFrame:
    """Union valid, dated orders and payments. Each row has either an ``order_date`` or a ``payment_date``."""
    orders = raw_orders.where(
        ORDERS.rule.passes() & all_not_null("order_id", "order_date")
    )
    payments = raw_payments.where(
        PAYMENTS.rule.passes() & all_not_null("order_id", "payment_date")
    )
    return orders.unionByName(payments, allowMissingColumns=True).select(
        *EVENTS_SCHEMA.names
    )


class DelayedPaymentAlerts(MergingJob):
    """Emits one alert per late payment, in the first batch in which both the payment and its order have been seen.

    A stream-stream join would keep all of an order's payments in one task's state indefinitely. Instead, the state
    tracks each distinct event and, per order, its order dates and the batches that contained its payments. New
    payments are joined to those dates. The batches are reread from the payment log only when an order arrives
    after its payments.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._payments = self._log("payments", EVENTS_SCHEMA)
        self._alerts = self._log("delayed_payments", DELAY_ALERTS_SCHEMA)

    def changes(self, raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
        """Emit one row per event, plus one per order with a null ``event``. Batches are identified by timestamp."""
        event = F.struct(*EVENTS_SCHEMA.names[1:])
        batch_time = F.col("batch_time")
        events = _union_order_payment_events(raw_orders, raw_payments).withColumn(
            "batch_time", F.unix_micros(F.current_timestamp())
        )
        exploded = events.withColumn("event", F.explode(F.array(event, F.lit(None))))
        return exploded.groupBy("order_id", "event").agg(
            F.max(batch_time).alias("batch_time"),
            (F.min(batch_time) == F.max(batch_time)).alias("is_new"),
            F.collect_set(F.when(F.isnull("event"), F.col("order_date"))).alias("days"),
            F.collect_set(
                F.when(F.isnull("event") & all_not_null("payment_date"), batch_time)
            ).alias("paid_in"),
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        batch = self._stored(batch)
        orders = batch.where(F.isnull("event"))
        new_events = batch.where(all_not_null("event") & F.col("is_new")).select(
            "order_id", "event.*"
        )
        orders_with_new_dates = orders.where(~F.col("is_new")).join(
            new_events.where(all_not_null("order_date")), "order_id", "semi"
        )
        # Safe to collect: there is at most one timestamp per batch processed so far.
        payment_batch_times = {
            row[0]
            for row in orders_with_new_dates.select(F.explode("paid_in"))
            .distinct()
            .collect()
        }
        if first_row := batch.select("batch_time").first():
            self._payments.write(
                new_events.where(all_not_null("payment_date")), first_row.batch_time
            )
            prior_payments = self._payments.read_versions(
                sorted(payment_batch_times - {first_row.batch_time})
            ).drop("version")
            order_dates = orders.select(
                "order_id", F.explode("days").alias("order_date")
            )
            self._alerts.write(
                self._late(order_dates, new_events).unionByName(
                    self._late(new_events, prior_payments)
                ),
                batch_id,
            )

    @staticmethod
    def _late(order_events: DataFrame, payment_events: DataFrame) -> DataFrame:
        orders = order_events.where(all_not_null("order_date")).select(
            "order_id", "order_date"
        )
        payments = payment_events.where(all_not_null("payment_date")).drop("order_date")
        return (
            skew_join(payments, orders, ["order_id"])
            .withColumn("days_to_pay", F.datediff("payment_date", "order_date"))
            .where(F.col("days_to_pay") > PAYMENT_TERM_DAYS)
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class UnpaidOrderAlerts(MergingJob):
    """Tracks orders that were due before ``today`` and had no valid payment by their due date.

    An order with no on-time payment is stored immediately, and deleted if such a payment arrives later. The
    due date filter is applied at read time, so orders become overdue without any new input.
    """

    def __init__(self, spark: SparkSession, folder: str, today: date | None = None):
        super().__init__(spark, folder)
        self._today = today
        self._unpaid = self._table(
            "unpaid_orders", UNPAID_ORDERS_SCHEMA, "order_id", "order_date"
        )

    def changes(self, raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
        return (
            _union_order_payment_events(raw_orders, raw_payments)
            .groupBy("order_id")
            .agg(
                F.collect_set("order_date").alias("days"),
                F.min("payment_date").alias("first_paid"),
            )
            .withColumn("order_date", F.explode("days"))
            .withColumn("due_date", F.date_add("order_date", PAYMENT_TERM_DAYS))
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        is_paid_on_time = all_not_null("first_paid") & (
            F.col("first_paid") <= F.col("due_date")
        )
        self._unpaid.commit(batch, batch_id, removed=is_paid_on_time)

    def read(self) -> DataFrame:
        today = F.lit(self._today) if self._today else utc_day(F.current_timestamp())
        return self._unpaid.read().where(F.col("due_date") < today)


class PaymentFailureRates(MergingJob):
    """Computes the failure rate per payment method over a sliding window of ``window_days`` with a one-day slide."""

    def __init__(self, spark: SparkSession, folder: str, window_days: int = 7):
        super().__init__(spark, folder)
        self._days = window_days
        self._rates = self._table(
            "failure_rates", FAILURE_RATES_SCHEMA, "window_start", "payment_method"
        )

    def changes(self, raw_payments: DataFrame) -> DataFrame:
        return flag_new_rows(raw_payments.where(all_not_null("payment_date"))).where(
            "is_new"
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        daily_counts = batch.groupBy("payment_date", "payment_method").agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failed_status("payment_status")).alias("failures"),
        )
        window_starts = F.sequence(
            F.date_sub("payment_date", self._days - 1), "payment_date"
        )
        rates = (
            self._rates.read(before=batch_id)
            .unionByName(
                daily_counts.withColumn("window_start", F.explode(window_starts)),
                allowMissingColumns=True,
            )
            .groupBy(*self._rates.key)
            .agg(
                F.sum("attempts").alias("attempts"),
                F.sum("failures").alias("failures"),
                F.bool_or(all_not_null("payment_date")).alias("has_changed"),
            )
            .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
        )
        self._rates.commit(rates.where("has_changed"), batch_id)

    def read(self) -> DataFrame:
        return self._rates.read()
