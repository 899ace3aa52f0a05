"""The SCD Type 2 customer dimension, built from the update log or maintained from full snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import midnight_utc
from tallyhouse.functions.rules import all_not_null
from tallyhouse.operators.cleaning import clean, cast_dates_to_timestamps
from tallyhouse.operators.ordered import find_change_points
from tallyhouse.operators.top import tie_break_order, first_n_per_group
from tallyhouse.sources.parquet import store_table
from tallyhouse.sources.versioned import UpsertTable
from tallyhouse.sources.zones import Zones
from tallyhouse.tables import BOOLEAN, CUSTOMERS, TIMESTAMP, extend_schema

HISTORY_TABLE = "customer_scd2_history"

TRACKED_COLUMNS = tuple(CUSTOMERS.schema.names[1:])
UPDATE_KEY = ("customer_id", "changed_at")

CUSTOMER_DIMENSION_SCHEMA = extend_schema(
    CUSTOMERS.processed_schema,
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
    is_current=BOOLEAN,
)


def dimension_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark,
        path,
        CUSTOMER_DIMENSION_SCHEMA,
        ["customer_id", "effective_from"],
        sorted_by=["customer_id"],
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null customer ID and change timestamp."""
    return updates.where(all_not_null(*UPDATE_KEY)).select(
        *UPDATE_KEY, *TRACKED_COLUMNS
    )


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Keep one update per customer and timestamp, taking the first when sorted by the tracked columns."""
    return first_n_per_group(
        filter_valid_updates(updates), UPDATE_KEY, tie_break_order(TRACKED_COLUMNS)
    )


def build_customer_versions(updates: DataFrame) -> DataFrame:
    """Build a version for each deduplicated update that changes a tracked column, effective until the next one."""
    changes = cast_dates_to_timestamps(
        find_change_points(updates, ["customer_id"], "changed_at", TRACKED_COLUMNS),
        CUSTOMERS,
    )
    return changes.select(
        "customer_id",
        *TRACKED_COLUMNS,
        F.col("changed_at").alias("effective_from"),
        F.col("next_run.changed_at").alias("effective_to"),
        F.col("next_run").isNull().alias("is_current"),
    )


def store_history(updates: DataFrame, zones: Zones) -> DataFrame:
    """Build the full dimension from the update log, write it to the curated zone, and return it."""
    return store_table(
        build_customer_versions(deduplicate_updates(updates)),
        zones.path("curated", HISTORY_TABLE),
    )


def snapshot_changes(current: DataFrame, snapshot: DataFrame, as_of: date) -> DataFrame:
    """Compare a raw full snapshot with the ``current`` versions and return the versions to expire and insert.

    Customers are left unchanged if they are missing from the snapshot or their current version is newer
    than it. A version that starts on the snapshot date is updated in place to avoid a zero-length interval.
    """
    snapshot_ts = midnight_utc(F.lit(as_of))

    def build_version(
        side: str, effective_from: Column, effective_to: Column
    ) -> Column:
        return F.struct(
            *(F.col(f"{side}.{name}").alias(name) for name in TRACKED_COLUMNS),
            effective_from.alias("effective_from"),
            effective_to.alias("effective_to"),
            effective_to.isNull().alias("is_current"),
        )

    incoming = clean(snapshot.where(all_not_null("customer_id")), CUSTOMERS).select(
        "customer_id", F.struct(*TRACKED_COLUMNS).alias("new")
    )
    existing = current.select(
        "customer_id",
        F.struct(*TRACKED_COLUMNS).alias("old"),
        F.col("effective_from").alias("since"),
    )
    changed = incoming.join(existing, "customer_id", "left").where(
        F.col("old").isNull()
        | ((F.col("old") != F.col("new")) & (F.col("since") <= snapshot_ts))
    )
    new_version = build_version("new", snapshot_ts, F.lit(None).cast("timestamp"))
    expired_version = build_version("old", F.col("since"), snapshot_ts)
    versions = F.when(
        F.col("since") < snapshot_ts, F.array(expired_version, new_version)
    ).otherwise(F.array(new_version))
    return changed.select("customer_id", F.inline(versions))


def merge_snapshot(dimension: UpsertTable, snapshot: DataFrame, as_of: date) -> None:
    """Merge a snapshot into the stored dimension in a single commit. The merge is idempotent."""
    dimension.commit(
        snapshot_changes(dimension.read().where("is_current"), snapshot, as_of)
    )
