"""Notices that tell the data engineers how each task of a run ended. They are stored, not sent."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import files
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.parquet import overwrite_table, read_table
from tallyhouse.sources.zones import Zones
from tallyhouse.tables import DATE, EMPLOYEES, INT, LONG, STRING, TIMESTAMP, columns

# The team and role of the employees who receive job notices. Both must match exactly.
NOTICE_TEAM = "Tech Team"
NOTICE_ROLE = "Data Engineer"

SUCCESS, FAILURE = "SUCCESS", "FAILURE"

NOTICE_TABLE = "job_notices"
JOB_NOTICES_SCHEMA = columns(
    run_date=DATE,
    attempt=INT,
    zone=STRING,
    stage=STRING,
    table_name=STRING,
    outcome=STRING,
    recipients=STRING,
    row_count=LONG,
    subject=STRING,
    body=STRING,
    recorded_at=TIMESTAMP,
)


def recipient_list(employees: DataFrame) -> DataFrame:
    """One row with the data engineers' addresses, sorted and joined. The size of that team bounds it."""
    engineers = employees.where(
        (F.col("team") == NOTICE_TEAM) & (F.col("role") == NOTICE_ROLE)
    )
    return engineers.agg(
        F.array_join(F.sort_array(F.collect_list("email")), ", ").alias(
            "recipient_list"
        ),
        F.count("email").alias("recipient_count"),
    )


def read_recipient_list(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read recipients from the raw employees CSV as strings, so the list does not depend on any task succeeding."""
    return recipient_list(read_csv(spark, zones.raw_csv(EMPLOYEES)))


def read_notices(spark: SparkSession, zones: Zones) -> DataFrame:
    return read_table(spark, zones.path("alerts", NOTICE_TABLE), JOB_NOTICES_SCHEMA)


@dataclass(frozen=True)
class NoticeBoard:
    """Records the job notices for one run date and attempt."""

    spark: SparkSession
    zones: Zones
    run_date: date
    attempt: int
    recipients: str

    @classmethod
    def for_new_attempt(
        cls, spark: SparkSession, zones: Zones, run_date: date, recipients: str
    ) -> "NoticeBoard":
        """Reserve the next attempt number. Numbers are unique across processes and never reused, even after a crash."""
        attempt_folders = files.glob_paths(spark, _attempt_folder(zones, run_date, "*"))
        candidates = count(
            max(
                (int(re.search(r"\d+$", folder)[0]) for folder in attempt_folders),
                default=0,
            )
            + 1
        )
        attempt = next(
            n
            for n in candidates
            if files.try_create_marker(
                spark, f"{_attempt_folder(zones, run_date, n)}/_STARTED"
            )
        )
        return cls(spark, zones, run_date, attempt, recipients)

    def succeeded(self, zone: str, stage: str, table_name: str, row_count: int) -> None:
        details = f"{row_count} rows are stored at {self.zones.path(zone, table_name)}."
        self._record(zone, stage, table_name, SUCCESS, details, row_count)

    def failed(self, zone: str, stage: str, table_name: str, error: Exception) -> None:
        self._record(
            zone, stage, table_name, FAILURE, f"{type(error).__name__}: {error}", None
        )

    def _record(
        self,
        zone: str,
        stage: str,
        table_name: str,
        outcome: str,
        details: str,
        row_count: int | None,
    ) -> None:
        now = datetime.now(UTC)
        subject = f"{outcome} of {table_name} ({stage}) in the run of {self.run_date}"
        values = {
            "zone": zone,
            "stage": stage,
            "outcome": outcome,
            "recipients": self.recipients,
            "row_count": row_count,
            "subject": subject,
            "body": f"{subject}, at {now:%Y-%m-%d %H:%M:%S} UTC.\n{details}",
            "recorded_at": now,
        }
        typed_columns = (
            F.lit(value).cast(JOB_NOTICES_SCHEMA[name].dataType).alias(name)
            for name, value in values.items()
        )
        notice = self.spark.range(0, 1, numPartitions=1).select(*typed_columns)
        overwrite_table(
            notice,
            f"{_attempt_folder(self.zones, self.run_date, self.attempt)}/table_name={table_name}",
        )


def _attempt_folder(zones: Zones, run_date: date, attempt: int | str) -> str:
    return f"{zones.path('alerts', NOTICE_TABLE)}/run_date={run_date}/attempt={attempt}"
