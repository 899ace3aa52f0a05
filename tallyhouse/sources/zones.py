"""Storage zones and table paths for the daily pipeline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.csv_files import read_csv
from tallyhouse.tables import Table, require_schema

ZONE_NAMES = ("raw", "processed", "curated", "alerts")


@dataclass(frozen=True)
class Zones:
    """The base path of each zone and the raw file name template. Zones may be on different file systems."""

    raw: str
    processed: str
    curated: str
    alerts: str
    raw_name: str = "{table}.csv"

    @classmethod
    def under(cls, root: str) -> "Zones":
        return cls(*(f"{root}/{zone}" for zone in ZONE_NAMES))

    def raw_csv(self, table: Table) -> str:
        """Return the path of a table's raw export, either a single CSV file or a directory of CSV files."""
        return f"{self.raw}/{self.raw_name.format(table=table.name)}"

    def path(self, zone: str, table_name: str) -> str:
        return f"{getattr(self, zone)}/{table_name}"


def read_raw(spark: SparkSession, zones: Zones, table: Table) -> DataFrame:
    """Read a table's raw CSV with its declared schema."""
    return read_csv(spark, zones.raw_csv(table), table.schema)


def read_processed(spark: SparkSession, zones: Zones, table: Table) -> DataFrame:
    """Read a processed table and validate it against its declared schema."""
    df = spark.read.parquet(zones.path("processed", table.name))
    return require_schema(df, table.processed_schema, f"processed/{table.name}")
