"""Load tables from the raw zone into the processed zone."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import clean_with_minimal_shuffle
from tallyhouse.sources.parquet import overwrite_table
from tallyhouse.sources.zones import Zones, read_raw
from tallyhouse.tables import Table, get_table


def process_table(spark: SparkSession, table_name: str, zones: Zones) -> None:
    """Read a table's raw CSV with its declared schema, clean it and overwrite the processed table.

    The job fails if the header does not match the schema, or on any read or write error.
    """
    table = get_table(table_name)
    store_processed(read_raw(spark, zones, table), table, zones)


def store_processed(raw_df: DataFrame, table: Table, zones: Zones) -> None:
    overwrite_table(
        clean_with_minimal_shuffle(raw_df, table), zones.path("processed", table.name)
    )
