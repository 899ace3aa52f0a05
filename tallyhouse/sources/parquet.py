"""Read and write Parquet tables, either unpartitioned or partitioned by order date."""

import uuid
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.concurrency import repartition_for_compute
from tallyhouse.sources import files
from tallyhouse.workspace import temporary_folder

DATE_COLUMN = "order_date"

# Maximum number of keys pushed down as an IN list. Affects data skipping only, never the join result.
MAX_IN_LIST_KEYS = 1000

Dates = Collection[date | None]


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, which avoids schema inference and supports empty tables."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def overwrite_table(
    rows: DataFrame, path: str, is_complete: bool = True, by_date: bool = False
) -> None:
    """Overwrite the table, omitting the ``_SUCCESS`` marker if ``is_complete`` is false."""
    options = (
        {}
        if is_complete
        else {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    )
    writer = (
        files.compressed_writer(rows)
        .mode("overwrite")
        .options(partitionOverwriteMode="static", **options)
    )
    writer.parquet(path, partitionBy=DATE_COLUMN if by_date else None)


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table and return a DataFrame backed by the written files."""
    overwrite_table(rows, path)
    return read_table(rows.sparkSession, path, rows.schema)


def _date_partitioned_writer(
    rows: DataFrame, few_rows_per_date: bool
) -> DataFrameWriter:
    """Return a writer that shuffles by date, so each partition gets a few large files instead of one per task.

    Rebalancing sizes tasks by bytes and splits a skewed date, such as a sale day, along with any date that
    hashes to the same shuffle partition. A small aggregate would be coalesced into one task that writes every
    partition sequentially, so ``few_rows_per_date`` distributes the dates across cores instead.
    """
    repartitioned = (
        repartition_for_compute(rows, DATE_COLUMN)
        if few_rows_per_date
        else rows.hint("rebalance", DATE_COLUMN)
    )
    return (
        files.compressed_writer(repartitioned)
        .mode("overwrite")
        .partitionBy(DATE_COLUMN)
    )


def overwrite_by_date(
    rows: DataFrame, path: str, few_rows_per_date: bool = False
) -> None:
    """Overwrite the table with ``order_date=YYYY-MM-DD`` partitions, dropping all existing partitions."""
    _date_partitioned_writer(rows, few_rows_per_date).option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


def overwrite_date_partitions(
    rows: DataFrame, path: str, few_rows_per_date: bool = False
) -> None:
    """Overwrite only the date partitions present in ``rows``."""
    _date_partitioned_writer(rows, few_rows_per_date).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def date_partition_path(path: str, day: date | None) -> str:
    return f"{path}/{DATE_COLUMN}={day or '__HIVE_DEFAULT_PARTITION__'}"


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, partition_paths: Sequence[str]
) -> DataFrame:
    """Read the given partition directories without listing the rest of the table."""
    reader = spark.read.schema(schema)
    if partition_paths:
        reader = reader.option("basePath", path)
    return reader.parquet(*partition_paths).select(*schema.names)


def read_date_partitions(
    spark: SparkSession, path: str, schema: StructType, dates: Dates
) -> DataFrame:
    partition_paths = (date_partition_path(path, day) for day in dates)
    return read_partitions(
        spark,
        path,
        schema,
        [folder for folder in partition_paths if files.exists(spark, folder)],
    )


def collect_distinct_dates(rows: DataFrame) -> set[date | None]:
    """Collect the distinct order dates. The result size is bounded by the date range, not the row count."""
    return {row[DATE_COLUMN] for row in rows.select(DATE_COLUMN).distinct().collect()}


def is_in_dates(date_col: Column, dates: Dates) -> Column:
    """Return a predicate that tests whether ``date_col`` is in ``dates``, where ``None`` matches null."""
    # Use SQL literals: Python dates go through Java's legacy calendar, which rejects or shifts mistyped early years.
    in_list = date_col.isin(
        [F.expr(f"DATE '{day}'") for day in dates if day is not None]
    )
    return in_list | date_col.isNull() if None in dates else in_list


def key_pushdown_filter(
    keys: DataFrame, key_name: str, max_in_list_keys: int = MAX_IN_LIST_KEYS
) -> Column:
    """Build a pushdown predicate on ``keys`` to skip pages of a table sorted by the string column ``key_name``.

    Uses an IN list for small key sets and a min/max range for large ones. False positives are possible, so the
    filter must be followed by a join. Null keys may be filtered out. ``keys`` is scanned up to twice, so it
    should be materialized.
    """
    key = F.col(key_name)
    key_count, min_key, max_key, all_valid_utf8 = keys.agg(
        F.count(key), F.min(key), F.max(key), F.every(F.is_valid_utf8(key))
    ).first()
    if not all_valid_utf8:
        # Invalid UTF-8 bytes would not survive a round trip through Python.
        return F.lit(key_count > 0)
    if key_count > max_in_list_keys:
        return key.between(min_key, max_key)
    return key.isin([value for (value,) in keys.select(key).dropna().collect()])


def replace_dates(
    rows: DataFrame, path: str, dates: Dates, few_rows_per_date: bool = False
) -> None:
    """Overwrite the partitions for ``dates``, clearing any with no new rows. Other partitions are untouched."""
    spark = rows.sparkSession
    with temporary_folder(spark, "replacement") as temp_dir:
        rows = store_table(
            rows.where(is_in_dates(F.col(DATE_COLUMN), dates)), f"{temp_dir}/dates"
        )
        overwrite_date_partitions(rows, path, few_rows_per_date)
        dates_to_clear = [
            day
            for day in set(dates) - collect_distinct_dates(rows)
            if files.exists(spark, date_partition_path(path, day))
        ]
    if dates_to_clear:
        _clear_date_partitions(spark, path, rows.schema, dates_to_clear)


def _clear_date_partitions(
    spark: SparkSession, path: str, schema: StructType, dates: Dates
) -> None:
    """Clear each partition with a static overwrite, since dynamic overwrite skips partitions with no new rows."""
    view = f"dated_table_{uuid.uuid4().hex}"
    spark.read.schema(schema).option("partitionOverwriteMode", "static").parquet(
        path
    ).createTempView(view)
    empty_df = spark.range(0).select(
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in schema
            if field.name != DATE_COLUMN
        )
    )
    try:
        for day in dates:
            value = f"'{day.isoformat()}'" if day else "NULL"
            spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({DATE_COLUMN} = {value}) TABLE {{rows}}",
                rows=empty_df,
            )
    finally:
        spark.catalog.dropTempView(view)
