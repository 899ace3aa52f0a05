"""Header validation and column profiling for delivered CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import split_fields
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.sources.landing import (
    DELIVERED_TABLES,
    folder_name,
    is_data_line,
    is_header_line,
)


def line_fields() -> Column:
    return split_fields(F.col("line_text"))


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file that has a header, with the parsed column names in ``names``."""
    return lines.where(is_header_line()).select(
        "file_name", line_fields().alias("names")
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header against its table's declared schema.

    ``verdict`` is ``ok`` for an exact match, ``mismatch`` if columns are missing or unexpected, and
    ``misplaced`` if the expected columns are out of order or duplicated.
    """
    expected = F.coalesce(
        *(
            F.when(F.col("folder") == t.name, F.lit(t.schema.names))
            for t in DELIVERED_TABLES
        )
    )
    delivered_files = (
        lines.select("file_name").distinct().withColumn("folder", folder_name())
    )
    headers = (
        delivered_files.where(
            F.col("folder").isin([table.name for table in DELIVERED_TABLES])
        )
        .join(parse_file_headers(lines), "file_name", "left")
        .withColumns(
            {
                "expected": expected,
                "names": F.coalesce("names", F.array().cast("array<string>")),
            }
        )
    )
    missing = F.array_except("expected", "names")
    unexpected = F.filter("names", lambda name: ~F.array_contains("expected", name))
    header_status = (
        F.when(F.col("names") == F.col("expected"), "ok")
        .when(F.size(missing) + F.size(unexpected) == 0, "misplaced")
        .otherwise("mismatch")
    )
    return headers.select(
        "file_name",
        "folder",
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(unexpected, ",").alias("unexpected_columns"),
        header_status.alias("verdict"),
    )


def profile_text_columns(lines: DataFrame) -> DataFrame:
    """Return file, line and non-null counts and the maximum value length per folder and column name.

    Fields are pre-aggregated by position, so only a few rows per file are joined to the headers.
    """
    data_lines = lines.where(is_data_line())
    line_counts = data_lines.groupBy("file_name").agg(F.count("*").alias("data_lines"))
    position_stats = (
        data_lines.select(
            "file_name", F.posexplode_outer(line_fields()).alias("position", "value")
        )
        .groupBy("file_name", "position")
        .agg(
            F.count("value").alias("filled"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    header_columns = (
        parse_file_headers(lines)
        .select(
            "file_name", "names", F.posexplode("names").alias("position", "column_name")
        )
        .where(F.array_position("names", F.col("column_name")) == F.col("position") + 1)
    )
    return (
        header_columns.join(line_counts, "file_name", "left")
        .join(position_stats, ["file_name", "position"], "left")
        .groupBy(folder_name().alias("folder"), "column_name")
        .agg(
            F.count("*").alias("files"),
            sum_or_zero("data_lines").alias("data_lines"),
            sum_or_zero("filled").alias("filled"),
            F.max("max_length").alias("max_length"),
        )
    )
