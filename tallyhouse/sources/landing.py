"""The landing area, where CSV files are delivered as ``<table>/<day>/<file>.csv``.

This module converts between the two representations of a delivery: the files themselves, and a table of
their unparsed lines (``file_name``, ``line_no``, ``line_text``) that can be archived and validated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import parse_typed_value
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.sources import files
from tallyhouse.sources.lines import (
    Paths,
    number_lines,
    open_lines,
    strip_carriage_return,
)
from tallyhouse.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, Table
from tallyhouse.workspace import materialize

DELIVERED_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS)

# Restored files are split into part files of at most this many data lines, so no single task writes a large file.
LINES_PER_PART = 250_000
_RESTORED_PART_PATTERN = r"^[^/]+/file_name=([^/]+)/skipped=(\d+)/"


def folder_name() -> Column:
    """Return the top-level folder of ``file_name``, which identifies the target table."""
    return F.substring_index("file_name", "/", 1)


def belongs_to_table(table: Table) -> Column:
    return F.col("file_name").startswith(f"{table.name}/")


def is_header_line() -> Column:
    return F.col("line_no") == 1


def is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.trim("line_text") != "")


def _decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _relative_path(spark: SparkSession, landing_path: str, path: Column) -> Column:
    return F.substr(path, F.lit(len(files.qualify_path(spark, landing_path)) + 2))


def _original_file_name(relative_path: Column) -> Column:
    encoded_name = F.regexp_extract(relative_path, _RESTORED_PART_PATTERN, 1)
    return (
        F.when(encoded_name != "", _decode_path(encoded_name))
        .otherwise(relative_path)
        .alias("file_name")
    )


def list_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """List the ``path`` and ``file_name`` of all non-empty files in the landing area, without opening them."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_path)
    )
    return listing.select(
        "path", _original_file_name(_relative_path(spark, landing_path, F.col("path")))
    )


def read_lines(
    spark: SparkSession, landing_path: str, paths: Paths | None = None
) -> DataFrame:
    """Read numbered lines from all landing files, or only those at ``paths``. Supports LF and CRLF line endings."""
    lines = number_lines(open_lines(spark, landing_path if paths is None else paths))
    relative_path = _relative_path(spark, landing_path, _decode_path(F.col("file")))
    offset = F.zeroifnull(
        F.regexp_extract(relative_path, _RESTORED_PART_PATTERN, 2).try_cast("long")
    )
    # Materialize the names so they are decoded once per file. A filter on them would otherwise decode them per line.
    file_names = (
        lines.select("file")
        .distinct()
        .select("file", _original_file_name(relative_path), offset.alias("skipped"))
    )
    lines = lookup_join(lines, materialize(file_names, "file-names"), ["file"])
    return lines.where(~is_header_line() | (F.col("skipped") == 0)).select(
        "file_name",
        (F.col("line_no") + F.col("skipped")).alias("line_no"),
        strip_carriage_return(F.col("value")).alias("line_text"),
    )


def restore_files(
    lines: DataFrame,
    table: Table,
    landing_path: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write a table's archived lines back to the landing area so they can be reloaded.

    Each file becomes a folder ``<table>/file_name=<name>/`` of part files, partitioned by the number of preceding
    data lines. Every part starts with the file's header, or with an empty line if the header is missing.
    """
    offset = (
        F.floor(F.greatest(F.col("line_no") - 2, F.lit(0)) / lines_per_part)
        * lines_per_part
    )
    table_lines = lines.where(belongs_to_table(table)).withColumn("skipped", offset)
    data_lines = table_lines.where(F.col("line_no") > 1)
    file_headers = (
        table_lines.where(is_header_line()).select("file_name", "line_text").distinct()
    )
    part_headers = (
        skew_join(
            table_lines.select("file_name", "skipped").distinct(),
            file_headers,
            ["file_name"],
            "left",
        )
        .fillna({"line_text": ""})
        .withColumn("line_no", F.lit(1))
    )
    output_df = part_headers.unionByName(data_lines).repartition("file_name", "skipped")
    output_df = output_df.sortWithinPartitions("file_name", "skipped", "line_no").drop(
        "line_no"
    )
    output_df.write.mode("append").partitionBy("file_name", "skipped").text(
        f"{landing_path}/{table.name}", lineSep="\r\n"
    )


def cast_to_declared_types(table: Table) -> list[Column]:
    """Cast the table's string columns to their declared types. An invalid value nulls only that field."""
    return [
        parse_typed_value(F.col(field.name), field.dataType).alias(field.name)
        for field in table.schema
    ]
