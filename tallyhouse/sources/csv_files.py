"""Read and write CSV files with headers in a lossless RFC 4180 dialect.

Null is an empty field and an empty string is ``""``. Surrounding spaces, backslashes and line breaks are preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.csv_text import is_complete_record, split_fields
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.top import first_n_per_group
from tallyhouse.sources.lines import (
    Paths,
    assemble_csv_records,
    number_lines,
    open_lines,
)
from tallyhouse.tables import SchemaMismatch, to_string_schema, require_schema
from tallyhouse.workspace import materialize

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Spark's CSV reader skips lines that contain only spaces and control characters.
_VISIBLE_CHAR_PATTERN = r"[^\x00-\x20]"

_DIALECT = {
    "header": True,
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}

# Sentinel for nullValue that must not match any real value. Spark reads an empty field as null regardless,
# but with the default nullValue (an empty string) a quoted "" would be read as null too.
_NULL_MARKER = "\x00null\x00"

_READ_OPTIONS = {
    **_DIALECT,
    "nullValue": _NULL_MARKER,
    "enforceSchema": False,
    "recursiveFileLookup": True,
}

# Gzip files are not splittable, so cap the number of rows per file.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 250_000,
}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with a folder of CSV files, each with a header. ``read_csv`` reads plain or gzip output."""
    writer = df.write.mode("overwrite").options(
        **_DIALECT, **(_COMPRESSION_OPTIONS if compressed else {})
    )
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(
    spark: SparkSession, paths: Paths, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files or folders. Without a schema, columns are named from the header and read as strings.

    Line endings may be LF, CRLF or mixed, and blank lines are skipped. With a schema, malformed values become
    null and their rows are kept. A header mismatch in the first file raises ``SchemaMismatch`` immediately;
    Spark validates the other headers lazily. An unclosed quote raises ``MalformedCsv``.

    All uncompressed files are splittable. Files with multiline quoted values are assembled into records first.
    """
    paths, file_path = paths if isinstance(paths, str) else list(paths), F.col(
        "_metadata.file_path"
    )
    line = F.col("value")
    incomplete_lines = spark.read.text(paths, recursiveFileLookup=True).where(
        line.contains('"') & ~is_complete_record(line)
    )
    scans = (
        lambda: spark.read.options(**_READ_OPTIONS).csv(paths),
        incomplete_lines.select(file_path).distinct().collect,
    )
    header_df, multiline_files = run_concurrently(spark, lambda scan: scan(), scans)
    if schema is None:
        schema = header_df.schema
    require_schema(header_df, to_string_schema(schema), f"The CSV header of {paths}")

    single_line_df = spark.read.options(**_READ_OPTIONS).csv(paths, schema)
    if not multiline_files:
        return single_line_df
    is_multiline_file = file_path.isin([row.file_path for row in multiline_files])
    records = assemble_csv_records(
        number_lines(open_lines(spark, paths).where(is_multiline_file)), len(schema)
    )
    return single_line_df.where(~is_multiline_file).unionByName(
        _parse_records(records.where(line.rlike(_VISIBLE_CHAR_PATTERN)), schema)
    )


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Validate the first record of each file as its header, and parse the remaining records with ``from_csv``."""
    headers = materialize(first_n_per_group(records, ["file"], ["line_no"]), "headers")
    if mismatch := headers.where(
        split_fields(F.col("value")) != F.lit(schema.names)
    ).first():
        raise SchemaMismatch(
            f"The CSV header of {mismatch.file} does not match its declared schema: {mismatch.value}"
        )
    options = {name: str(value) for name, value in _READ_OPTIONS.items()}
    data_records = lookup_join(
        records, headers.drop("value"), ["file", "line_no"], "anti"
    )
    return data_records.select(
        F.inline(F.array(F.from_csv("value", schema.toDDL(), options)))
    )
