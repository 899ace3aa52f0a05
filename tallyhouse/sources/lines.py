"""Read text files as numbered lines and assemble them into CSV records. A file need not fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import (
    has_malformed_closing_quote,
    is_complete_record,
    strip_quoted_values,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    with_running_max,
    with_running_sums,
    with_previous_row,
)
from tallyhouse.workspace import materialize

Paths = str | Sequence[str]

_POSITION_COLUMNS = ["file", "line_no"]


class MalformedCsv(ValueError):
    """Raised when invalid quoting makes a file's record boundaries ambiguous."""


def open_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files recursively, splitting on line feeds only. Carriage returns are preserved."""
    return spark.read.text(
        paths if isinstance(paths, str) else list(paths),
        lineSep="\n",
        recursiveFileLookup=True,
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``file`` and a 1-based ``line_no`` to the output of ``open_lines``, without shuffling the lines.

    Lines are numbered within each file split, and only per-split aggregates are shuffled to compute the offsets.
    """
    indexed_lines = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("sequence"),
        "value",
    )
    indexed_lines = materialize(indexed_lines, "lines")
    split_stats = indexed_lines.groupBy("file", "piece").agg(
        F.max("sequence").alias("last"), F.count("*").alias("lines")
    )
    offset = F.sum("lines").over(Window.partitionBy("file").orderBy("piece")) - F.col(
        "last"
    )
    split_offsets = materialize(
        split_stats.select("file", "piece", offset.alias("offset")), "line-offsets"
    )
    line_no = (F.col("sequence") + F.col("offset")).alias("line_no")
    return lookup_join(indexed_lines, split_offsets, ["file", "piece"]).select(
        "file", line_no, "value"
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def assemble_csv_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Merge numbered lines spanned by a quoted value into one record, keeping the first line's ``line_no``.

    An unmatched quote would consume subsequent records, so ``MalformedCsv`` is raised unless every open quote
    is closed at the end of a field and every multiline record has exactly ``num_fields`` fields.
    """
    spans = _find_multiline_spans(lines).select(
        "file", "first", F.explode(F.sequence("first", "last")).alias("line_no")
    )
    spans = materialize(spans, "spanned-lines")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    multiline_df = (
        lookup_join(lines, spans, _POSITION_COLUMNS)
        .groupBy("file", "first")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    multiline_df = materialize(
        multiline_df.toDF(*_POSITION_COLUMNS, "value"), "joined-lines"
    )
    records = lookup_join(lines, spans, _POSITION_COLUMNS, "anti").unionByName(
        multiline_df
    )

    unquoted_text = strip_quoted_values(strip_carriage_return(F.col("value")))
    _raise_if_malformed(
        multiline_df.where(F.size(F.split(unquoted_text, ",")) != num_fields),
        "a quote takes in the lines after it",
    )
    _raise_if_malformed(
        records.where(unquoted_text.contains("\r")),
        "a carriage return stands outside quotes",
    )
    return records.withColumn("value", strip_carriage_return(F.col("value")))


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record.

    Whether a line ends inside quotes depends on whether it starts inside them. Most lines preserve this quote
    state, some toggle it, and the rest reset it to a fixed value. The state at any line is therefore the value
    from the last reset combined with the parity of the toggles since then.
    """
    text = strip_carriage_return(F.col("value"))
    quote_flags = lines.where(F.col("value").contains('"')).select(
        *_POSITION_COLUMNS,
        (~is_complete_record(text)).cast("int").alias("opens"),
        (~is_complete_record(F.concat(F.lit('"'), text)))
        .cast("int")
        .alias("stays_open"),
        has_malformed_closing_quote(text).alias("closes_badly"),
    )
    quote_flags = quote_flags.withColumn(
        "flips", (F.col("opens") > F.col("stays_open")).cast("int")
    )
    quote_flags = with_running_sums(quote_flags, ["file"], ["line_no"], ["flips"])
    state_reset = F.struct(
        "line_no", (F.col("opens") + F.col("flips_before")).alias("parity")
    )
    quote_flags = quote_flags.withColumn(
        "setting", F.when(F.col("opens") == F.col("stays_open"), state_reset)
    )
    quote_flags = with_running_max(quote_flags, ["file"], ["line_no"], "setting")

    starts_in_quotes = (
        F.zeroifnull("setting_before.parity") + F.col("flips_before")
    ) % 2 == 1
    ends_in_quotes = (
        F.when(starts_in_quotes, F.col("stays_open")).otherwise(F.col("opens")) == 1
    )
    is_malformed = starts_in_quotes & F.col("closes_badly")
    transitions = quote_flags.where((starts_in_quotes != ends_in_quotes) | is_malformed)
    transitions = materialize(
        transitions.select(
            *_POSITION_COLUMNS,
            ends_in_quotes.alias("opens"),
            is_malformed.alias("is_broken"),
        ),
        "quotes",
    )

    transitions = with_previous_row(
        transitions, ["file"], [F.desc("line_no")], ["line_no", "is_broken"]
    ).where("opens")
    _raise_if_malformed(
        transitions.where(F.coalesce("previous.is_broken", F.lit(True))),
        "a quote is not closed",
    )
    return transitions.select(
        "file", F.col("line_no").alias("first"), F.col("previous.line_no").alias("last")
    )


def _raise_if_malformed(malformed_df: DataFrame, reason: str) -> None:
    if (
        first_error := malformed_df.select(*_POSITION_COLUMNS)
        .orderBy(*_POSITION_COLUMNS)
        .first()
    ):
        raise MalformedCsv(
            f"In line {first_error.line_no} of {first_error.file}, {reason}."
        )
