"""Deduplicate, validate and cast raw rows to produce the processed tables."""

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import midnight_utc
from tallyhouse.operators.sieve import Sieve
from tallyhouse.operators.top import tie_break_order, first_n_per_group
from tallyhouse.tables import Table


def deduplicate_by_id(raw_df: DataFrame, table: Table) -> DataFrame:
    """Keep one complete row per id, choosing the first in sort order so the result is deterministic."""
    return first_n_per_group(raw_df, [table.key], tie_break_order(raw_df.columns))


def cast_dates_to_timestamps(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumns(
        {name: midnight_utc(name) for name in table.date_columns if name in df.columns}
    )


def clean(raw_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate by id, keep the rows that pass the table's validation rule, and cast dates to timestamps.

    Deduplication runs before validation, so an id is dropped if its selected row is invalid,
    even if one of its duplicates would have passed.
    """
    return _filter_valid_rows(deduplicate_by_id(raw_df, table), table)


def clean_with_minimal_shuffle(raw_df: DataFrame, table: Table) -> DataFrame:
    """Like ``clean``, but for writes: scan ``raw_df`` three times and shuffle full rows only for possible duplicates."""
    keys = [table.key]
    duplicate_filter = Sieve.of_repeated(raw_df, keys)
    return _filter_valid_rows(
        duplicate_filter.others(raw_df, keys).unionByName(
            deduplicate_by_id(duplicate_filter.candidates(raw_df, keys), table)
        ),
        table,
    )


def _filter_valid_rows(df: DataFrame, table: Table) -> DataFrame:
    if table.rule:
        df = df.where(table.rule.passes())
    return cast_dates_to_timestamps(df, table)
