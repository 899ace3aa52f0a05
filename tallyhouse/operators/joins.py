"""Joins whose skewed partitions can always be split by adaptive query execution (AQE)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# With a few fixed-width columns, this many rows produce a hash table of tens of megabytes.
BROADCAST_ROWS = 500_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the left side's key columns. ``how`` is inner, left, semi or anti.

    Spark splits a skewed join partition across tasks only if both inputs come directly from
    a shuffle and no later step reuses the join's partitioning. A side that was just deduplicated or
    aggregated by the join key breaks that condition, sending a hot key (e.g. the walk-in account's orders) to
    one task. Also joining on the hash of the keys gives the join a partitioning that no upstream or
    downstream step shares. Broadcasting is not forced; Spark only broadcasts a side below its size threshold.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in right_aliases.items()
    ]
    hash_condition = F.xxhash64(*right_aliases) == F.xxhash64(*right_aliases.values())
    return left.join(
        right.withColumnsRenamed(right_aliases), [hash_condition, *key_conditions], how
    ).drop(*right_aliases.values())


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialized lookup table, counting its rows first and broadcasting it only if it is small."""
    is_small = lookup_df.count() <= BROADCAST_ROWS
    return skew_join(df, F.broadcast(lookup_df) if is_small else lookup_df, keys, how)


def as_of_join(df: DataFrame, states: DataFrame, key: str, date_col: str) -> DataFrame:
    """Add the latest ``state`` of each row's key as of the row's date, or null if there is none yet.

    ``states`` must have at most one row per key and date. Only the distinct keys and dates of ``df`` enter the
    window, so a key's window partition is bounded by the number of dates, regardless of its row count.
    """
    lookup_dates = df.select(key, date_col).distinct().withColumn("_asked", F.lit(True))
    timeline = states.withColumn("_asked", F.lit(False)).unionByName(
        lookup_dates, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_states = timeline.withColumn(
        "state", F.last("state", ignorenulls=True).over(running_window)
    ).where("_asked")
    return skew_join(
        df, as_of_states.select(key, date_col, "state"), [key, date_col], "left"
    )
