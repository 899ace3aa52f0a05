"""Stateful deduplication across an entire stream.

Both functions use aggregations, so Spark partially aggregates each input partition before the shuffle.
``dropDuplicates`` does not, so all duplicates of a hot key would go to one task. It also keeps whichever
row arrives first, which would make results depend on arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_row_per_key(
    stream: DataFrame,
    keys: Sequence[str],
    first_by: Sequence[Column] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the first row so far per key, ordered by ``first_by`` and then all columns left to right, nulls last.

    ``also`` lists additional aggregates to compute over all rows for the key.
    """
    value_cols = [name for name in stream.columns if name not in keys]
    sort_key = [
        expr
        for column in (*first_by, *map(F.col, value_cols))
        for expr in (column.isNull(), column)
    ]
    first_rows = stream.groupBy(*keys).agg(
        F.min(F.struct(*sort_key)).alias("leader"), *also
    )
    return first_rows.withColumns(
        {name: F.col("leader")[name] for name in value_cols}
    ).drop("leader")


def flag_new_rows(stream: DataFrame) -> DataFrame:
    """Return each batch's distinct rows, with ``is_new`` true unless the row appeared in an earlier batch."""
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*stream.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
