"""Top-N rows per group.

A rank filter placed directly on its window is planned as a ``WindowGroupLimit`` on both sides of the
shuffle. Each input partition therefore shuffles only its local top rows, regardless of group size.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tie_break_order(columns: Sequence[str]) -> list[Column]:
    """Return the project's standard tie-break order: columns left to right, ascending, nulls last."""
    return [F.col(name).asc_nulls_last() for name in columns]


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows of each group, preserving all columns. Null is treated like any other key."""
    temp_col = f"position_{uuid.uuid4().hex}"
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn(temp_col, row_number)
        .where(F.col(temp_col) <= count)
        .drop(temp_col)
    )


def top_ranked_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the rows whose ``rank`` in their group is at most ``limit``. Tied rows share a rank and are all kept."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)
