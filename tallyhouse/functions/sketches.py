"""Mergeable, fixed-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's distinct non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch does not support dates or doubles and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _REGISTER_BITS
    )
