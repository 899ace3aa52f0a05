"""Raw rows rejected during cleaning, and ids with conflicting duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.top import tie_break_order
from tallyhouse.tables import Table

_FINAL = -1


def _rows_with_duplicate_or_invalid_ids(
    raw: DataFrame, table: Table, is_invalid: Column
) -> DataFrame:
    """Return all rows for ids that are duplicated or have an invalid row.

    These are only a few percent of the data. Prefiltering on id hashes avoids a full comparison of all other
    rows. A hash collision is harmless, as it only passes a valid row on to that comparison.
    """
    hashed = raw.withColumn("_id_hash", F.xxhash64(table.key))
    id_flags = hashed.groupBy("_id_hash").agg(
        ((F.count("*") > 1) | F.bool_or(is_invalid)).alias("is_doubtful")
    )
    return skew_join(hashed, id_flags.where("is_doubtful"), ["_id_hash"], "semi").drop(
        "_id_hash"
    )


def rejected_rows(raw: DataFrame, table: Table) -> DataFrame:
    """Return every raw row excluded from the processed table, with the rejection reason and the row as JSON.

    The duplicates are the output here, so they cannot be dropped before the shuffle as they are in cleaning.
    Each id's rows are ranked per input partition first, and only the top row of each is then ranked globally.
    """

    def is_first_in_group(group_column: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(table.key, group_column).orderBy(
                    *tie_break_order(raw.columns)
                )
            )
            == 1
        )

    is_invalid = ~table.rule.passes() if table.rule else F.lit(False)
    flagged = (
        _rows_with_duplicate_or_invalid_ids(
            raw.withColumn("_heat", F.spark_partition_id()), table, is_invalid
        )
        .withColumn(
            "_contest",
            F.when(is_first_in_group("_heat"), _FINAL).otherwise(F.col("_heat")),
        )
        .withColumn(
            "_survives", (F.col("_contest") == _FINAL) & is_first_in_group("_contest")
        )
    )
    reason = F.when(~F.col("_survives"), "duplicate")
    if table.rule:
        reason = reason.when(is_invalid, table.rule.reason)
    return flagged.where(reason.isNotNull()).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("record_id"),
        reason.alias("reason"),
        F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}).alias(
            "record"
        ),
    )


def key_conflicts(raw: DataFrame, table: Table) -> DataFrame:
    """Return the ids that have at least two distinct rows, with the columns in which they differ."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    duplicates = _rows_with_duplicate_or_invalid_ids(
        raw.where(F.col(table.key).isNotNull()), table, is_invalid=F.lit(False)
    )
    distinct_rows = duplicates.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    id_stats = distinct_rows.groupBy(F.col(table.key).alias("record_id")).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.concat_ws(
            ",", *(F.when(has_conflict(name), name) for name in raw.columns[1:])
        ).alias("differing_columns"),
    )
    return id_stats.where(F.col("distinct_rows") > 1).select(
        F.lit(table.name).alias("table_name"), "*"
    )
