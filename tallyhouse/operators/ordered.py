"""Exact window calculations over groups too large for one task.

A plain window sends a whole group to one task. That is the cheapest option for nearly all groups, so it is the
default. A hot group is range-partitioned by group keys and sort order into evenly sized slices. One window runs
within each slice. A second window runs over the few rows at the slice boundaries to propagate results across
slices. Both paths give the same results.

Throughout this module, ``order`` must define a total order within each group, with no ties.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.workspace import materialize

SortOrder = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]

# A group is hot if it has more rows than this, and more than one shuffle partition's share of all rows.
HOT_ROWS = 50_000


def _apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    apply_unsliced: Transform,
    apply_sliced: Transform,
) -> DataFrame:
    """Materialize the rows, then pass hot groups to ``apply_sliced`` and the rest to ``apply_unsliced``.

    There are fewer hot groups than shuffle partitions, so their hashes are safe to collect to the driver.
    """
    if not keys:
        return apply_sliced(rows)
    rows = materialize(rows, "groups")
    group_hash = F.xxhash64(*keys)
    row_count = rows.count()
    threshold = max(
        HOT_ROWS,
        row_count / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_groups = (
        rows.groupBy(group_hash).count().where(F.col("count") > threshold).collect()
        if row_count > threshold
        else []
    )
    if not hot_groups:
        return apply_unsliced(rows)
    is_hot = group_hash.isin([row[0] for row in hot_groups])
    return apply_unsliced(rows.where(~is_hot)).unionByName(
        apply_sliced(rows.where(is_hot))
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    return rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", F.spark_partition_id()
    )


def _slice_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy(*order)


def _group_boundary_rows(rows: DataFrame, is_boundary: Column) -> DataFrame:
    """Add the window partition key ``_lane``: -1 for all boundary rows, and the slice id for other rows."""
    return rows.withColumn("_lane", F.when(is_boundary, -1).otherwise(F.col("_slice")))


def _lane_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return Window.partitionBy(*keys, "_lane").orderBy(*order)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the preceding row, or null on a group's first row."""
    previous = F.lag(F.struct(*columns))
    slice_window = _slice_window(keys, order)
    boundary_window = _lane_window(keys, order)

    def apply_unsliced(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "previous", previous.over(Window.partitionBy(*keys).orderBy(*order))
        )

    def apply_sliced(df: DataFrame) -> DataFrame:
        per_slice = _range_partition(df, keys, order).withColumns(
            {
                "previous": previous.over(slice_window),
                "_is_last": F.lead("_slice").over(slice_window).isNull(),
            }
        )
        return (
            _group_boundary_rows(
                per_slice, F.col("previous").isNull() | F.col("_is_last")
            )
            .withColumn(
                "previous", F.coalesce("previous", previous.over(boundary_window))
            )
            .select(*rows.columns, "previous")
        )

    return _apply_by_group_size(rows, keys, apply_unsliced, apply_sliced)


def find_change_points(
    rows: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``value_cols`` differ from the preceding row's, using null-safe equality.

    Adds ``next_run``, a struct of ``time_col`` and ``value_cols`` from the group's next change point, if any.
    """
    state = F.struct(*value_cols)
    record = F.struct(time_col, *value_cols)
    slice_window = _slice_window(keys, [time_col])
    boundary_window = _lane_window(keys, [time_col])

    def find_run_starts(df: DataFrame, window: WindowSpec) -> DataFrame:
        changes = df.withColumn(
            "_repeats", F.lag(state).over(window).eqNullSafe(state)
        ).where(~F.col("_repeats"))
        return changes.withColumn("next_run", F.lead(record).over(window)).drop(
            "_repeats"
        )

    def apply_sliced(df: DataFrame) -> DataFrame:
        per_slice = find_run_starts(
            _range_partition(df, keys, [time_col]), slice_window
        ).withColumn("_run", F.row_number().over(slice_window))
        # A slice's first run may just continue the previous slice's last, so its second run is also a boundary row.
        return (
            _group_boundary_rows(
                per_slice, (F.col("_run") <= 2) | F.col("next_run").isNull()
            )
            .withColumn(
                "_repeats",
                (F.col("_run") == 1)
                & F.lag(state).over(boundary_window).eqNullSafe(state),
            )
            .where(~F.col("_repeats"))
            .withColumn(
                "next_run", F.coalesce("next_run", F.lead(record).over(boundary_window))
            )
            .select(*rows.columns, "next_run")
        )

    return _apply_by_group_size(
        rows,
        keys,
        lambda df: find_run_starts(df, Window.partitionBy(*keys).orderBy(time_col)),
        apply_sliced,
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    slice_window = _slice_window(keys, order)
    boundary_window = _lane_window(keys, order)
    boundary_exprs, output_exprs = {}, {}
    for name in columns:
        before_col = f"{name}_before"
        total_col = f"{name}_total"
        carry_col = f"_{name}_carried"
        boundary_exprs[carry_col] = aggregate(total_col).over(
            _preceding_frame(boundary_window)
        )
        boundary_exprs[total_col] = aggregate(total_col).over(_whole(boundary_window))
        output_exprs[before_col] = combine(
            F.first(carry_col).over(slice_window), F.col(before_col)
        )
        output_exprs[total_col] = F.first(total_col).over(slice_window)

    def add_aggregates(df: DataFrame, window: WindowSpec) -> DataFrame:
        exprs = {}
        for name in columns:
            exprs[f"{name}_before"] = combine(
                F.lit(None), aggregate(name).over(_preceding_frame(window))
            )
            exprs[f"{name}_total"] = aggregate(name).over(_whole(window))
        return df.withColumns(exprs)

    def apply_sliced(df: DataFrame) -> DataFrame:
        per_slice = add_aggregates(
            _range_partition(df, keys, order), slice_window
        ).withColumn("_is_first", F.row_number().over(slice_window) == 1)
        merged = (
            _group_boundary_rows(per_slice, F.col("_is_first"))
            .withColumns(boundary_exprs)
            .withColumns(output_exprs)
        )
        return merged.select(*rows.columns, *output_exprs)

    group_window = Window.partitionBy(*keys).orderBy(*order)
    return _apply_by_group_size(
        rows, keys, lambda df: add_aggregates(df, group_window), apply_sliced
    )


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """For each column, add ``<column>_before``, its sum over the group's preceding rows, and ``<column>_total``."""
    return _with_running_aggregate(
        rows,
        keys,
        order,
        columns,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
    )


def with_running_max(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, column: str
) -> DataFrame:
    """Add ``<column>_before``, the maximum over the group's preceding rows, or null if there is none."""
    return _with_running_aggregate(rows, keys, order, [column], F.max, F.greatest).drop(
        f"{column}_total"
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``."""
    counted = with_running_sums(
        rows.withColumn("_one", F.lit(1)), keys, order, ["_one"]
    )
    return counted.select(
        *rows.columns,
        (F.col("_one_before") + 1).alias("position"),
        F.col("_one_total").alias("group_size"),
    )


def cumulative_distribution(
    rows: DataFrame, keys: Sequence[str], value: str, weight: Column | int = 1
) -> DataFrame:
    """Return cumulative counts per group and distinct value, for computing exact ranks and quantiles.

    The output counts the rows with that value (``rows``), with a smaller value (``rows_before``) and in the
    whole group (``rows_total``). Each input row counts as ``weight`` rows.
    """
    counts = rows.groupBy(*keys, value).agg(F.sum(F.lit(weight)).alias("rows"))
    return with_running_sums(counts, keys, [value], ["rows"])


def exact_percentile(value: str, percent: int) -> Column:
    """Aggregate a ``cumulative_distribution`` to the value at position ``ceil(n * percent / 100)``."""
    reaches_percentile = (F.col("rows_before") + F.col("rows")) * 100 >= F.col(
        "rows_total"
    ) * percent
    return F.min(F.when(reaches_percentile, F.col(value)))


def with_rank_counts(
    rows: DataFrame, key: str, measures: Mapping[str, Column], weight: Column | int = 1
) -> DataFrame:
    """Add a column per name in ``measures`` counting the rows with a strictly lower value, plus the ``population``.

    ``key`` must be unique, each row counts as ``weight`` rows, and no measure may be null. The input is
    materialized first, because recomputing a floating-point sum might give a different value.
    """
    rows = materialize(rows, "measures")
    measure_array = F.array(*(measure.cast("double") for measure in measures.values()))
    unpivoted = rows.select(
        key,
        F.lit(weight).alias("weight"),
        F.posexplode(measure_array).alias("measure", "value"),
    )
    ranked = skew_join(
        unpivoted,
        cumulative_distribution(unpivoted, ["measure"], "value", F.col("weight")),
        ["measure", "value"],
    )
    rank_counts = ranked.groupBy(key).agg(
        *(
            F.max(F.when(F.col("measure") == i, F.col("rows_before"))).alias(name)
            for i, name in enumerate(measures)
        ),
        F.max("rows_total").alias("population"),
    )
    return rows.join(rank_counts, key)
