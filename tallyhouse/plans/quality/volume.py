"""Daily volume checks that detect missing or duplicated days in an export, which row-level checks cannot catch."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.calendar import build_date_spine
from tallyhouse.tables import Table

# Number of preceding weeks in the same-weekday baseline. Should be odd.
_BASELINE_WEEKS = 5

# Random noise in a count is about its square root. A deviation must exceed this multiple of the noise to be flagged.
_SIGMA_THRESHOLD = 4


def check_daily_volume(
    raw_df: DataFrame,
    table: Table,
    first_day: date,
    last_day: date,
    tolerance: float = 0.5,
) -> DataFrame:
    """Compare the row count of each day in the period with the median for the same weekday in recent weeks.

    The ``verdict`` is ``low`` or ``high`` if the deviation exceeds both the noise threshold and ``tolerance``
    times the median, ``no_history`` if the median is 0, and ``usual`` otherwise.
    """
    lookback_start = first_day - timedelta(weeks=_BASELINE_WEEKS)
    row_dates = raw_df.select(
        F.col(table.date_columns[0]).alias("day"), F.lit(True).alias("is_row")
    )
    daily_counts = (
        row_dates.where(F.col("day").between(lookback_start, last_day))
        .unionByName(
            build_date_spine(raw_df.sparkSession, lookback_start, last_day),
            allowMissingColumns=True,
        )
        .groupBy("day")
        .agg(F.count("is_row").alias("row_count"))
    )
    baseline_window = (
        Window.partitionBy(F.weekday("day"))
        .orderBy("day")
        .rowsBetween(-_BASELINE_WEEKS, -1)
    )
    baseline = F.col("usual_count")
    deviation = F.col("row_count") - F.col("usual_count")
    verdict = (
        F.when(baseline == 0, "no_history")
        .when(
            F.abs(deviation)
            <= F.greatest(baseline * tolerance, F.sqrt(baseline) * _SIGMA_THRESHOLD),
            "usual",
        )
        .when(deviation < 0, "low")
        .otherwise("high")
    )
    return (
        daily_counts.withColumn(
            "usual_count",
            F.percentile("row_count", 0.5).over(baseline_window).cast("long"),
        )
        .where(F.col("day") >= first_day)
        .select(F.lit(table.name).alias("table_name"), "*", verdict.alias("verdict"))
    )
