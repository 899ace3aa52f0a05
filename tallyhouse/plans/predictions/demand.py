"""Daily order volume forecast per channel."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.rules import all_not_null

# Half-lives in weeks. All history is used, with weights that decay slowly for seasonality and quickly for the level.
SEASONALITY_HALF_LIFE = 26.0
LEVEL_HALF_LIFE = 4.0

_WEEKDAYS = range(7)


def forecast_daily_orders(
    orders: DataFrame,
    first_day: date,
    weeks: int = 4,
    seasonality_half_life: float = SEASONALITY_HALF_LIFE,
    level_half_life: float = LEVEL_HALF_LIFE,
) -> DataFrame:
    """Return predicted and actual daily orders from ``first_day`` for every channel seen before that day.

    A day's forecast is the channel's weekly level times its day-of-week share, both estimated from all weeks
    since its first order. The level is a weighted median, and shares are weighted by recency rather than
    volume, so a spike such as a sale day distorts neither.
    """
    day_offset = F.datediff(utc_day("order_date"), F.lit(first_day))
    channel_weeks = (
        orders.where(all_not_null("channel") & (day_offset < weeks * 7))
        .groupBy("channel", F.floor(day_offset / 7).alias("week"))
        .agg(
            F.count("*").alias("orders"),
            F.array(
                *(F.count_if(F.pmod(day_offset, F.lit(7)) == day) for day in _WEEKDAYS)
            ).alias("days"),
        )
    )
    week, daily_counts = F.col("week"), F.col("days")
    seasonality_weight = F.when(week < 0, F.pow(2, (week + 1) / seasonality_half_life))
    level_weight = F.when(
        week < 0,
        F.pow(2, (week + 1) / level_half_life) - F.pow(2, week / level_half_life),
    )
    # Weeks without orders have no row, so the total weight since the first week is computed in closed form.
    channel_window = Window.partitionBy("channel")
    total_weight = 1 - F.pow(2, F.min(week).over(channel_window) / level_half_life)
    is_median_or_less = (
        F.sum(level_weight).over(channel_window.orderBy(F.desc("orders")))
        >= total_weight / 2
    )
    weighted_shares = (
        F.sum(seasonality_weight * daily_counts[day] / F.col("orders"))
        for day in _WEEKDAYS
    )
    shares = [
        F.try_divide(share, F.sum(seasonality_weight)) for share in weighted_shares
    ]
    actuals = [
        sum_or_zero(F.when(week == i, daily_counts[day]))
        for i in range(weeks)
        for day in _WEEKDAYS
    ]
    channel_weeks = channel_weeks.withColumn(
        "usual", F.when((week < 0) & is_median_or_less, F.col("orders"))
    )
    channel_stats = channel_weeks.groupBy("channel").agg(
        F.bool_or(week < 0).alias("is_known"),
        F.max("usual").alias("level"),
        F.array(*shares).alias("shares"),
        F.array(*actuals).alias("actual"),
    )
    return (
        channel_stats.where("is_known")
        .select("*", F.posexplode("actual").alias("day", "actual_orders"))
        .select(
            "channel",
            F.date_add(F.lit(first_day), F.col("day")).alias("forecast_date"),
            "actual_orders",
            F.zeroifnull(F.col("level") * F.col("shares")[F.col("day") % 7]).alias(
                "predicted_orders"
            ),
        )
    )
