"""Forecast a day of hourly views per category from category shares and daily seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    zeroifnull,
)

from viewmill.functions.aggregates import global_aggregate, sum_where
from viewmill.functions.utc import DAY, HOUR, period_number, period_start, shift
from viewmill.operators.silver import filter_not_null
from viewmill.workspace import materialize

_HOURS_PER_DAY = DAY // HOUR


def forecast_day(views: DataFrame, cutoff: Column, history_days: int = 3) -> DataFrame:
    """Return the `forecast` and actual views for the 24 hours from `cutoff`, a midnight timestamp.

    Each hour's total is predicted as its median over the past days, which is robust to a single
    promotion or outage. The total is split by historical category share, so small categories use
    the overall seasonality. `baseline` is the category's hourly mean. Only `actual_count` uses
    views at or after the cutoff.
    """
    event_time = col("event_time")
    hour = col("hour")
    count = col("count")
    cutoff_hour = period_number(cutoff, HOUR)
    hourly_counts = materialize(
        filter_not_null(views, "category")
        .filter(
            (event_time >= shift(cutoff, -history_days * DAY))
            & (event_time < shift(cutoff, DAY))
        )
        .groupBy(
            "category", (period_number(event_time, HOUR) - cutoff_hour).alias("hour")
        )
        .count()
    )
    history = hourly_counts.filter(hour < 0)
    category_share = col("past_views") / global_aggregate(history, F.sum(count))
    return (
        history.groupBy("category")
        .agg(F.sum(count).alias("past_views"))
        .withColumn("hour", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
        .join(_median_hourly_totals(history, history_days), "hour", "left")
        .join(hourly_counts, ["category", "hour"], "left")
        .select(
            "category",
            period_start(cutoff_hour + hour, HOUR).alias("hour_start"),
            zeroifnull(count).alias("actual_count"),
            (col("past_views") / (history_days * _HOURS_PER_DAY)).alias("baseline"),
            (zeroifnull("typical_total") * category_share).alias("forecast"),
        )
    )


def _median_hourly_totals(history: DataFrame, num_days: int) -> DataFrame:
    """Return the median total for each hour of the day, counting hours without views as 0."""
    day = floor(col("hour") / _HOURS_PER_DAY)
    totals = sort_array(
        array(
            *(
                sum_where(day == day_offset, "count")
                for day_offset in range(-num_days, 0)
            )
        )
    )
    median = (totals[(num_days - 1) // 2] + totals[num_days // 2]) / 2
    return (
        history.groupBy(pmod("hour", lit(_HOURS_PER_DAY)).alias("hour_of_day"))
        .agg(median.alias("typical_total"))
        .withColumnRenamed("hour_of_day", "hour")
    )
