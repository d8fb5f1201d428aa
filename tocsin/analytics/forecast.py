"""Hourly volume forecasts per crisis type, used as a baseline for spotting spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.analytics.charts import counts_by_type
from tocsin.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    TimestampLike,
    timestamp_literal,
    shift_time,
    to_utc,
)
from tocsin.taxonomy import CRISIS_TYPES

_HOURS_PER_DAY = DAY // HOUR

# A series that is empty on most days has a median of zero; this floor keeps its forecast positive.
_MIN_FRACTION_OF_MEAN = 0.6


def forecast_volume(
    posts: DataFrame, day: TimestampLike, history_days: int = 6
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` post counts per crisis type and hour of ``day``.

    The forecast is a label's typical daily total over the preceding days, distributed by an
    hour-of-day seasonality profile shared by all labels. Pooling the profile stabilises rare
    labels, and both components are median-based, so that one outlier does not skew the forecast.
    """
    midnight = to_utc(day).replace(hour=0, minute=0, second=0, microsecond=0)
    start = midnight - history_days * DAY
    counts = counts_by_type(posts, start, midnight + DAY - MICROSECOND, "hour")
    # From here on there is one row per label and hour, regardless of post volume.
    hourly_grid = posts.sparkSession.range(
        0, (history_days + 1) * _HOURS_PER_DAY, numPartitions=1
    ).select(
        F.explode(F.lit(list(CRISIS_TYPES))).alias("crisis_type"),
        shift_time(timestamp_literal(start), HOUR, F.col("id")).alias("date"),
        F.floor(F.col("id") / _HOURS_PER_DAY).alias("day"),
        (F.col("id") % _HOURS_PER_DAY).alias("hour"),
    )
    series = hourly_grid.join(counts, ["crisis_type", "date"], "left").fillna(
        {"count": 0}
    )
    historical_count = F.when(F.col("day") < history_days, F.col("count"))

    def with_baseline(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
        daily = df.withColumn(
            output_col,
            F.sum(historical_count).over(Window.partitionBy(group_col, "day")),
        )
        group_window = Window.partitionBy(group_col)
        lower_bound = F.avg(output_col).over(group_window) * _MIN_FRACTION_OF_MEAN
        return daily.withColumn(
            output_col, F.greatest(F.median(output_col).over(group_window), lower_bound)
        )

    fitted = with_baseline(
        with_baseline(series, "hour", "rhythm"), "crisis_type", "level"
    )
    hourly_share = F.try_divide(
        "rhythm", F.sum("rhythm").over(Window.partitionBy("crisis_type"))
    )
    return fitted.filter(F.col("day") == history_days).select(
        "crisis_type",
        "date",
        F.col("count").alias("actual"),
        F.coalesce(F.col("level") * hourly_share, F.lit(0.0)).alias("forecast"),
    )
