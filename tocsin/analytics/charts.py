"""Aggregations for the dashboard's charts.

The input is labelled posts. Pre-aggregated rows carry their post count in a ``weight`` column,
which lets the same code run over the dashboard stream's aggregates. ``as_of`` defaults to the
current time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.times import (
    DAY,
    HALF_HOUR,
    HOUR,
    MINUTE,
    TimestampLike,
    floor_time,
    lookback_bounds,
    to_micros,
    utc_hour,
)
from tocsin.operators.filters import filter_time_range, filter_crisis_posts
from tocsin.operators.timeseries import resample_counts

UNITS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(24))

# A trend with posts in at most this many minutes is too sparse for half-hour bins.
SPARSE_GRAIN_MINUTES = 10


def counts_by_type(
    posts: DataFrame,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    unit: str = "minute",
) -> DataFrame:
    """Count crisis posts per ``(crisis_type, date)`` bucket.

    A unit not in ``UNITS`` falls back to minute. Empty buckets are omitted. Without bounds, posts
    with no event time are grouped under a null ``date``.
    """
    crisis_posts = filter_time_range(filter_crisis_posts(posts), start, end)
    return _count(crisis_posts, "crisis_type", _bucket("event_time", unit))


def counts_by_units(posts: DataFrame, units: Sequence[str]) -> DataFrame:
    """Compute ``counts_by_type`` for several units in one scan by rolling up minute counts."""
    buckets = (
        F.struct(F.lit(unit).alias("unit"), _bucket("date", unit))
        for unit in set(units)
    )
    return (
        counts_by_type(posts)
        .select("crisis_type", "count", F.inline(F.array(*buckets)))
        .groupBy("unit", "crisis_type", "date")
        .agg(F.sum("count").alias("count"))
    )


def total_over_time(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the output of ``counts_by_type``, grouped by ``date`` and the ``by`` columns."""
    return counts.groupBy(*by, "date").agg(F.sum("count").alias("count"))


def gap_filled_totals(posts: DataFrame, interval: timedelta = HALF_HOUR) -> DataFrame:
    """Count crisis posts per time bin over the full history, filling empty bins with 0."""
    crisis_posts = filter_time_range(filter_crisis_posts(posts))
    counts = crisis_posts.select(
        F.col("event_time").alias("date"), _weight(crisis_posts).alias("count")
    )
    return resample_counts(counts, interval)


def crisis_trend(
    posts: DataFrame,
    as_of: TimestampLike | None = None,
    hours: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(date, grain_minutes, count)`` for the ``hours`` up to the minute of ``as_of``.

    Each series uses half-hour bins, zero-filled between its first and last non-empty bin. A sparse
    series returns only its non-empty minutes. ``by=["crisis_type"]`` gives one series per label.
    """
    start, end = lookback_bounds(as_of, hours * HOUR, floor=True)
    # After this aggregation, each series has at most one row per minute of the range.
    minute_counts = total_over_time(counts_by_type(posts, start, end), by)
    series_window = Window.partitionBy(*by)
    is_binned = F.count("*").over(series_window) > SPARSE_GRAIN_MINUTES
    half_hour = F.when(F.col("binned"), floor_time("date", HALF_HOUR))
    bins = (
        minute_counts.withColumn("binned", is_binned)
        .withColumn("date", F.coalesce(half_hour, "date"))
        .transform(total_over_time, [*by, "binned"])
        .withColumn("at", F.unix_micros("date"))
    )
    gap_end = F.when(
        F.col("binned"), F.lead("at").over(series_window.orderBy("at")) - 1
    )
    bin_starts = F.sequence(
        "at", F.coalesce("before_next", "at"), F.lit(to_micros(HALF_HOUR))
    )
    return (
        bins.withColumn("before_next", gap_end)
        .select(*by, "binned", "count", F.posexplode(bin_starts).alias("step", "at"))
        .select(
            *by,
            F.timestamp_micros("at").alias("date"),
            F.when(F.col("binned"), HALF_HOUR // MINUTE)
            .otherwise(1)
            .alias("grain_minutes"),
            F.when(F.col("step") == 0, F.col("count")).otherwise(0).alias("count"),
        )
    )


def crisis_distribution(
    posts: DataFrame, as_of: TimestampLike | None = None, hours: int = 6
) -> DataFrame:
    """Return ``(rank, crisis_type, count)`` for the ``hours`` up to ``as_of``, ranked by count."""
    return rank_labels(
        _count(_filter_recent_crises(posts, as_of, hours), "crisis_type")
    ).select("rank", "crisis_type", "count")


def rank_labels(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank`` to per-label rows, ordered by ``count`` descending, then by name."""
    rank_window = Window.partitionBy(*by).orderBy(F.desc("count"), "crisis_type")
    return counts.withColumn("rank", F.row_number().over(rank_window))


def hour_of_day_counts(
    posts: DataFrame, as_of: TimestampLike | None = None, hours: int = 24
) -> DataFrame:
    """Return ``(crisis_type, hour, count)``, with ``hour`` formatted like ``09:00``.

    A 24-hour range starts and ends in the same hour of day; both partial hours are counted together.
    """
    counts = _count(
        _filter_recent_crises(posts, as_of, hours),
        "crisis_type",
        utc_hour("event_time").alias("hour"),
    )
    return counts.withColumn("hour", F.format_string("%02d:00", "hour"))


def crisis_heatmap(
    posts: DataFrame,
    as_of: TimestampLike | None = None,
    hours: int = 24,
    dense: bool = True,
) -> DataFrame:
    """Pivot hourly counts to one row per label, with columns ``h00`` to ``h23``.

    If ``dense`` is false, hours with no posts are omitted.
    """
    hourly_counts = hour_of_day_counts(posts, as_of, hours).withColumn(
        "hour", F.concat(F.lit("h"), F.substring("hour", 1, 2))
    )
    pivot_values = list(HOUR_COLUMNS) if dense else None
    return (
        hourly_counts.groupBy("crisis_type")
        .pivot("hour", pivot_values)
        .sum("count")
        .fillna(0)
    )


def _filter_recent_crises(
    posts: DataFrame, as_of: TimestampLike | None, hours: int
) -> DataFrame:
    return filter_time_range(
        filter_crisis_posts(posts), *lookback_bounds(as_of, hours * HOUR)
    )


def _bucket(time_col: str, unit: str) -> Column:
    return floor_time(time_col, UNITS.get(unit, MINUTE)).alias("date")


def _weight(posts: DataFrame) -> Column:
    return F.col("weight") if "weight" in posts.columns else F.lit(1)


def _count(posts: DataFrame, *keys: Column | str) -> DataFrame:
    return posts.groupBy(*keys).agg(F.sum(_weight(posts)).alias("count"))
