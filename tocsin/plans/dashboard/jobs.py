"""Jobs that build the dashboard's charts and feeds from the post store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.analytics import charts, feed
from tocsin.functions.times import TimestampLike
from tocsin.operators.filters import filter_has_event_time
from tocsin.plans import AS_OF
from tocsin.plans.common import run_to_completion
from tocsin.schemas import POST_FIELDS
from tocsin.session import new_scratch_path
from tocsin.sources.replay import TableReplay
from tocsin.sources.tables import read_table
from tocsin.streaming.counts import SlidingDistribution
from tocsin.streaming.dashboard import Dashboard


def crisis_trend(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Count crisis posts in the last 12 hours per half hour, or per minute if data is sparse."""
    return charts.crisis_trend(_read_posts(spark, data_dir), as_of).select(
        "date", "count"
    )


def trend_by_type(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return the 12-hour trend per crisis type, choosing the granularity separately for each."""
    return charts.crisis_trend(_read_posts(spark, data_dir), as_of, by=["crisis_type"])


def crisis_distribution(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Rank crisis types by post count over the last six hours."""
    return charts.crisis_distribution(_read_posts(spark, data_dir), as_of)


def crisis_heatmap(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Pivot the last 24 hours of posts into a matrix of crisis type by hour of day."""
    return charts.crisis_heatmap(_read_posts(spark, data_dir), as_of)


def hour_of_day_counts(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return one row per non-empty heatmap cell."""
    return charts.hour_of_day_counts(_read_posts(spark, data_dir), as_of)


def counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crisis posts per label and bucket for four time units; ``week`` buckets by minute."""
    return charts.counts_by_units(
        _read_posts(spark, data_dir), ["minute", "hour", "day", "week"]
    )


def total_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crisis posts of all types per minute over the full history, omitting empty minutes."""
    return charts.total_over_time(
        charts.counts_by_type(filter_has_event_time(_read_posts(spark, data_dir)))
    )


def half_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crisis posts per half hour over the full history, with gaps filled."""
    return charts.gap_filled_totals(_read_posts(spark, data_dir))


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 candidate posts for the live feed, including duplicates and blank titles."""
    latest = feed.get_latest_posts(_read_posts(spark, data_dir))
    return latest.select("rank", "record_id", *POST_FIELDS, "crisis_type")


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten feed cards for the latest posts with distinct titles."""
    return feed.format_feed_cards(feed.live_feed(_read_posts(spark, data_dir)))


def feed_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a live feed for each crisis type."""
    return feed.feed_by_type(_read_posts(spark, data_dir)).select(
        "crisis_type", "rank", "record_id", "title", "timestamp", "source", "url"
    )


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest post and the number of occurrences for each title eligible for the feed."""
    return feed.get_latest_per_title(_read_posts(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Stream posts into the four dashboard tables and return them as one long-format table."""
    job = Dashboard(spark, new_scratch_path(spark, "dashboard"), as_of)
    run_to_completion(job, TableReplay(spark, data_dir, "stored_posts", spread=False))
    return job.read()


def stream_sliding_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts into a ranked distribution over six-hour windows that slide every half hour."""
    job = SlidingDistribution(spark, new_scratch_path(spark, "sliding"))
    run_to_completion(job, TableReplay(spark, data_dir, "stored_posts", spread=False))
    return job.read()


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_posts")
