"""Derived columns and filters shared by most jobs that process posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.labels import is_crisis, is_crisis_or_unlabelled
from tocsin.functions.text import title_key
from tocsin.functions.times import TimestampLike, timestamp_literal, iso_to_utc
from tocsin.operators.columns import compute_once


def with_event_time(posts: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from ``timestamp``, unless the column already exists."""
    if "event_time" in posts.columns:
        return posts
    return compute_once(posts, event_time=iso_to_utc(F.col("timestamp")))


def with_processing_time(
    posts: DataFrame, now: TimestampLike | None = None
) -> DataFrame:
    """Add ``processing_time``. In a stream this is the micro-batch timestamp, even on replay."""
    processing_time = F.current_timestamp() if now is None else timestamp_literal(now)
    return posts.withColumn("processing_time", processing_time)


def filter_has_event_time(posts: DataFrame) -> DataFrame:
    """Add ``event_time`` if it is missing and drop the posts where it is null."""
    return with_event_time(posts).filter(F.col("event_time").isNotNull())


def filter_has_title(posts: DataFrame) -> DataFrame:
    """Add ``title_key`` and drop the posts with a blank title."""
    return compute_once(posts, title_key=title_key()).filter(
        F.col("title_key").isNotNull()
    )


def filter_crisis_posts(posts: DataFrame) -> DataFrame:
    """Drop posts whose label is null, empty or ``none``. Used for charts."""
    return posts.filter(is_crisis())


def exclude_none(posts: DataFrame) -> DataFrame:
    """Drop posts labelled ``none``, keeping unlabelled ones. Used for the feed."""
    return posts.filter(is_crisis_or_unlabelled())


def filter_time_range(
    posts: DataFrame,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Keep event times from ``start`` to ``end`` inclusive. Setting either bound drops nulls."""
    posts = with_event_time(posts)
    if start is not None:
        posts = posts.filter(F.col("event_time") >= timestamp_literal(start))
    if end is not None:
        posts = posts.filter(F.col("event_time") <= timestamp_literal(end))
    return posts
