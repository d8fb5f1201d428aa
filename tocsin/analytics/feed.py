"""Live feed of the latest posts that may report a crisis, deduplicated by title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.labels import card_style
from tocsin.operators.filters import (
    exclude_none,
    filter_crisis_posts,
    filter_has_title,
    with_event_time,
)
from tocsin.operators.ranking import top_distinct_titles, top_per_key
from tocsin.schemas import MESSAGE_KEY_FIELDS
from tocsin.taxonomy import NO_CRISIS

DEFAULT_CANDIDATE_COUNT = 50
DEFAULT_CARD_COUNT = 10

# Fallback link for a card or search result whose post has no URL.
PLACEHOLDER_URL = "#"


def newest_first(posts: DataFrame) -> list[Column | str]:
    """Return the feed sort order: newest first, nulls last, ties by message key and record id."""
    tiebreakers = [
        name for name in (*MESSAGE_KEY_FIELDS, "record_id") if name in posts.columns
    ]
    return [F.desc_nulls_last("event_time"), *tiebreakers]


def get_latest_posts(
    posts: DataFrame, count: int = DEFAULT_CANDIDATE_COUNT
) -> DataFrame:
    """Return the latest posts not labelled ``none``, ranked, keeping duplicate and blank titles."""
    return top_per_key(
        with_event_time(exclude_none(posts)), [], newest_first(posts), count
    )


def live_feed(
    posts: DataFrame,
    candidates: int = DEFAULT_CANDIDATE_COUNT,
    count: int = DEFAULT_CARD_COUNT,
) -> DataFrame:
    """Return up to ``count`` ranked posts with distinct titles from the latest ``candidates``."""
    feed_posts = with_event_time(exclude_none(posts))
    return top_distinct_titles(feed_posts, [], newest_first(posts), candidates, count)


def feed_by_type(
    posts: DataFrame,
    candidates: int = DEFAULT_CANDIDATE_COUNT,
    count: int = DEFAULT_CARD_COUNT,
) -> DataFrame:
    """Build a live feed per crisis type, so that one high-volume story cannot displace the rest."""
    crisis_posts = with_event_time(filter_crisis_posts(posts))
    return top_distinct_titles(
        crisis_posts, ["crisis_type"], newest_first(posts), candidates, count
    )


def with_crisis_style(posts: DataFrame) -> DataFrame:
    """Add the ``icon`` and ``color`` of each post's label."""
    return posts.withColumn("style", card_style()).select(*posts.columns, "style.*")


def format_feed_cards(feed: DataFrame) -> DataFrame:
    """Format feed rows as dashboard cards."""
    return with_crisis_style(feed).select(
        "rank",
        "record_id",
        F.concat_ws(" ", "icon", "title").alias("heading"),
        F.coalesce("crisis_type", F.lit(NO_CRISIS)).alias("crisis_type"),
        "timestamp",
        "source",
        F.coalesce("url", F.lit(PLACEHOLDER_URL)).alias("url"),
        "color",
    )


def get_latest_per_title(posts: DataFrame) -> DataFrame:
    """Return the latest post per title over the full feed history, with a ``copies`` count."""
    feed_posts = filter_has_title(with_event_time(exclude_none(posts)))
    post = F.struct("record_id", "title", "timestamp", "source", "crisis_type")
    # The maximum key is the first in feed order: null times sort lowest and ids are inverted.
    recency_key = F.struct("event_time", F.bitwise_not("record_id"))
    return (
        feed_posts.groupBy("title_key")
        .agg(F.max_by(post, recency_key).alias("newest"), F.count("*").alias("copies"))
        .select("title_key", "newest.*", "copies")
    )
