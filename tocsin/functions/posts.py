"""Column expressions for a post's platform, topic, author and point ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.functions.text import empty_if_null

# Format of a post's ``source`` field on each platform.
REDDIT_PREFIX = "r/"
BLUESKY_PREFIX = "Bluesky:"
NEWS_SOURCE = "Google News RSS"

# The topic each platform's posts are published to.
TOPIC_BY_PLATFORM = {
    "reddit": "reddit_posts",
    "bluesky": "bluesky_posts",
    "news": "google_news_posts",
}
TOPICS = tuple(TOPIC_BY_PLATFORM.values())
PLATFORMS = tuple(TOPIC_BY_PLATFORM)

# Placeholder author for posts from deleted accounts.
DELETED_AUTHOR = "None"

# Posts with equal values in these columns map to the same point in the vector collection.
POINT_KEY_COLUMNS = ("source", "id", "url", "title")


def platform(source: str = "source") -> Column:
    """Map ``source`` to ``reddit``, ``bluesky`` or ``news``, or to ``other`` if unknown or null."""
    source_col = F.col(source)
    return (
        F.when(source_col.startswith(REDDIT_PREFIX), "reddit")
        .when(source_col.startswith(BLUESKY_PREFIX), "bluesky")
        .when(source_col == NEWS_SOURCE, "news")
        .otherwise("other")
    )


def topic_for_source(source: str = "source") -> Column:
    """Return the topic for posts from ``source``, or null if the source is unknown."""
    topics = F.map_from_arrays(F.lit(list(PLATFORMS)), F.lit(list(TOPICS)))
    return F.try_element_at(topics, platform(source))


def has_author(author: str = "author") -> Column:
    """Check that ``author`` is not null, empty or a deleted account."""
    return F.col(author).isNotNull() & ~F.col(author).isin("", DELETED_AUTHOR)


def point_id() -> Column:
    """Hash ``POINT_KEY_COLUMNS``, treating null as empty, so a resent post gets the same ID."""
    return F.sha2(F.to_json(F.array(*map(empty_if_null, POINT_KEY_COLUMNS))), 256)
