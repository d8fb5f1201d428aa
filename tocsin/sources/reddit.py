"""Convert Reddit submissions to posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.posts import DELETED_AUTHOR, REDDIT_PREFIX
from tocsin.functions.times import epoch_to_iso

# Default subreddits to monitor; jobs can override this list.
WATCHED_SUBREDDITS = (
    "news",
    "worldnews",
    "politics",
    "geopolitics",
    "breakingnews",
    "InternationalNews",
    "Economics",
    "law",
)

_REDDIT_BASE_URL = "https://www.reddit.com"


def filter_subreddits(submissions: DataFrame, subreddits: Sequence[str]) -> DataFrame:
    """Filter submissions to the given ``subreddits``, ignoring case."""
    return submissions.filter(
        F.lower("subreddit").isin([name.lower() for name in subreddits])
    )


def reddit_posts(
    submissions: DataFrame, subreddits: Sequence[str] = WATCHED_SUBREDDITS
) -> DataFrame:
    """Convert batch or streaming submissions from ``subreddits`` to posts, keeping duplicates."""
    return filter_subreddits(submissions, subreddits).select(
        "id",
        "title",
        epoch_to_iso(F.col("created_utc")).alias("timestamp"),
        F.coalesce("author", F.lit(DELETED_AUTHOR)).alias("author"),
        F.concat(F.lit(_REDDIT_BASE_URL), "permalink").alias("url"),
        F.concat(F.lit(REDDIT_PREFIX), "subreddit").alias("source"),
    )
