"""Early indicators of a crisis, and metrics on the sources and authors reporting it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.analytics.charts import counts_by_type
from tocsin.functions.labels import is_crisis
from tocsin.functions.posts import PLATFORMS, has_author, platform
from tocsin.functions.text import title_key, words
from tocsin.functions.times import (
    DAY,
    HALF_HOUR,
    HOUR,
    MICROSECOND,
    TimestampLike,
    floor_time,
    timestamp_literal,
    lookback_bounds,
    to_micros,
    seconds_between,
    shift_time,
)
from tocsin.operators.filters import (
    filter_time_range,
    filter_crisis_posts,
    filter_has_event_time,
    filter_has_title,
)
from tocsin.operators.joins import salt
from tocsin.operators.ranking import top_per_key
from tocsin.operators.timeseries import with_session_start

_HOURS_PER_DAY = DAY // HOUR


def detect_crisis_spikes(
    posts: DataFrame, factor: int = 3, min_posts: int = 3
) -> DataFrame:
    """Find hours in which a label's count is at least ``factor`` times its trailing hourly mean.

    The mean covers the previous 24 hours. ``ratio`` is null when that period had no posts.
    """
    trailing_day_window = (
        Window.partitionBy("crisis_type")
        .orderBy(F.unix_micros("date"))
        .rangeBetween(-to_micros(DAY), -1)
    )
    count = F.col("count")
    previous_day = F.col("previous_day")
    return (
        counts_by_type(filter_has_event_time(posts), unit="hour")
        .withColumn(
            "previous_day", F.coalesce(F.sum(count).over(trailing_day_window), F.lit(0))
        )
        .filter(
            (count >= min_posts) & (count * _HOURS_PER_DAY >= previous_day * factor)
        )
        .withColumn("ratio", F.try_divide(count * _HOURS_PER_DAY, previous_day))
    )


def trending_words(
    posts: DataFrame,
    stop_words: DataFrame,
    as_of: TimestampLike | None = None,
    hours: int = 6,
    count: int = 10,
) -> DataFrame:
    """Return each label's top title words by lift in the last ``hours`` over the preceding day.

    ``recent`` and ``earlier`` are post counts, and ``lift`` is ``recent / (earlier + 1)``.
    """
    start, end = lookback_bounds(as_of, hours * HOUR)
    is_recent = F.col("event_time") >= timestamp_literal(start)
    word_counts = (
        filter_time_range(filter_crisis_posts(posts), start - DAY, end)
        .withColumn("word", F.explode(F.array_distinct(words("title"))))
        .groupBy("crisis_type", "word")
        .agg(
            F.count_if(is_recent).alias("recent"),
            F.count_if(~is_recent).alias("earlier"),
        )
        .filter(F.col("recent") > 0)
    )
    lift = F.col("recent") / (F.col("earlier") + 1)
    scored_words = word_counts.join(stop_words, "word", "left_anti").withColumn(
        "lift", lift
    )
    ranked = top_per_key(
        scored_words, ["crisis_type"], [F.desc("lift"), F.desc("recent"), "word"], count
    )
    return ranked.select("crisis_type", "rank", "word", "recent", "earlier", "lift")


def cross_platform_stories(posts: DataFrame) -> DataFrame:
    """Find crisis titles on multiple platforms, with the first platform's lead over the second."""
    crisis_posts = filter_crisis_posts(posts).withColumn("platform", platform())
    valid_posts = filter_has_title(
        filter_has_event_time(crisis_posts.filter(F.col("platform").isin(*PLATFORMS)))
    )
    arrivals = (
        F.struct(
            F.min(F.when(F.col("platform") == name, F.col("event_time"))).alias("at"),
            F.lit(name).alias("platform"),
        )
        for name in PLATFORMS
    )
    sorted_arrivals = F.sort_array(
        F.filter(F.array(*arrivals), lambda arrival: arrival["at"].isNotNull())
    )
    first, second = F.get("seen", 0), F.get("seen", 1)
    return (
        valid_posts.groupBy("title_key")
        .agg(F.count("*").alias("posts"), sorted_arrivals.alias("seen"))
        .filter(F.array_size("seen") >= 2)
        .select(
            "title_key",
            F.array_size("seen").cast("long").alias("platforms"),
            "posts",
            first["platform"].alias("first_platform"),
            first["at"].alias("first_at"),
            seconds_between(first["at"], second["at"]).alias("lead_seconds"),
        )
    )


def source_crisis_mix(posts: DataFrame) -> DataFrame:
    """Return each label's ``share`` of a source's crisis posts, along with its ``overall_share``."""
    counts = (
        filter_crisis_posts(posts)
        .fillna({"source": ""})
        .groupBy("source", "crisis_type")
        .count()
    )
    # The unpartitioned window is safe: there is only one row per label.
    overall_shares = counts.groupBy("crisis_type").agg(
        (F.sum("count") / F.sum(F.sum("count")).over(Window.partitionBy())).alias(
            "overall_share"
        )
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("source"))
    source_shares = counts.withColumn("share", share).join(
        overall_shares, "crisis_type"
    )
    return source_shares.select(
        "source", "crisis_type", "count", "share", "overall_share"
    )


def top_authors(posts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top authors per label, ranked by distinct title count and then by post count."""
    author_counts = (
        filter_has_title(filter_crisis_posts(posts).filter(has_author()))
        .groupBy("crisis_type", "author")
        .agg(F.count_distinct("title_key").alias("titles"), F.count("*").alias("posts"))
    )
    sort_order = [F.desc("titles"), F.desc("posts"), "author"]
    ranked = top_per_key(author_counts, ["crisis_type"], sort_order, count)
    return ranked.select("crisis_type", "rank", "author", "titles", "posts")


def detect_author_bursts(
    posts: DataFrame, gap: timedelta = HALF_HOUR, min_posts: int = 3
) -> DataFrame:
    """Find bursts of posts by one author at most ``gap`` apart, which can inflate chart counts.

    Posts are pre-aggregated per author and time bin, then sessionized. Titles are joined back on a
    salted key, so that a high-volume author's titles are never collected in a single task.
    """
    bin_start = floor_time("event_time", gap)
    # The salted key, slot, is a timestamp in the post's bin. Salting by id also spreads duplicates.
    salt_col = "record_id" if "record_id" in posts.columns else "title"
    salt_offset = salt(posts.sparkSession, salt_col) % to_micros(gap)
    authored_posts = filter_has_event_time(posts.filter(has_author())).select(
        "author",
        "event_time",
        shift_time(bin_start, MICROSECOND, salt_offset).alias("slot"),
        title_key().alias("title_key"),
        is_crisis().alias("is_crisis"),
    )
    author_bins = authored_posts.groupBy("author", bin_start).agg(
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
        F.count("*").alias("posts"),
        F.count_if("is_crisis").alias("crisis_posts"),
        F.collect_set("slot").alias("slots"),
    )
    burst_window = Window.partitionBy("author", "session_start")
    salted_bursts = (
        with_session_start(author_bins, "author", gap)
        .select(
            "author",
            "slots",
            F.col("session_start").alias("first_at"),
            F.max("last_at").over(burst_window).alias("last_at"),
            F.sum("posts").over(burst_window).alias("posts"),
            F.sum("crisis_posts").over(burst_window).alias("crisis_posts"),
        )
        .filter(F.col("posts") >= min_posts)
        .withColumn("slot", F.explode("slots"))
    )
    return (
        authored_posts.join(salted_bursts, ["author", "slot"])
        .groupBy("author", "first_at", "last_at", "posts", "crisis_posts")
        .agg(F.count_distinct("title_key").alias("titles"))
    )
