"""Convert Bluesky feed pages to posts.

An item is published if it is on topic, has text, is in English, is the first item with its URI to
pass those filters, and can be converted. The rules apply in that order, cheapest first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.posts import BLUESKY_PREFIX
from tocsin.functions.text import is_blank, null_if_empty
from tocsin.functions.times import iso_to_utc, utc_date, utc_to_iso
from tocsin.models.inference import ENGLISH, TextModel, detect_language, filter_language
from tocsin.operators.columns import compute_once
from tocsin.operators.ranking import first_seen
from tocsin.schemas import POST_FIELDS

# Allowed topic tags per feed. Unlisted feeds are not filtered by topic.
FEED_TOPICS = {"whats_hot": ("t-news",)}

ARRIVAL_ORDER = ("fetched_at", "fetch_id", "position")


def flatten_feed_items(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per item. ``title`` is the untrimmed text with line feeds removed."""
    items = pages.select(
        "fetch_id",
        "fetched_at",
        "feed_name",
        F.posexplode("feed").alias("position", "item"),
    )
    return items.select(
        *ARRIVAL_ORDER,
        "feed_name",
        "item.feed_context",
        "item.post.uri",
        "item.post.indexed_at",
        F.col("item.post.cid").alias("id"),
        F.col("item.post.author.handle").alias("author"),
        F.replace("item.post.record.text", F.lit("\n")).alias("title"),
    )


def is_on_topic(feed_topics: Mapping[str, Sequence[str]] = FEED_TOPICS) -> Column:
    """Check whether an item's tag (a plain string or JSON ``type`` field) is allowed in its feed."""
    tag = F.coalesce(
        null_if_empty(F.get_json_object("feed_context", "$.type")),
        "feed_context",
        F.lit(""),
    )
    is_allowed = F.lit(True)
    for feed, topics in feed_topics.items():
        is_allowed &= (F.col("feed_name") != feed) | tag.isin(*topics)
    return is_allowed


def at_uri_to_url(uri: Column | str) -> Column:
    """Convert ``at://authority/collection/key`` to a web URL, or null if a part is missing."""
    parts = F.split(F.replace(uri, F.lit("at://")), "/", 3)
    return F.concat(
        F.lit("https://bsky.app/profile/"),
        F.get(parts, 0),
        F.lit("/post/"),
        F.get(parts, 2),
    )


def feed_source(feed_name: Column | str) -> Column:
    """The ``source`` of a feed's posts, such as ``Bluesky: Verified News``."""
    return F.concat(
        F.lit(f"{BLUESKY_PREFIX} "), F.initcap(F.translate(feed_name, "_", " "))
    )


def bluesky_posts(
    pages: DataFrame,
    detector: TextModel,
    feed_topics: Mapping[str, Sequence[str]] = FEED_TOPICS,
) -> DataFrame:
    """Return the posts to publish, from a batch of pages or a stream in update mode.

    A filtered-out item does not suppress later duplicates, but one that fails conversion does.
    """
    deduplicated = first_seen(
        extract_eligible_items(pages, detector, feed_topics),
        ["item_key"],
        ARRIVAL_ORDER,
    )
    return to_posts(deduplicated).select(*POST_FIELDS)


def extract_eligible_items(
    pages: DataFrame,
    detector: TextModel,
    feed_topics: Mapping[str, Sequence[str]] = FEED_TOPICS,
) -> DataFrame:
    """Return the items that pass the filters, duplicates included, with the URI as ``item_key``."""
    items = flatten_feed_items(pages).filter(
        F.col("uri").isNotNull() & is_on_topic(feed_topics) & ~is_blank("title")
    )
    english_items = filter_language(items.drop("feed_context"), detector)
    return english_items.withColumnRenamed("uri", "item_key")


def to_posts(items: DataFrame) -> DataFrame:
    """Populate the six post fields and drop items that cannot be converted."""
    return _add_post_fields(items.withColumn("uri", F.col("item_key"))).filter(
        "convertible"
    )


def count_item_outcomes(
    pages: DataFrame,
    detector: TextModel,
    feed_topics: Mapping[str, Sequence[str]] = FEED_TOPICS,
) -> DataFrame:
    """Count published items and items dropped by each rule, per feed and day."""
    prefilter_reason = F.when(~is_on_topic(feed_topics), "off_topic").when(
        is_blank("title"), "blank"
    )
    items = compute_once(flatten_feed_items(pages), dropped=prefilter_reason)
    items = detect_language(
        items, detector, F.when(F.col("dropped").isNull(), F.col("title"))
    )
    drop_reason = F.coalesce(
        "dropped",
        F.when(~F.col("lang").eqNullSafe(ENGLISH), "not_english"),
        F.when(F.col("uri").isNull(), "unconvertible"),
    )
    # Pre-aggregate to one row per URI, feed and day so popular URIs do not skew the window below.
    groups = (
        _add_post_fields(items.withColumn("dropped", drop_reason))
        .groupBy(
            "feed_name",
            utc_date("fetched_at").alias("day"),
            "dropped",
            F.when(F.col("dropped").isNull(), F.col("uri")).alias("uri"),
        )
        .agg(
            F.count("*").alias("items"),
            F.min(F.struct(*ARRIVAL_ORDER, "convertible")).alias("first"),
        )
    )
    has_first_occurrence = F.col("dropped").isNull() & (
        F.col("first") == F.min("first").over(Window.partitionBy("uri"))
    )
    first_outcome = F.when(F.col("first.convertible"), "published").otherwise(
        "unconvertible"
    )
    first_row = (first_outcome, F.col("firsts"))
    remainder_row = (
        F.coalesce("dropped", F.lit("repeat")),
        F.col("items") - F.col("firsts"),
    )
    return (
        groups.withColumn("firsts", has_first_occurrence.cast("long"))
        .select(
            "feed_name",
            "day",
            F.stack(F.lit(2), *first_row, *remainder_row).alias("outcome", "items"),
        )
        .filter(F.col("items") > 0)
        .groupBy("feed_name", "day", "outcome")
        .agg(F.sum("items").alias("items"))
    )


def _add_post_fields(items: DataFrame) -> DataFrame:
    """Derive the remaining post fields and a ``convertible`` flag that marks success."""
    parsed = compute_once(
        items, indexed=iso_to_utc(F.col("indexed_at")), url=at_uri_to_url("uri")
    )
    return parsed.withColumns(
        {
            "timestamp": utc_to_iso(F.col("indexed")),
            "source": feed_source("feed_name"),
            "convertible": F.col("indexed").isNotNull() & F.col("url").isNotNull(),
        }
    )
