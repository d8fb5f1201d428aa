"""Data quality and health checks for the broker, RSS feed, post store and vector index."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.labels import is_valid_label, is_crisis, is_crisis_or_unlabelled
from tocsin.functions.posts import platform, point_id
from tocsin.functions.text import empty_if_null, is_blank, null_if_empty
from tocsin.functions.times import HOUR, MINUTE, floor_time
from tocsin.operators.columns import compute_once
from tocsin.operators.filters import with_event_time
from tocsin.operators.joins import salted_lookup
from tocsin.schemas import MESSAGE_KEY_FIELDS, POST_FIELDS
from tocsin.sources.rss import ARRIVAL_ORDER_COLUMNS, entry_id, parse_snapshot_items

# A partition's offsets are checked in independent blocks of 2**18.
_OFFSET_BLOCK_BITS = 18


def validate_posts(posts: DataFrame) -> DataFrame:
    """Count, per platform, the posts failing each check and those eligible for charts and feeds."""
    checks = {
        "no_id": empty_if_null("id") == "",
        "blank_title": is_blank("title"),
        "no_time": F.col("timestamp").isNull(),
        "bad_time": F.col("timestamp").isNotNull() & F.col("event_time").isNull(),
        "future_time": F.col("event_time") > F.col("processing_time"),
        "invalid_label": ~is_valid_label(),
        "chart_posts": is_crisis(),
        "feed_posts": is_crisis_or_unlabelled(),
    }
    counts = (F.count_if(check).alias(name) for name, check in checks.items())
    by_platform = with_event_time(posts).groupBy(platform().alias("platform"))
    return by_platform.agg(F.count("*").alias("posts"), *counts)


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate on ``POST_FIELDS``, keeping the earliest stored post and a ``copies`` count.

    Existing ``copies`` values are summed, so the operation is idempotent.
    """
    weight = F.col("copies") if "copies" in posts.columns else F.lit(1)
    post_cols = [name for name in posts.columns if name != "copies"]
    non_key_fields = F.struct(*(name for name in post_cols if name not in POST_FIELDS))
    earliest = F.min_by(non_key_fields, F.struct("processing_time", "record_id"))
    deduped = posts.groupBy(*POST_FIELDS).agg(
        earliest.alias("first"), F.sum(weight).alias("copies")
    )
    return deduped.select(*POST_FIELDS, "first.*", "copies").select(
        *post_cols, "copies"
    )


def reconcile_posts_with_points(posts: DataFrame, points: DataFrame) -> DataFrame:
    """Compare the counts of titled posts and indexed points per source and id."""

    def select_keys(df: DataFrame, is_post: bool) -> DataFrame:
        key_cols = (empty_if_null(name).alias(name) for name in ("source", "id"))
        return df.select(*key_cols, F.lit(is_post).alias("is_post"))

    status = (
        F.when(F.col("points") == 0, "not_indexed")
        .when(F.col("posts") == 0, "orphan")
        .when(F.col("posts") == F.col("points"), "matched")
        .otherwise("count_differs")
    )
    return (
        select_keys(posts.filter(~is_blank("title")), True)
        .unionByName(select_keys(points, False))
        .groupBy("source", "id")
        .agg(
            F.count_if("is_post").alias("posts"),
            F.count_if(~F.col("is_post")).alias("points"),
        )
        .withColumn("status", status)
    )


def delivery_report(posts: DataFrame, points: DataFrame) -> DataFrame:
    """Return the stored and indexed post counts and the offset range per topic partition."""
    indexed = points.select(
        point_id().alias("identity"), F.lit(True).alias("indexed")
    ).distinct()
    stored = posts.select(
        *MESSAGE_KEY_FIELDS, "record_id", point_id().alias("identity")
    )
    return (
        salted_lookup(stored, indexed, ["identity"], "record_id", "left")
        .groupBy("topic", "partition_no")
        .agg(
            F.count("*").alias("posts"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("indexed").alias("indexed"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    A partition can be arbitrarily large, so it is never sorted in full. Gaps are detected within
    blocks of offsets and at the boundaries between neighbouring blocks.
    """
    partition_cols = ["topic", "partition_no"]
    offsets = messages.select(
        *partition_cols,
        F.shiftright("msg_offset", _OFFSET_BLOCK_BITS).alias("block"),
        F.struct("msg_offset", "arrived_at").alias("mark"),
    )
    block_window = Window.partitionBy(*partition_cols, "block").orderBy(
        "mark.msg_offset"
    )
    within_blocks = offsets.select(
        *partition_cols, F.lag("mark").over(block_window).alias("before"), "mark"
    )
    partition_window = Window.partitionBy(*partition_cols).orderBy("block")
    between_blocks = (
        offsets.groupBy(*partition_cols, "block")
        .agg(F.min("mark").alias("mark"), F.max("mark").alias("end"))
        .select(
            *partition_cols, F.lag("end").over(partition_window).alias("before"), "mark"
        )
    )
    prev_offset = F.col("before.msg_offset")
    curr_offset = F.col("mark.msg_offset")
    return (
        within_blocks.unionByName(between_blocks)
        .filter(curr_offset - prev_offset > 1)
        .select(
            "topic",
            "partition_no",
            (prev_offset + 1).alias("first_missing"),
            (curr_offset - 1).alias("last_missing"),
            (curr_offset - prev_offset - 1).alias("missing"),
            F.col("before.arrived_at").alias("before_at"),
            F.col("mark.arrived_at").alias("after_at"),
        )
    )


def find_classifier_outages(
    posts: DataFrame, bin_width: timedelta = 15 * MINUTE, min_posts: int = 5
) -> DataFrame:
    """Find consecutive processing-time bins in which every post is labelled ``none``.

    This pattern suggests a model failure. An empty bin does not end an outage.
    """
    bins = posts.groupBy(floor_time("processing_time", bin_width)).agg(
        F.min("processing_time").alias("first_at"),
        F.max("processing_time").alias("last_at"),
        F.count("*").alias("posts"),
        F.bool_or(is_crisis_or_unlabelled()).alias("working"),
    )
    # The unpartitioned window is safe: there is one row per time bin, regardless of post volume.
    cumulative_healthy_bins = F.count_if("working").over(Window.orderBy("first_at"))
    return (
        bins.withColumn("run", cumulative_healthy_bins)
        .filter(~F.col("working"))
        .groupBy("run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.count("*").alias("bins"),
            F.sum("posts").alias("posts"),
        )
        .filter(F.col("posts") >= min_posts)
        .drop("run")
    )


def feed_health(snapshots: DataFrame) -> DataFrame:
    """Return hourly counts of RSS snapshots, rejected snapshots, items and newly seen ids."""
    is_first_snapshot_row = F.coalesce("position", F.lit(0)) == 0
    hourly = (
        parse_snapshot_items(snapshots)
        .groupBy(
            floor_time("fetched_at", HOUR).alias("hour_start"),
            null_if_empty(entry_id()).alias("id"),
        )
        .agg(
            F.count_if(is_first_snapshot_row).alias("snapshots"),
            F.count("rejected").alias("rejected"),
            F.count("position").alias("items"),
        )
    )
    first_hour = F.min("hour_start").over(Window.partitionBy("id"))
    is_new = F.col("id").isNotNull() & (F.col("hour_start") == first_hour)
    sums = (
        F.sum(name).alias(name)
        for name in ("snapshots", "rejected", "items", "new_ids")
    )
    return (
        hourly.withColumn("new_ids", is_new.cast("long"))
        .groupBy("hour_start")
        .agg(*sums)
    )


def story_lifetimes(snapshots: DataFrame) -> DataFrame:
    """Return each RSS entry's first and last seen times, best position and distinct title count.

    Each entry is pre-aggregated to one row per title, with its times and positions, and one
    key-only row per snapshot. Using two distinct counts instead would expand the input into a
    third set of rows and duplicate the title.
    """
    items = compute_once(
        parse_snapshot_items(snapshots),
        id=null_if_empty(entry_id()),
        title=null_if_empty("title"),
    )
    is_title_row = F.col("for_title")
    partial_aggs = (
        items.filter(F.col("id").isNotNull())
        .withColumn("for_title", F.explode(F.lit([True, False])))
        .select(
            "id",
            F.when(is_title_row, F.col("title")).alias("title"),
            F.when(is_title_row, F.struct(*ARRIVAL_ORDER_COLUMNS)).alias("arrival"),
            F.when(~is_title_row, F.col("snapshot_id")).alias("snapshot_id"),
        )
        .groupBy("id", "title", "snapshot_id")
        .agg(
            F.min("arrival.fetched_at").alias("first_seen"),
            F.min("arrival.position").alias("best_position"),
            F.max("arrival").alias("last"),
        )
    )
    latest = F.max(F.struct("last.*", "title"))
    return partial_aggs.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"),
        latest["fetched_at"].alias("last_seen"),
        F.count("snapshot_id").alias("snapshots"),
        F.min("best_position").alias("best_position"),
        F.count("title").alias("titles"),
        latest["title"].alias("last_title"),
    )
