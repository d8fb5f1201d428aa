"""Jobs that ingest raw Reddit, Bluesky and RSS items and publish them to topics as posts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.analytics import audit
from tocsin.functions.text import is_blank
from tocsin.functions.times import HOUR, floor_time
from tocsin.models import inference
from tocsin.operators.filters import filter_crisis_posts
from tocsin.plans.common import keyword_classifier, stop_word_detector
from tocsin.schemas import POST_SCHEMA, POST_FIELDS
from tocsin.session import run_concurrently, new_scratch_path
from tocsin.sources import bluesky, reddit, rss
from tocsin.sources.messages import decode_posts
from tocsin.sources.replay import TableReplay
from tocsin.sources.tables import read_table
from tocsin.sources.topics import FolderTopicStore, RecordingTopicStore, TopicStore
from tocsin.storage.post_store import PostStore
from tocsin.storage.table import Table
from tocsin.streaming.ingest import SOURCES, start_ingests, union_sources
from tocsin.streaming.processing import PostProcessor


def reddit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Reddit submissions from landed JSON files and return the published posts."""
    return _read_published_posts(_run_ingest(spark, data_dir, "reddit_submissions"))


def bluesky_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bluesky feed pages and return the published posts: deduplicated English news items."""
    return _read_published_posts(_run_ingest(spark, data_dir, "bluesky_pages"))


def rss_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream RSS snapshots and return the published posts, one per distinct entry."""
    return _read_published_posts(_run_ingest(spark, data_dir, "rss_snapshots"))


def unified_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three sources concurrently and return all published posts."""
    return _read_published_posts(_run_ingest(spark, data_dir, *SOURCES))


def bounded_first_seen(
    spark: SparkSession, data_dir: str, horizon: timedelta = 6 * HOUR
) -> DataFrame:
    """Ingest Bluesky and RSS, expiring deduplication keys not seen for longer than ``horizon``.

    Returns each published post with the key and fetch time of its source item.
    """

    def ingest(table: str) -> DataFrame:
        base_dir = new_scratch_path(spark, "bounded-ingest")
        schema = f"topic string, item_key string, fetched_at timestamp, {POST_SCHEMA}"
        published_table = Table(spark, f"{base_dir}/published", schema)
        topics = RecordingTopicStore(
            FolderTopicStore(spark, f"{base_dir}/topics"), published_table
        )
        _ingest_into(spark, data_dir, topics, table, horizon=horizon)
        return published_table.read()

    bluesky_df, rss_df = run_concurrently(
        spark, lambda: ingest("bluesky_pages"), lambda: ingest("rss_snapshots")
    )
    return bluesky_df.union(rss_df)


def normalize_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all three sources to posts in one batch query, for backfills that bypass topics."""
    submissions, pages, snapshots = (
        read_table(spark, data_dir, name, True) for name in SOURCES
    )
    return union_sources(
        reddit.reddit_posts(submissions),
        bluesky.bluesky_posts(pages, stop_word_detector(spark, data_dir)),
        rss.extract_rss_posts(snapshots),
    )


def sources_to_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, publish, label and store posts, then count crisis posts per topic, type and hour."""
    topics = _run_ingest(spark, data_dir, *SOURCES)
    base_dir = new_scratch_path(spark, "processing")
    store = PostStore(spark, f"{base_dir}/store")
    processor = PostProcessor(keyword_classifier(spark, data_dir), store)
    processor.start(topics.subscribe(), f"{base_dir}/checkpoint").awaitTermination()
    hour = floor_time("event_time", HOUR).alias("date")
    return (
        filter_crisis_posts(store.scan()).groupBy("topic", "crisis_type", hour).count()
    )


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text and detected language of each Bluesky item that has text."""
    items = inference.detect_language(
        _read_bluesky_texts(spark, data_dir), stop_word_detector(spark, data_dir)
    )
    return items.withColumn("is_english", F.col("lang").eqNullSafe(inference.ENGLISH))


def bluesky_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published items and items dropped by each ingest rule, per feed and day."""
    pages = read_table(spark, data_dir, "bluesky_pages", spread=True)
    return bluesky.count_item_outcomes(pages, stop_word_detector(spark, data_dir))


def rss_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items from well-formed RSS snapshots, with parsed dates."""
    return rss.extract_rss_entries(
        read_table(spark, data_dir, "rss_snapshots", spread=True)
    )


def rss_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downloads, rejected downloads, items served and new entries per hour."""
    return audit.feed_health(read_table(spark, data_dir, "rss_snapshots", spread=True))


def rss_story_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each news entry's time on the front page, best position and titles."""
    return audit.story_lifetimes(
        read_table(spark, data_dir, "rss_snapshots", spread=True)
    )


def _run_ingest(spark: SparkSession, data_dir: str, *tables: str) -> FolderTopicStore:
    topics = FolderTopicStore(spark, new_scratch_path(spark, "topics"))
    _ingest_into(spark, data_dir, topics, *tables)
    return topics


def _ingest_into(
    spark: SparkSession,
    data_dir: str,
    topics: TopicStore,
    *tables: str,
    horizon: timedelta | None = None,
) -> None:
    def create_replay(table: str) -> TableReplay:
        if table == "reddit_submissions":
            return TableReplay(spark, data_dir, table, file_format="json", spread=False)
        return TableReplay(spark, data_dir, table, ordered=True)

    base_dir = new_scratch_path(spark, "ingest")
    paths = f"{base_dir}/checkpoint", f"{base_dir}/rejected"
    detector = (
        stop_word_detector(spark, data_dir) if "bluesky_pages" in tables else None
    )
    replays = {table: create_replay(table) for table in tables}
    while streams := {
        name: source.stream for name, source in replays.items() if source.advance()
    }:
        start_ingests(
            streams, topics, *paths, detector, horizon=horizon
        ).awaitTermination()


def _read_published_posts(topics: FolderTopicStore) -> DataFrame:
    return decode_posts(topics.read()).select("topic", *POST_FIELDS)


def _read_bluesky_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    items = bluesky.flatten_feed_items(
        read_table(spark, data_dir, "bluesky_pages", spread=True)
    )
    return items.filter(~is_blank("title")).select("fetch_id", "position", "title")
