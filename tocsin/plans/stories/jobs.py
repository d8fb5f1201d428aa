"""Jobs that track headlines in the stream and cluster posts into stories and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.analytics import stories
from tocsin.plans.common import run_to_completion
from tocsin.session import new_scratch_path
from tocsin.sources.replay import TableReplay
from tocsin.sources.tables import read_table
from tocsin.streaming.headlines import (
    NewsConfirmation,
    StoryAlerts,
    StorySessionizer,
    HeadlineTicker,
)


def stream_repeat_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts through a ticker that emits each headline at most once an hour."""
    job = HeadlineTicker(spark, new_scratch_path(spark, "ticker"))
    run_to_completion(
        job, TableReplay(spark, data_dir, "stored_posts", ordered=True, spread=False)
    )
    return job.read()


def stream_story_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts and emit one alert for each crisis headline reported by three authors."""
    job = StoryAlerts(spark, new_scratch_path(spark, "story-alerts"))
    run_to_completion(
        job, TableReplay(spark, data_dir, "stored_posts", ordered=True, spread=False)
    )
    return job.read()


def stream_story_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts and sessionize them by crisis headline."""
    job = StorySessionizer(spark, new_scratch_path(spark, "waves"))
    run_to_completion(job, TableReplay(spark, data_dir, "stored_posts", spread=False))
    return job.read()


def stream_news_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream social and news posts, and match each social crisis post to news that confirms it."""
    job = NewsConfirmation(spark, new_scratch_path(spark, "confirmation"))
    run_to_completion(job, TableReplay(spark, data_dir, "stored_posts", spread=False))
    return job.read()


def repost_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reposts and edits, mapping each post to its original report."""
    return stories.cluster_reposts(
        read_table(spark, data_dir, "stored_posts", spread=True)
    )


def related_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each point, return up to five other points about the same event."""
    return stories.related_points(_read_points(spark, data_dir))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to a story, a connected component of the vector similarity graph."""
    return stories.story_clusters(_read_points(spark, data_dir))


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to one of 20 broad topics using unsupervised clustering."""
    return stories.topic_clusters(_read_points(spark, data_dir))


def spread_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate labels from similar points to each point without a valid label."""
    return stories.spread_labels(_read_points(spark, data_dir))


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_vectors")
