"""Jobs that process topic messages into labelled posts, vector points and counts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.analytics.audit import delivery_report
from tocsin.functions.times import HOUR, timestamp_literal, to_utc
from tocsin.models.inference import ExpressionModel
from tocsin.operators.filters import with_event_time
from tocsin.plans.common import keyword_classifier, run_to_completion
from tocsin.schemas import INPUT_TABLES, MESSAGE_KEY_FIELDS, PAYLOAD_FIELDS, POST_FIELDS
from tocsin.session import materialize, new_scratch_path
from tocsin.sources.messages import decode_posts, only_post_topics
from tocsin.sources.replay import TableReplay, TimedReplay
from tocsin.sources.tables import read_table
from tocsin.sources.topic_log import (
    MAX_MESSAGES_PER_BATCH,
    SEGMENTS_PER_BATCH,
    LogTopicStore,
)
from tocsin.sources.topics import FolderTopicStore
from tocsin.storage.collection import ensure_collection
from tocsin.storage.post_store import PostStore
from tocsin.storage.table import Table
from tocsin.streaming.counts import MinuteCounts
from tocsin.streaming.dashboard import Dashboard
from tocsin.streaming.followers import PostDeduplicator, MessageArchive, TopicTail
from tocsin.streaming.monitor import run_monitor
from tocsin.streaming.processing import BatchMetrics, PostProcessor
from tocsin.streaming.runner import JobGroup

SIMULATED_TICKS = tuple(
    to_utc("2024-01-20 06:30:45") + step * 6 * HOUR for step in range(7)
)

_BACKLOG_BATCHES = 20
_MAX_SEGMENT_MESSAGES = 1_000_000
_SIMULATED_FAILURE_MESSAGE = "The encoder is switched off for a recovery drill"


def classify_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, including vector and metrics writes, and return the stored posts."""
    processor = _build_processor(spark, data_dir)
    run_to_completion(processor, TableReplay(spark, data_dir, "topic_messages"))
    return processor.store.scan().select(
        *MESSAGE_KEY_FIELDS,
        *POST_FIELDS,
        "event_time",
        "processing_time",
        "crisis_type",
    )


def embed_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with only its vector sink and return the collection, one point per post."""
    processor = replace(_build_processor(spark, data_dir), store=None, metrics=None)
    run_to_completion(processor, TableReplay(spark, data_dir, "topic_messages"))
    return processor.collection.read().select("point_id", "vector", *PAYLOAD_FIELDS)


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and store messages in micro-batches, and return each batch's size and throughput."""
    processor = replace(_build_processor(spark, data_dir), collection=None)
    run_to_completion(processor, _replay_post_messages(spark, data_dir, min_batches=2))
    return processor.metrics.read()


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: fail the main job between its two writes, restart it, and audit both sinks.

    Returns, per topic partition, the number of stored posts and how many have a vector point.
    """

    def failing_encode(text: Column) -> Column:
        raise RuntimeError(_SIMULATED_FAILURE_MESSAGE)

    processor = replace(_build_processor(spark, data_dir), metrics=None)
    replay = _replay_post_messages(spark, data_dir, min_batches=3)
    checkpoint = new_scratch_path(spark, "checkpoint")

    if replay.slices_left > 1:
        replay.advance()
        processor.start(replay.stream, checkpoint).awaitTermination()
    replay.advance()
    failing_processor = replace(processor, encoder=ExpressionModel(failing_encode))
    try:
        failing_processor.start(replay.stream, checkpoint).awaitTermination()
    except StreamingQueryException as exc:
        if _SIMULATED_FAILURE_MESSAGE not in str(exc):
            raise
    run_to_completion(processor, replay, checkpoint)
    # This restart retries the failed batch if it is still pending, and must otherwise be a no-op.
    processor.start(replay.stream, checkpoint).awaitTermination()
    return delivery_report(processor.store.scan(), processor.collection.read())


def monitor_on_timer(
    spark: SparkSession, data_dir: str, ticks: tuple[datetime, ...] = SIMULATED_TICKS
) -> DataFrame:
    """Run the monitor on a simulated clock and return a snapshot of its views after each tick.

    Feed cards are identified by their message offset.
    """
    base_dir = new_scratch_path(spark, "monitor")
    replay = TimedReplay(spark, data_dir, "topic_messages", ticks)
    store = PostStore(spark, f"{base_dir}/store")
    processor = PostProcessor(keyword_classifier(spark, data_dir), store)
    dashboard = Dashboard(spark, f"{base_dir}/dashboard", on_timer=True)
    history = Table(
        spark,
        f"{base_dir}/history",
        "as_of timestamp, view_name string, item string, value bigint",
    )

    def simulated_clock(streams: JobGroup) -> Iterator[datetime]:
        for tick in replay.land_until_each_tick():
            streams.processAllAvailable()
            yield tick
            history.write(
                dashboard.read()
                .withColumn("as_of", timestamp_literal(tick))
                .coalesce(1)
            )

    trigger_interval = "100 milliseconds"
    stages = {
        "process": lambda: processor.start(
            replay.stream, f"{base_dir}/process", trigger_interval
        ),
        "dashboard": lambda: dashboard.start(
            store.follow(), f"{base_dir}/follow", trigger_interval
        ),
    }
    run_monitor(JobGroup(stages), dashboard, clock=simulated_clock)

    snapshots = history.read()
    is_card = F.col("view_name") == "feed"
    cards = F.broadcast(
        snapshots.filter(is_card).withColumnRenamed("value", "record_id")
    )
    cards = (
        store.scan()
        .join(cards, "record_id")
        .select("as_of", "view_name", "item", "msg_offset")
    )
    return snapshots.filter(~is_card).union(cards)


def replay_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append post messages to a new offset-based topic log and consume the backlog in batches.

    Batch size is capped at 1,000 messages or 5% of the backlog, whichever is larger.
    """
    base_dir = new_scratch_path(spark, "topic-log")
    messages = only_post_topics(read_table(spark, data_dir, "topic_messages"))
    max_batch_size = max(
        MAX_MESSAGES_PER_BATCH, math.ceil(messages.count() / _BACKLOG_BATCHES)
    )
    segment_size = min(max_batch_size // SEGMENTS_PER_BATCH, _MAX_SEGMENT_MESSAGES)
    topics = LogTopicStore(spark, f"{base_dir}/topics", segment_size)
    topics.append(messages)

    archive = MessageArchive(spark, f"{base_dir}/consumed")
    archive.start(
        topics.subscribe(batch_cap=max_batch_size), f"{base_dir}/checkpoint"
    ).awaitTermination()
    return decode_posts(archive.read()).select(
        "topic",
        "partition_no",
        F.col("msg_offset").alias("log_offset"),
        "batch_no",
        F.octet_length("value").cast("bigint").alias("value_bytes"),
        "id",
        "title",
    )


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the post topics and return a readable line for each decodable message."""
    job = TopicTail(spark, new_scratch_path(spark, "tail"))
    run_to_completion(job, TableReplay(spark, data_dir, "topic_messages"))
    return job.read()


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics and deduplicate the messages, keeping the first for each post."""
    job = PostDeduplicator(spark, new_scratch_path(spark, "first-seen"))
    run_to_completion(job, TableReplay(spark, data_dir, "topic_messages", ordered=True))
    return job.read()


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics and return running crisis counts per label and minute."""
    job = MinuteCounts(
        spark, new_scratch_path(spark, "minutes"), keyword_classifier(spark, data_dir)
    )
    run_to_completion(job, TableReplay(spark, data_dir, "topic_messages"))
    return job.read()


def decode_messages(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Decode every message, and also write the raw bytes of invalid ones to ``quarantine``."""
    decoded = decode_posts(read_table(spark, data_dir, "topic_messages", spread=True))
    is_invalid = F.col("status") != "ok"
    decoded = materialize(
        decoded.withColumn("value", F.when(is_invalid, F.col("value"))), "decoded"
    )
    schema = f"{INPUT_TABLES['topic_messages']}, status string"
    quarantine_table = Table(
        spark, quarantine or new_scratch_path(spark, "quarantine"), schema
    )
    quarantine_table.write(decoded.filter(is_invalid))
    return with_event_time(decoded.select(*MESSAGE_KEY_FIELDS, "status", *POST_FIELDS))


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored posts to their topics, then read back and decode the messages."""
    topics = FolderTopicStore(spark, new_scratch_path(spark, "topics"))
    topics.publish(read_table(spark, data_dir, "stored_posts"))
    payload = F.col("value").cast("string")
    key_count = F.array_size(F.json_object_keys(payload))
    return decode_posts(topics.read()).select(
        "topic", payload.alias("payload"), key_count.alias("key_count"), *POST_FIELDS
    )


def _build_processor(spark: SparkSession, data_dir: str) -> PostProcessor:
    base_dir = new_scratch_path(spark, "processing")
    return PostProcessor(
        keyword_classifier(spark, data_dir),
        PostStore(spark, f"{base_dir}/store"),
        ensure_collection(spark, f"{base_dir}/collections"),
        BatchMetrics(spark, f"{base_dir}/metrics"),
    )


def _replay_post_messages(
    spark: SparkSession, data_dir: str, min_batches: int
) -> TableReplay:
    table_name = "topic_messages"
    return TableReplay(
        spark, data_dir, table_name, min_batches=min_batches, select=only_post_topics
    )
