"""Kafka and file-based topic stores that connect the ingest jobs to the processing job."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.posts import TOPICS, topic_for_source
from tocsin.schemas import INPUT_TABLES
from tocsin.sources.messages import encode_posts
from tocsin.sources.topic_log import LogTopicStore
from tocsin.storage.files import Folder
from tocsin.storage.table import Table, create_empty_df

KAFKA_SCHEME = "kafka://"
LOG_PREFIX = "log:"


class TopicStore(Protocol):
    """Interface for publishing posts and consuming them as messages."""

    def publish(self, posts: DataFrame, token: str | None = None) -> None:
        """Publish each post to the topic for its source. ``token`` identifies the batch."""

    def subscribe(
        self, topics: Sequence[str] = TOPICS, batch_cap: int | None = None
    ) -> DataFrame:
        """Return a stream of ``(topic, partition_no, msg_offset, arrived_at, value)``."""


class FolderTopicStore:
    """Topic store with one directory of JSON Lines files per topic. Delivery is exactly once.

    This is the cheapest way to publish. Messages have no partition or offset, and ``batch_cap``
    counts files per topic; ``LogTopicStore`` has offsets and counts messages.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def publish(self, posts: DataFrame, token: str | None = None) -> None:
        token = token or uuid.uuid4().hex
        staging_dir = self.root.draft()
        lines_df = encode_posts(posts).withColumn(
            "value", F.col("value").cast("string")
        )
        lines_df.write.partitionBy("topic").text(staging_dir.path)
        for partition in staging_dir.names():
            target_dir = self.root / f"{partition.removeprefix('topic=')}/{token}"
            if not target_dir.exists():
                (staging_dir / partition).publish_as(target_dir)

    def subscribe(
        self, topics: Sequence[str] = TOPICS, batch_cap: int | None = None
    ) -> DataFrame:
        options = {"maxFilesPerTrigger": batch_cap} if batch_cap else {}
        reader = self.spark.readStream.options(**options)
        streams = (
            _lines_to_messages(reader.text(self._files(topic)), topic)
            for topic in topics
        )
        return reduce(DataFrame.unionByName, streams)

    def read(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        """Return all messages published so far."""
        topic_dfs = (
            _lines_to_messages(self.spark.read.text(self._files(topic)), topic)
            for topic in self.root.names()
            if topic in topics
        )
        empty_df = create_empty_df(self.spark, INPUT_TABLES["topic_messages"])
        return reduce(DataFrame.unionByName, topic_dfs, empty_df)

    def _files(self, topic: str) -> str:
        return f"{self.root.path}/{topic}/*"


class KafkaTopicStore:
    """Topic store backed by a Kafka cluster; requires the ``spark-sql-kafka-0-10`` package.

    Delivery is at least once. A new subscriber starts at the latest offset and skips offsets
    that the broker no longer retains. ``batch_cap`` counts messages.
    """

    connector = "kafka"

    def __init__(self, spark: SparkSession, bootstrap_servers: str):
        self.spark = spark
        self.connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def publish(self, posts: DataFrame, token: str | None = None) -> None:
        encode_posts(posts).write.save(
            format=self.connector, mode="append", **self.connection
        )

    def subscribe(
        self, topics: Sequence[str] = TOPICS, batch_cap: int | None = None
    ) -> DataFrame:
        options = {
            **self.connection,
            "subscribe": ",".join(topics),
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            **({"maxOffsetsPerTrigger": batch_cap} if batch_cap else {}),
        }
        return self.spark.readStream.load(format=self.connector, **options).select(
            "topic",
            F.col("partition").cast("long").alias("partition_no"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("arrived_at"),
            "value",
        )


class RecordingTopicStore:
    """Topic store wrapper that also records published posts and their extra columns in a table."""

    def __init__(self, topic_store: TopicStore, record: Table):
        self.topics = topic_store
        self.record = record

    def publish(self, posts: DataFrame, token: str | None = None) -> None:
        """Record and publish ``posts``. Both writes read it, so it should be cached, as a batch is."""
        token = token or uuid.uuid4().hex
        if not self.record.write(posts.withColumn("topic", topic_for_source()), token):
            # A replayed batch publishes the rows recorded on the first attempt.
            posts = self.record.written_with(token)
        self.topics.publish(posts, token)

    def subscribe(
        self, topics: Sequence[str] = TOPICS, batch_cap: int | None = None
    ) -> DataFrame:
        return self.topics.subscribe(topics, batch_cap)


def open_topic_store(spark: SparkSession, location: str) -> TopicStore:
    """Open the topic store at ``kafka://host:port[,host:port]``, ``log:FOLDER`` or a plain path."""
    if location.startswith(LOG_PREFIX):
        return LogTopicStore(spark, location.removeprefix(LOG_PREFIX))
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopicStore(spark, location.removeprefix(KAFKA_SCHEME))
    return FolderTopicStore(spark, location)


def _lines_to_messages(lines_df: DataFrame, topic: str) -> DataFrame:
    return lines_df.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("long").alias("partition_no"),
        F.lit(None).cast("long").alias("msg_offset"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").cast("binary"),
    )
