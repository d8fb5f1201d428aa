"""Streaming jobs that consume messages or vector points and write selected rows to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin import schemas
from tocsin.analytics.search import filter_non_empty_requests
from tocsin.operators.filters import exclude_none
from tocsin.operators.ranking import first_seen
from tocsin.operators.similarity import similarity_join
from tocsin.sources.messages import decode_posts, only_post_topics, format_tail_lines
from tocsin.storage.search_index import ClusteredIndex
from tocsin.storage.table import Table
from tocsin.streaming.runner import Batch, MaterializingJob, StreamJob

# Minimum similarity (inclusive) for a point to match a search query.
MATCH_THRESHOLD = 0.6


class TopicTail(MaterializingJob):
    """Appends a readable line to ``lines`` for every decodable message in the post topics."""

    def __init__(self, spark: SparkSession, path: str):
        columns = "source_label string, title string, author string, url string"
        self.lines = Table(spark, path, f"{schemas.MESSAGE_KEY_SCHEMA}, {columns}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return format_tail_lines(only_post_topics(stream))

    def handle(self, batch: Batch) -> None:
        self.lines.write(batch.rows, batch.token)

    def read(self) -> DataFrame:
        return self.lines.read()


class PostDeduplicator(MaterializingJob):
    """Deduplicates messages by source and id, keeping the first. State never expires.

    Messages with a null source or id cannot be identified as duplicates and are always kept.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        columns = "arrived_at timestamp, source string, id string, title string"
        self.passed = Table(spark, path, f"{schemas.MESSAGE_KEY_SCHEMA}, {columns}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival_order = ["arrived_at", *schemas.MESSAGE_KEY_FIELDS]
        has_null_key = F.col("source").isNull() | F.col("id").isNull()
        # Messages from file sources have no offset, so a UUID keeps them distinct.
        offset_or_uuid = F.coalesce(F.col("msg_offset").cast("string"), F.uuid())
        surrogate_key = F.when(
            has_null_key, F.concat_ws("/", "topic", "partition_no", offset_or_uuid)
        )
        dedup_keys = ["source", "id", "own_key"]
        posts = decode_posts(stream).withColumn("own_key", surrogate_key)
        return first_seen(
            posts.select(*dedup_keys, *arrival_order, "title"),
            dedup_keys,
            arrival_order,
        )

    def handle(self, batch: Batch) -> None:
        self.passed.write(batch.rows, batch.token)

    def read(self) -> DataFrame:
        return self.passed.read()


class SearchAlerts(MaterializingJob):
    """Records an alert whenever a write to a vector collection matches a saved search request."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        requests: DataFrame,
        threshold: float = MATCH_THRESHOLD,
    ):
        self.requests = filter_non_empty_requests(requests)
        self.threshold = threshold
        self.alerts = Table(
            spark,
            path,
            """upsert_id bigint, query_id bigint, sent_at timestamp, point_id string,
            score double, title string, crisis_type string""",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        writes = exclude_none(stream).filter(F.col("point_id").isNotNull())
        return writes.select(
            "upsert_id", "sent_at", "point_id", "title", "crisis_type", "vector"
        )

    def handle(self, batch: Batch) -> None:
        matches = similarity_join(
            batch.rows, self.requests, self.threshold, point_key="upsert_id"
        )
        self.alerts.write(matches, batch.token)

    def read(self) -> DataFrame:
        return self.alerts.read()


class MessageArchive(MaterializingJob):
    """Archives every consumed message together with its batch number."""

    def __init__(self, spark: SparkSession, path: str):
        self.messages = Table(
            spark, path, f"{schemas.INPUT_TABLES['topic_messages']}, batch_no bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def handle(self, batch: Batch) -> None:
        messages = batch.rows.withColumn("batch_no", F.lit(self.messages.next_commit()))
        self.messages.write(messages, batch.token)

    def read(self) -> DataFrame:
        return self.messages.read()


class IndexUpdater(StreamJob):
    """Incrementally updates an existing search index from a stream of logged writes."""

    def __init__(self, index: ClusteredIndex):
        self.index = index

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def handle(self, batch: Batch) -> None:
        self.index.apply_log(batch.rows, batch.token)
