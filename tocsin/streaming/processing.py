"""The main job: decode the topics' messages, label them, store them and index their titles."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.analytics.search import build_points
from tocsin.models.inference import Encoder, TextModel, classify_posts
from tocsin.models.lexical import DEFAULT_ENCODER
from tocsin.operators.filters import with_event_time, with_processing_time
from tocsin.sources.messages import decode_posts, only_post_topics
from tocsin.storage.collection import Collection
from tocsin.storage.post_store import PostStore
from tocsin.storage.table import Table
from tocsin.streaming.runner import Batch, StreamJob

log = logging.getLogger(__name__)


def label_messages(messages: DataFrame, classifier: TextModel) -> DataFrame:
    """Return a labelled post for every message on the post topics, even if decoding fails."""
    posts = decode_posts(only_post_topics(messages)).drop(
        "value", "status", "arrived_at"
    )
    return classify_posts(with_processing_time(with_event_time(posts)), classifier)


class BatchMetrics:
    """Tracks the size, duration and throughput of each non-empty batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = Table(
            spark, path, "batch_id bigint, records bigint, seconds double"
        )

    def record(self, batch: Batch) -> None:
        """Record the batch's size and elapsed time. A replayed batch keeps its original row."""
        seconds = batch.seconds_so_far()
        log.info("Batch %d: %d records in %.2f s", batch.id, batch.size, seconds)
        values = {"batch_id": batch.id, "records": batch.size, "seconds": seconds}
        columns = (F.lit(value).alias(name) for name, value in values.items())
        self.table.write(
            self.spark.range(1, numPartitions=1).select(*columns), batch.token
        )

    def read(self) -> DataFrame:
        """Return one row per batch, with its throughput and the overall ``total_records``."""
        batches = self.table.read()
        return batches.withColumns(
            {
                "records_per_sec": F.col("records") / F.col("seconds"),
                "total_records": batches.select(F.sum("records")).scalar(),
            }
        )


@dataclass
class PostProcessor(StreamJob):
    """Writes each batch to the optional ``store``, ``collection`` and ``metrics`` sinks.

    Posts are stored first, so they are not lost if the encoder fails. The batch then fails, and
    its replay skips the post write and upserts the vector points.
    """

    classifier: TextModel
    store: PostStore | None = None
    collection: Collection | None = None
    metrics: BatchMetrics | None = None
    encoder: Encoder = DEFAULT_ENCODER

    def prepare(self, stream: DataFrame) -> DataFrame:
        return label_messages(stream, self.classifier)

    def handle(self, batch: Batch) -> None:
        posts = batch.rows
        if self.store and not self.store.write(posts, batch.token):
            # The model may be nondeterministic, so on replay build the points from the stored posts.
            posts = self.store.posts.written_with(batch.token)
        if self.collection:
            points = build_points(posts, self.encoder)
            self.collection.upsert(points, batch.token, self.encoder.name)
        if self.metrics:
            self.metrics.record(batch)
