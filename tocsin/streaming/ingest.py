"""Ingest jobs that convert a source's raw items to six-field posts and publish them to its topic."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin.models.inference import TextModel
from tocsin.operators.ranking import first_seen
from tocsin.schemas import POST_FIELDS
from tocsin.session import run_concurrently
from tocsin.sources import bluesky, rss
from tocsin.sources.reddit import WATCHED_SUBREDDITS, reddit_posts
from tocsin.sources.topics import TopicStore
from tocsin.storage.table import Table
from tocsin.streaming.recent import RecentKeyStore
from tocsin.streaming.runner import Batch, JobGroup, StreamJob

# Each source is identified by the name of its raw input table.
SOURCES = ("reddit_submissions", "bluesky_pages", "rss_snapshots")

# Without this, even a small cached batch is written as one file per shuffle partition.
_COALESCE_CACHED_SHUFFLES_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


@dataclass
class RedditIngest(StreamJob):
    """Publishes every submission from the watched subreddits."""

    topics: TopicStore
    subreddits: Sequence[str] = WATCHED_SUBREDDITS

    def prepare(self, stream: DataFrame) -> DataFrame:
        return reddit_posts(stream, self.subreddits)

    def handle(self, batch: Batch) -> None:
        self.topics.publish(batch.rows, batch.token)


class FeedIngest(StreamJob):
    """Deduplicates and publishes the items of a polled feed.

    By default, deduplication state is kept in the checkpoint indefinitely. With ``recent_keys``, it
    is kept in that store instead, and an item absent for longer than its horizon is republished.
    """

    output_mode = "update"
    arrival: Sequence[str]

    def __init__(self, topics: TopicStore, recent_keys: RecentKeyStore | None):
        self.topics = topics
        self.recent = recent_keys

    @abstractmethod
    def _as_posts(self, items: DataFrame) -> DataFrame: ...

    def _unless_known(self, items: DataFrame, *keys: str) -> DataFrame:
        return items if self.recent else first_seen(items, keys, self.arrival)

    def _run_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.recent:
            # Flag duplicates before caching so the aggregation runs once for all of the writes.
            rows = self.recent.judge(rows, self.arrival)
            rows.sparkSession.conf.set(_COALESCE_CACHED_SHUFFLES_CONF, "true")
        super()._run_batch(rows, batch_id)

    def _publish(self, items: DataFrame, token: str) -> None:
        new_items = self.recent.new_sightings(items) if self.recent else items
        self.topics.publish(self._as_posts(new_items), token)
        if self.recent:
            self.recent.remember(items, token)


class BlueskyIngest(FeedIngest):
    """Publishes each English news item once."""

    arrival = bluesky.ARRIVAL_ORDER

    def __init__(
        self,
        topics: TopicStore,
        detector: TextModel,
        recent_keys: RecentKeyStore | None = None,
    ):
        super().__init__(topics, recent_keys)
        self.detector = detector

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._unless_known(
            bluesky.extract_eligible_items(stream, self.detector), "item_key"
        )

    def handle(self, batch: Batch) -> None:
        self._publish(batch.rows, batch.token)

    def _as_posts(self, items: DataFrame) -> DataFrame:
        return bluesky.to_posts(items)


class RssIngest(FeedIngest):
    """Publishes each entry once and writes unparseable documents to the ``rejections`` table."""

    arrival = rss.ARRIVAL_ORDER_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        topics: TopicStore,
        rejections_path: str,
        recent_keys: RecentKeyStore | None = None,
    ):
        super().__init__(topics, recent_keys)
        self.spark = spark
        self.rejections = Table(
            spark,
            rejections_path,
            "snapshot_id bigint, fetched_at timestamp, rejected string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = rss.extract_items_and_rejections(stream)
        return self._unless_known(parsed, "item_key", "rejected_id").drop("rejected_id")

    def handle(self, batch: Batch) -> None:
        is_accepted = F.col("rejected").isNull()
        rejected = batch.rows.filter(~is_accepted)
        if self.recent:
            # Re-expand collapsed duplicates so a document ingested twice is recorded twice.
            rejected = rejected.withColumn(
                "copy", F.explode(F.sequence(F.lit(1), "row_count"))
            )
        run_concurrently(
            self.spark,
            lambda: self._publish(batch.rows.filter(is_accepted), batch.token),
            lambda: self.rejections.write(rejected, batch.token),
        )

    def _as_posts(self, items: DataFrame) -> DataFrame:
        return rss.add_post_fields(items)


def start_ingests(
    streams: Mapping[str, DataFrame],
    topics: TopicStore,
    checkpoint: str,
    rejections_path: str,
    detector: TextModel | None = None,
    interval: str | None = None,
    horizon: timedelta | None = None,
) -> JobGroup:
    """Start an ingest job for each of the ``SOURCES`` in ``streams``, each with its own checkpoint.

    Deduplication keys are retained indefinitely, or for ``horizon`` after their last fetch if set.
    """
    if "bluesky_pages" in streams and detector is None:
        raise ValueError("The Bluesky ingest needs a language detector")

    def start_ingest(source: str) -> StreamingQuery:
        stream = streams[source]
        spark = stream.sparkSession
        recent_keys = (
            RecentKeyStore(spark, f"{checkpoint}/{source}_keys", horizon)
            if horizon
            else None
        )
        job_factories = {
            "reddit_submissions": lambda: RedditIngest(topics),
            "bluesky_pages": lambda: BlueskyIngest(topics, detector, recent_keys),
            "rss_snapshots": lambda: RssIngest(
                spark, topics, rejections_path, recent_keys
            ),
        }
        return job_factories[source]().start(stream, f"{checkpoint}/{source}", interval)

    return JobGroup({source: partial(start_ingest, source) for source in streams})


def union_sources(*posts: DataFrame) -> DataFrame:
    """Union batch or streaming posts from several sources, without deduplicating across them."""
    return reduce(
        DataFrame.unionByName, (source.select(*POST_FIELDS) for source in posts)
    )
