"""The post store: all labelled posts, partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin import schemas
from tocsin.functions.times import TimestampLike, timestamp_literal, utc_date
from tocsin.operators.filters import filter_time_range, with_event_time
from tocsin.storage.table import Table, Transform

_STORED_POST_SCHEMA = f"""
    record_id bigint, {schemas.MESSAGE_KEY_SCHEMA}, {schemas.POST_SCHEMA}, event_time timestamp,
    processing_time timestamp, crisis_type string, copies bigint, event_date date"""

# A generated record id is the commit number, followed by this many bits for the row index.
_ROW_BITS = 36


class PostStore:
    """Append-only post storage. Label corrections are stored separately and merged on read."""

    def __init__(self, spark: SparkSession, path: str):
        self.posts = Table(
            spark, f"{path}/posts", _STORED_POST_SCHEMA, partition_by=["event_date"]
        )
        self.corrections = Table(
            spark,
            f"{path}/corrections",
            "record_id bigint, new_label string",
            key=["record_id"],
        )

    def write(self, posts: DataFrame, token: str | None = None) -> bool:
        """Append ``posts`` regardless of label or time. Return False if ``token`` is already committed.

        Record ids are generated if ``posts`` has no ``record_id`` column.
        """
        if "record_id" not in posts.columns:
            posts = self._numbered(posts)
        return self.posts.write(_to_stored_posts(posts), token)

    def replace(self, posts: DataFrame) -> None:
        """Atomically overwrite the store with ``posts``. An interrupted write changes nothing."""
        self.posts.replace(_to_stored_posts(posts))

    def rewrite(self, transform: Transform) -> None:
        """Rewrite the stored posts with ``transform``, preserving any appended concurrently."""
        self.posts.rewrite(lambda posts: _to_stored_posts(transform(posts)))

    def relabel(self, labels: DataFrame) -> None:
        """Upsert ``(record_id, crisis_type)`` rows as label corrections, without rewriting any post."""
        self.corrections.write(
            labels.select("record_id", F.col("crisis_type").alias("new_label"))
        )

    def scan(
        self, start: TimestampLike | None = None, end: TimestampLike | None = None
    ) -> DataFrame:
        """Return the posts from ``start`` to ``end`` inclusive, pruning other date partitions.

        ``crisis_type`` is the current label and ``written_label`` the one originally written.
        """
        posts = filter_time_range(self.posts.read(), start, end)
        if start is not None:
            posts = posts.filter(
                F.col("event_date") >= utc_date(timestamp_literal(start))
            )
        if end is not None:
            posts = posts.filter(
                F.col("event_date") <= utc_date(timestamp_literal(end))
            )
        posts = posts.withColumn("written_label", F.col("crisis_type")).drop(
            "event_date"
        )
        if not self.corrections.next_commit():
            return posts
        joined_df = posts.join(self.corrections.read(), "record_id", "left")
        current_label = F.coalesce("new_label", "crisis_type")
        return joined_df.withColumn("crisis_type", current_label).drop("new_label")

    def follow(self) -> DataFrame:
        """Stream the posts as they are written, in processing order across batches."""
        return self.posts.follow()

    def _numbered(self, posts: DataFrame) -> DataFrame:
        # Sort deterministically so that a retried task assigns every post the same id.
        sorted_df = posts.sortWithinPartitions(
            F.xxhash64(*posts.drop("crisis_type").columns)
        )
        index_in_partition = F.monotonically_increasing_id() % (1 << 33)
        index_in_commit = (
            index_in_partition * posts.rdd.getNumPartitions() + F.spark_partition_id()
        )
        base_id = self.posts.next_commit() << _ROW_BITS
        return sorted_df.withColumn("record_id", index_in_commit + base_id)


def _to_stored_posts(posts: DataFrame) -> DataFrame:
    defaults = {"topic": None, "partition_no": None, "msg_offset": None, "copies": 1}
    missing_columns = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in posts.columns
    }
    return with_event_time(posts).withColumns(
        {**missing_columns, "event_date": utc_date("event_time")}
    )
