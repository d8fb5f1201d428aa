"""File-based topics that, like a broker, assign every message a partition and an offset."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.posts import TOPICS
from tocsin.schemas import INPUT_TABLES
from tocsin.session import materialize, run_concurrently
from tocsin.sources.messages import encode_posts
from tocsin.storage.files import Folder
from tocsin.storage.table import Table, create_empty_df

MAX_MESSAGES_PER_BATCH = 1_000

# With this many segments per batch, the partial last segments of three topics cannot halve its size.
SEGMENTS_PER_BATCH = 8

_MESSAGE_SCHEMA = INPUT_TABLES["topic_messages"]
_PARTITION_COLUMNS = ["topic", "partition_no"]
_SETTINGS_FILE = "_settings.json"
_BLOCK_BITS = 16


class LogTopicStore:
    """Topic store with one directory of segment files per topic. Delivery is exactly once.

    A segment holds at most ``segment_messages`` messages regardless of write size, which lets
    ``batch_cap`` limit a batch by message count. The segment size is fixed when the root directory
    is first used. Each topic supports a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        segment_messages: int = MAX_MESSAGES_PER_BATCH // SEGMENTS_PER_BATCH,
        partitions: int = 3,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.partitions = partitions
        if not (self.root / _SETTINGS_FILE).exists():
            self.root.write_json(_SETTINGS_FILE, {"segment_messages": segment_messages})
        self.segment_messages: int = self.root.read_json(_SETTINGS_FILE)[
            "segment_messages"
        ]

    def publish(self, posts: DataFrame, token: str | None = None) -> None:
        position_columns = {
            "partition_no": F.pmod(F.xxhash64("value"), F.lit(self.partitions)),
            "msg_offset": F.monotonically_increasing_id(),
        }
        self.append(
            materialize(encode_posts(posts).withColumns(position_columns), "messages"),
            token,
        )

    def append(self, messages: DataFrame, token: str | None = None) -> None:
        """Append messages to their ``topic`` and ``partition_no``, ordered by ``msg_offset``.

        Offsets are reassigned to run contiguously from the partition's end offset, or from 0.
        """
        token = token or uuid.uuid4().hex
        topics = [row.topic for row in messages.select("topic").distinct().collect()]
        append_tasks = [
            partial(
                self._append, topic, messages.filter(F.col("topic") == topic), token
            )
            for topic in topics
        ]
        if append_tasks:
            run_concurrently(self.spark, *append_tasks)

    def subscribe(
        self, topics: Sequence[str] = TOPICS, batch_cap: int | None = None
    ) -> DataFrame:
        """Stream from the earliest offset, in order within each partition. Missing files are skipped."""
        max_segments = (batch_cap or MAX_MESSAGES_PER_BATCH) // self.segment_messages
        if not max_segments:
            raise ValueError(
                f"A batch of these topics has {self.segment_messages} messages or more"
            )
        options = {
            "maxFilesPerTrigger": max_segments,
            "maxCachedFiles": 0,
            "ignoreMissingFiles": True,
        }
        reader = self.spark.readStream.schema(_MESSAGE_SCHEMA).options(**options)
        return reader.parquet(self._pattern(topics), recursiveFileLookup=True)

    def read(self, topics: Sequence[str] = TOPICS) -> DataFrame:
        """Return all messages published so far."""
        if not any((self.root / topic).names() for topic in topics):
            return create_empty_df(self.spark, _MESSAGE_SCHEMA)
        return self._scan(self._pattern(topics))

    def _append(self, topic: str, messages: DataFrame, token: str) -> None:
        target_dir = self.root / f"{topic}/{token}"
        end_offsets_table = Table(
            self.spark,
            f"{self.root.path}/_ends/{topic}",
            "partition_no bigint, end bigint",
        )
        if not target_dir.exists():
            staging_dir = self.root.draft()
            segments_df = self._numbered(
                messages, end_offsets_table.read()
            ).repartition("segment")
            segments_df.write.parquet(staging_dir.path, partitionBy="segment")
            # File streams read in modification-time order, which parallel writes do not preserve.
            segment_names = sorted(
                staging_dir.names(), key=lambda name: int(name.removeprefix("segment="))
            )
            for segment_dir in (staging_dir / name for name in segment_names):
                time.sleep(0.002)
                (segment_dir / segment_dir.names()[0]).touch()
            staging_dir.publish_as(target_dir)
        next_offsets_df = self._scan(target_dir.path).selectExpr(
            "partition_no", "msg_offset + 1 AS end"
        )
        end_offsets_df = (
            next_offsets_df.union(end_offsets_table.read())
            .groupBy("partition_no")
            .agg(F.max("end").alias("end"))
        )
        end_offsets_table.replace(end_offsets_df, token)

    def _numbered(self, messages: DataFrame, end_offsets_df: DataFrame) -> DataFrame:
        """Assign offsets and segments per block of input offsets, so no task sorts a whole partition."""
        block_keys = ["partition_no", "block"]
        messages = messages.withColumn("block", F.shiftright("msg_offset", _BLOCK_BITS))

        def count_preceding_rows(*partition_columns: str) -> Column:
            window = Window.partitionBy(*partition_columns).orderBy(*block_keys)
            return F.sum("count").over(window) - F.col("count")

        block_counts_df = (
            messages.groupBy("topic", *block_keys)
            .count()
            .join(end_offsets_df, "partition_no", "left")
        )
        block_starts_df = block_counts_df.select(
            *block_keys,
            (
                count_preceding_rows(*_PARTITION_COLUMNS) + F.coalesce("end", F.lit(0))
            ).alias("first_offset"),
            count_preceding_rows("topic").alias("first_place"),
        )
        index_in_block = (
            F.row_number().over(Window.partitionBy(*block_keys).orderBy("msg_offset"))
            - 1
        )
        indexed_df = messages.withColumn("step", index_in_block).join(
            block_starts_df, block_keys
        )
        return indexed_df.select(
            *_PARTITION_COLUMNS,
            F.expr("first_offset + step AS msg_offset"),
            F.current_timestamp().alias("arrived_at"),
            "value",
            F.expr(f"(first_place + step) DIV {self.segment_messages} AS segment"),
        )

    def _pattern(self, topics: Sequence[str]) -> str:
        return f"{self.root.path}/{{{','.join(topics)}}}/*"

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(_MESSAGE_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )
