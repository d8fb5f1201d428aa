"""Replay an archived table through a streaming job, for backfills and test runs.

Two session settings control how a table is split into batches:

``spark.tocsin.replay.batchBytes``
    on-disk bytes per batch; by default 256 MiB for each core of the cluster.
``spark.tocsin.replay.minBatches``
    the minimum number of batches, 1 by default. Raise it to test restarts on a small table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.times import timestamp_literal
from tocsin.schemas import MESSAGE_KEY_FIELDS
from tocsin.session import new_scratch_path
from tocsin.sources.tables import (
    read_file_stream,
    read_table,
    repartition_small_input,
    table_path,
)
from tocsin.storage.files import Folder

BATCH_BYTES_CONF = "spark.tocsin.replay.batchBytes"
MIN_BATCHES_CONF = "spark.tocsin.replay.minBatches"

# Sort columns that reproduce each table's arrival order.
ARRIVAL_ORDER = {
    "reddit_submissions": ("fetched_at", "id"),
    "bluesky_pages": ("fetched_at", "fetch_id"),
    "rss_snapshots": ("fetched_at", "snapshot_id"),
    "topic_messages": ("arrived_at", *MESSAGE_KEY_FIELDS),
    "stored_posts": ("processing_time", "record_id"),
    "point_upserts": ("sent_at", "upsert_id"),
}

_BYTES_PER_CORE = 256 << 20
_BYTES_PER_FILE = 64 << 20
_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class TableReplay:
    """Replay an input table as ``stream``, which receives more data on each ``advance`` call.

    The table's files are streamed in place whenever possible. A copy, range-partitioned by arrival
    order, is staged and published slice by slice only if the job depends on order (``ordered``) and
    needs several batches, if ``min_batches`` exceeds 1, or if ``file_format`` is not Parquet.
    ``select`` filters the rows before they are split into slices.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        *,
        ordered: bool = False,
        min_batches: int = 1,
        file_format: str = "parquet",
        select: Callable[[DataFrame], DataFrame] = lambda df: df,
        spread: bool = True,
    ):
        size_bytes = Folder(spark, table_path(data_dir, table_name)).size()
        default_bytes = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        batch_bytes = int(spark.conf.get(BATCH_BYTES_CONF, str(default_bytes)))
        requested_batches = max(min_batches, int(spark.conf.get(MIN_BATCHES_CONF, "1")))
        num_slices = max(requested_batches, math.ceil(size_bytes / batch_bytes))

        self._waiting: list[str | None] = [None]
        if (
            requested_batches > 1
            or (ordered and num_slices > 1)
            or file_format != "parquet"
        ):
            df = select(read_table(spark, data_dir, table_name))
            slice_id = F.lit(0)
            if num_slices > 1:
                num_files = max(num_slices, math.ceil(size_bytes / _BYTES_PER_FILE))
                df = df.repartitionByRange(num_files, *ARRIVAL_ORDER[table_name])
                slice_id = F.expr(
                    f"bigint(spark_partition_id()) * {num_slices} DIV {num_files}"
                )
            self._inbox = Folder(spark, new_scratch_path(spark, f"replay-{table_name}"))
            self._copy = self._inbox.draft()
            writer = df.withColumn("slice", slice_id).write.partitionBy("slice")
            writer.save(
                self._copy.path, file_format, timestampFormat=_JSON_TIMESTAMP_FORMAT
            )
            self._waiting = sorted(
                self._copy.names(), key=lambda name: (len(name), name)
            ) or [None]
            stream = read_file_stream(
                spark, f"{self._inbox.path}/slice_*", table_name, file_format
            )
        else:
            # A streaming source accepts a single file as a glob pattern, but not as a plain path.
            pattern = table_path(data_dir, f"{{{table_name}}}")
            stream = select(
                read_file_stream(
                    spark, pattern, table_name, "parquet", max_bytes=batch_bytes
                )
            )
        self.stream: DataFrame = (
            repartition_small_input(stream, size_bytes // num_slices)
            if spread
            else stream
        )

    @property
    def slices_left(self) -> int:
        return len(self._waiting)

    def advance(self) -> bool:
        """Publish the next slice to the stream. Return False if no slices remain."""
        if not self._waiting:
            return False
        if slice_name := self._waiting.pop(0):
            (self._copy / slice_name).publish_as(
                self._inbox / slice_name.replace("=", "_")
            )
        return True


class TimedReplay:
    """Replay an input table as ``stream``, publishing rows according to a simulated clock."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        ticks: Sequence[datetime],
    ):
        self._ticks = sorted(ticks)
        self._inbox = Folder(spark, new_scratch_path(spark, f"replay-{table_name}"))
        self._copy = self._inbox.draft()
        arrival_time = F.col(ARRIVAL_ORDER[table_name][0])
        tick_index = sum(
            ((arrival_time > timestamp_literal(tick)).cast("int") for tick in ticks),
            F.lit(0),
        )
        df = read_table(spark, data_dir, table_name).withColumn("tick", tick_index)
        df.write.parquet(self._copy.path, partitionBy="tick")
        self.stream = read_file_stream(
            spark, f"{self._inbox.path}/tick_*", table_name, "parquet"
        )

    def land_until_each_tick(self) -> Iterator[datetime]:
        """Yield each tick after publishing the rows that arrived at or before it."""
        for index, tick in enumerate(self._ticks):
            if (tick_dir := self._copy / f"tick={index}").exists():
                tick_dir.publish_as(self._inbox / f"tick_{index}")
            yield tick
