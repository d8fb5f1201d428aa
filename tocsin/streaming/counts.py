"""Streaming count aggregations.

No watermark is set, so late posts are always counted. State grows only with the time range
covered, as it holds one entry per label and time bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.analytics.charts import counts_by_type, rank_labels
from tocsin.functions.times import HALF_HOUR, HOUR, floor_time, shift_time
from tocsin.models.inference import TextModel
from tocsin.operators.filters import filter_crisis_posts, filter_has_event_time
from tocsin.storage.table import Table
from tocsin.streaming.processing import label_messages
from tocsin.streaming.runner import Batch, MaterializingJob

_COUNTS_SCHEMA = "crisis_type string, date timestamp, count bigint"


class MinuteCounts(MaterializingJob):
    """Counts crisis posts per label and minute, directly from raw topic messages."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, classifier: TextModel):
        self.classifier = classifier
        self.counts = Table(spark, path, _COUNTS_SCHEMA, key=["crisis_type", "date"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return counts_by_type(
            filter_has_event_time(label_messages(stream, self.classifier))
        )

    def handle(self, batch: Batch) -> None:
        self.counts.write(batch.rows, batch.token)

    def read(self) -> DataFrame:
        return self.counts.read()


class SlidingDistribution(MaterializingJob):
    """Maintains the ranked crisis distribution over windows of ``hours`` that slide by 30 minutes.

    Each post is counted once, in its 30-minute bin. Window totals are summed from the bins, and
    only the windows affected by a micro-batch are recomputed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, hours: int = 6):
        self.bins_per_window = hours * HOUR // HALF_HOUR
        self.bins = Table(
            spark, f"{path}/bins", _COUNTS_SCHEMA, key=["crisis_type", "date"]
        )
        self.windows = Table(
            spark,
            f"{path}/windows",
            """window_start timestamp, window_end timestamp, crisis_type string, count bigint,
            rank int""",
            key=["window_start", "crisis_type"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        bin_start = floor_time("event_time", HALF_HOUR).alias("date")
        return (
            filter_has_event_time(filter_crisis_posts(stream))
            .groupBy("crisis_type", bin_start)
            .count()
        )

    def handle(self, batch: Batch) -> None:
        self.bins.write(batch.rows, batch.token)
        affected_windows = (
            self._in_windows(batch.rows).select("window_start").distinct()
        )
        counts = (
            self._in_windows(self.bins.read())
            .join(affected_windows, "window_start", "left_semi")
            .groupBy("window_start", "crisis_type")
            .agg(F.sum("count").alias("count"))
            .withColumn(
                "window_end",
                shift_time("window_start", HALF_HOUR, self.bins_per_window),
            )
        )
        self.windows.write(rank_labels(counts, ["window_start"]), batch.token)

    def read(self) -> DataFrame:
        return self.windows.read()

    def _in_windows(self, bins: DataFrame) -> DataFrame:
        bin_offset = F.explode(F.sequence(F.lit(0), F.lit(1 - self.bins_per_window)))
        window_start = shift_time("date", HALF_HOUR, F.col("step"))
        return bins.withColumn("step", bin_offset).withColumn(
            "window_start", window_start
        )
