"""Time series resampling, sessionization and event throttling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin.functions.batches import Batches, map_batches
from tocsin.functions.times import (
    HALF_HOUR,
    MICROSECOND,
    floor_time,
    to_micros,
    shift_time,
)
from tocsin.operators.joins import salted_lookup
from tocsin.session import materialize

# Generate empty bins in blocks of this size, so that an outlier date cannot overload a task.
_BINS_PER_BLOCK = 10_000
_BINS_PER_COOLDOWN = 3_600


def resample_counts(
    counts: DataFrame, interval: timedelta = HALF_HOUR, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``(date, count)`` rows into bins, filling gaps between non-empty bins with 0.

    Each ``by`` group runs from its own first non-empty bin to its last, without padding.
    """
    step = to_micros(interval)
    bins = (
        counts.groupBy(
            *by, F.unix_micros(floor_time("date", interval)).alias("bin")
        ).agg(F.sum("count").alias("count"))
        # Filter on both columns so that both uses below have the same plan and share one scan.
        .filter(F.col("bin").isNotNull() & (F.col("count") > 0))
    )
    block_end = F.least(F.col("block") + (_BINS_PER_BLOCK - 1) * step, "last")
    time_spine = (
        bins.groupBy(*by)
        .agg(F.min("bin").alias("first"), F.max("bin").alias("last"))
        .withColumn(
            "block",
            F.explode(F.sequence("first", "last", F.lit(_BINS_PER_BLOCK * step))),
        )
        .repartition(*by, "block")
        .select(
            *by, F.explode(F.sequence("block", block_end, F.lit(step))).alias("bin")
        )
    )
    return time_spine.join(bins, [*by, "bin"], "left").select(
        *by,
        F.timestamp_micros("bin").alias("date"),
        F.coalesce("count", F.lit(0)).alias("count"),
    )


def with_session_start(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add ``session_start`` to ``(first_at, last_at)`` spans, grouping those at most ``gap`` apart.

    Spans may overlap. Events in the same bin of width ``gap`` always belong to one session, so
    callers pre-aggregate events to one span per key and bin. Each window partition then grows with
    the time range rather than the number of events.
    """
    window = Window.partitionBy(key).orderBy("first_at")
    max_prior_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = F.col("first_at") <= shift_time(max_prior_end, gap)
    marked = spans.withColumn(
        "session_start", F.when(same_session, None).otherwise(F.col("first_at"))
    )
    return marked.withColumn("session_start", F.max("session_start").over(window))


def throttle_events(
    events: DataFrame,
    prior_events: DataFrame,
    key: str,
    time_col: str,
    pause: timedelta,
) -> DataFrame:
    """Return the ``(key, time_col)`` pairs at least ``pause`` after the key's last emitted event.

    ``prior_events`` holds the pairs emitted by earlier calls. Throttling is sequential, so events
    are pre-aggregated to the first and last timestamp in narrow bins, and the scan per key grows
    only with the time range. If a cooldown ends between those two timestamps, only that bin is
    expanded into individual timestamps and rescanned.
    """
    bin_width = max(pause / _BINS_PER_COOLDOWN, MICROSECOND)
    micros = F.unix_micros(time_col)
    binned = events.select(
        key, floor_time(time_col, bin_width).alias("bin"), micros.alias("moment")
    )
    # Prior events get a null bin, so they sort first.
    prior_spans = prior_events.select(key, micros.alias("first"), micros.alias("last"))
    spans = binned.groupBy(key, "bin").agg(
        F.min("moment").alias("first"), F.max("moment").alias("last")
    )
    schema = StructType([spans.schema[key], spans.schema["bin"]]).add("chosen", "long")
    while True:
        ordered = spans.unionByName(prior_spans, allowMissingColumns=True).repartition(
            key
        )
        ordered = ordered.sortWithinPartitions(key, "bin", "first")
        selected = map_batches(
            ordered, partial(_throttle_batches, key, to_micros(pause)), schema
        )
        selected = selected.filter(F.col("bin").isNotNull())
        unresolved = selected.filter(F.col("chosen").isNull())
        if spans.filter("first < last").isEmpty() or unresolved.isEmpty():
            return selected.select(key, F.timestamp_micros("chosen").alias(time_col))
        expanded = salted_lookup(binned.distinct(), unresolved, [key, "bin"], "moment")
        expanded = expanded.select(key, "bin", "moment", "moment")
        spans = materialize(
            spans.join(unresolved, [key, "bin"], "anti").union(expanded), "time-spans"
        )


def _throttle_batches(key: str, pause: int, batches: Batches) -> Batches:
    """Emit a row for each span that contains an event at or after the end of the cooldown.

    ``chosen`` is the span's first timestamp, or null if the cooldown ends later within the span.
    """
    current_key, cooldown_end = None, -math.inf
    for batch in batches:
        row_indices, selected_times = [], []
        spans = zip(*(batch[name].to_pylist() for name in (key, "first", "last")))
        for i, (key_value, first, last) in enumerate(spans):
            if key_value != current_key:
                current_key, cooldown_end = key_value, -math.inf
            if last >= cooldown_end:
                row_indices.append(i)
                selected_times.append(first if first >= cooldown_end else None)
                cooldown_end = max(first, cooldown_end) + pause
        selected = batch.select([key, "bin"]).take(pa.array(row_indices, pa.int64()))
        yield selected.append_column("chosen", pa.array(selected_times, pa.int64()))
