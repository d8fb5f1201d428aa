"""Stream deduplication state that retains recently seen keys and evicts expired ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.times import floor_time, shift_time
from tocsin.storage.table import Table


class RecentKeyStore:
    """Stores the last fetch time of each ``item_key`` seen within ``horizon`` of the latest fetch.

    Every occurrence of a key refreshes its TTL. Unlike a watermark, this never drops late rows:
    a row whose key is not in the store is treated as new, regardless of its age.
    """

    def __init__(self, spark: SparkSession, path: str, horizon: timedelta):
        self.horizon = horizon
        self.last_seen = Table(spark, path, "item_key string, last_at timestamp")

    def judge(self, items: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
        """Flag new items against the stored state, for use by ``new_sightings`` and ``remember``.

        Only a key's first row in each ``horizon``-wide time bin can be new, so even a hot key is
        reduced to one row per bin before sorting. That row carries the bin's ``row_count`` and
        ``is_new``. One row per key, incoming or stored, has the latest fetch time in ``last_at``.
        """
        payload = F.struct(*(name for name in items.columns if name != "item_key"))
        # Rows without a key, such as rejected documents, are grouped only with exact duplicates.
        fallback_key = F.when(F.col("item_key").isNull(), payload).alias("keyless")
        bin_start = floor_time("fetched_at", self.horizon).alias("bin")
        bins = items.groupBy("item_key", fallback_key, bin_start).agg(
            F.min_by(payload, F.struct(*arrival_order)).alias("first"),
            F.max("fetched_at").alias("last_at"),
            F.count("*").alias("row_count"),
        )
        # Stored state rows have a null bin, so they sort first.
        key_window = Window.partitionBy("item_key", "keyless").orderBy("bin")
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        expires_at = shift_time(F.max("last_at").over(preceding_window), self.horizon)
        is_new = F.coalesce(
            F.col("first.fetched_at") > expires_at, F.col("bin").isNotNull()
        )
        last_at = F.when(
            F.row_number().over(key_window) == 1, F.max("last_at").over(full_window)
        )
        return bins.unionByName(self.last_seen.read(), allowMissingColumns=True).select(
            "item_key",
            "first.*",
            "row_count",
            is_new.alias("is_new"),
            last_at.alias("last_at"),
        )

    def new_sightings(self, flagged_items: DataFrame) -> DataFrame:
        """Return items whose key is unseen or was last seen more than ``horizon`` earlier."""
        return flagged_items.filter("is_new").drop("row_count", "is_new", "last_at")

    def remember(self, flagged_items: DataFrame, token: str) -> None:
        """Update the stored state and evict expired keys. This must be the batch's last write."""
        last_seen = flagged_items.select("item_key", "last_at")
        now = last_seen.select(F.max("last_at")).scalar()
        self.last_seen.replace(
            last_seen.filter(shift_time("last_at", self.horizon) >= now), token
        )
