"""Move expired posts and their points from the live stores to an archive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.times import HOUR, TimestampLike, timestamp_literal, to_utc
from tocsin.operators.joins import broadcast_if_small, salted_lookup
from tocsin.session import materialize_with_count
from tocsin.storage.collection import Collection
from tocsin.storage.post_store import PostStore
from tocsin.storage.table import Table

RETENTION_PERIOD = 168 * HOUR

_KEY_BYTES = 128


class Archive:
    """Storage for the expired rows of a post store and a collection, with all their columns."""

    def __init__(
        self, spark: SparkSession, path: str, store: PostStore, collection: Collection
    ):
        self.store, self.collection = store, collection
        self.posts = Table(
            spark, f"{path}/posts", store.posts.schema, partition_by=["event_date"]
        )
        self.points = Table(spark, f"{path}/points", collection.points.schema)

    def expire(
        self,
        as_of: TimestampLike | None = None,
        retention: timedelta = RETENTION_PERIOD,
    ) -> None:
        """Archive the rows that are more than ``retention`` older than ``as_of``.

        A post's age is based on its event time, falling back to its processing time. A point
        expires with the latest post that has its source and id, and never expires if there is none.
        Rows are deleted from a store only after they are archived, so the next run completes an
        interrupted one. The directories that held them become obsolete; see
        ``Table.obsolete_folders``.
        """
        cutoff = timestamp_literal(to_utc(as_of) - retention)
        posts = self.store.posts.read()
        posts_by_key = posts.union(self.posts.read()).groupBy("source", "id")
        expired_keys_df = posts_by_key.agg(
            (F.max(_retention_time()) < cutoff).alias("is_old")
        ).filter("is_old")
        points = self.collection.read().select("point_id", "source", "id")
        expired_points_df = salted_lookup(
            points, expired_keys_df, ["source", "id"], "point_id"
        )
        _move_to_archive(
            expired_points_df.select("point_id"), self.collection.points, self.points
        )
        _move_to_archive(
            posts.filter(_retention_time() < cutoff).select("record_id"),
            self.store.posts,
            self.posts,
        )


def _retention_time() -> Column:
    return F.coalesce("event_time", "processing_time")


def _move_to_archive(
    keys_df: DataFrame, live_table: Table, archive_table: Table
) -> None:
    keys_df, num_keys = materialize_with_count(keys_df, "expired-keys")
    if not num_keys:
        return
    key_columns = keys_df.columns
    unarchived_keys_df = broadcast_if_small(
        keys_df.join(archive_table.read(), key_columns, "anti"), num_keys * _KEY_BYTES
    )
    archive_table.write(live_table.read().join(unarchived_keys_df, key_columns, "semi"))
    live_table.rewrite(
        lambda df: df.join(
            broadcast_if_small(keys_df, num_keys * _KEY_BYTES), key_columns, "anti"
        )
    )
