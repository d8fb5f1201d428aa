"""A table of current posts, upserted so that a re-sent or edited post replaces its older version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin import schemas
from tocsin.operators.ranking import first_per_key
from tocsin.session import materialize, run_concurrently
from tocsin.sources.messages import decode_posts
from tocsin.storage.table import Table

_KEY_COLUMNS = ["source", "id"]
_LINEAGE_COLUMNS = (*schemas.MESSAGE_KEY_FIELDS, "record_id")
# Nulls sort lowest and only messages have a topic, so a message wins a time tie with a stored post.
_VERSION_ORDER_COLUMNS = ("seen_at", *_LINEAGE_COLUMNS)
_VERSION_SCHEMA = f"{schemas.POST_SCHEMA}, seen_at timestamp, {schemas.MESSAGE_KEY_SCHEMA}, record_id bigint"


class CurrentPosts:
    """The latest post per source and id. Versions with a null key are stored in ``unkeyed``.

    ``action`` records the merge outcome for each post: ``inserted``, ``updated`` or ``kept``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.posts = Table(
            spark,
            f"{path}/posts",
            f"{_VERSION_SCHEMA}, action string",
            key=_KEY_COLUMNS,
        )
        self.unkeyed = Table(
            spark, f"{path}/unkeyed", _VERSION_SCHEMA, key=_LINEAGE_COLUMNS
        )

    def read(self) -> DataFrame:
        """Return the latest version of each post."""
        return self.posts.read().select(*schemas.POST_FIELDS, "seen_at", "action")

    def load(self, stored_posts: DataFrame) -> None:
        """Overwrite the table with the latest version of each post in ``stored_posts``."""
        null_message_keys = {name: F.lit(None) for name in schemas.MESSAGE_KEY_FIELDS}
        versions_df = stored_posts.withColumns(
            {"seen_at": F.col("processing_time"), **null_message_keys}
        )
        run_concurrently(
            self.spark,
            lambda: self.unkeyed.write(_filter_null_keys(versions_df)),
            lambda: self.posts.replace(
                _get_latest_versions(versions_df).withColumn("action", F.lit("kept"))
            ),
        )

    def merge(self, messages: DataFrame, token: str | None = None) -> None:
        """Upsert the messages that are newer than their post's current version. This is idempotent."""
        versions_df = decode_posts(messages).withColumns(
            {"seen_at": F.col("arrived_at"), "record_id": F.lit(None).cast("long")}
        )
        versions_df = materialize(versions_df.drop("value"), "decoded-messages")
        is_stored = (F.col("action") != "inserted").alias("stored")
        current_df = self.posts.read().select(
            *_KEY_COLUMNS, F.struct(*_VERSION_ORDER_COLUMNS).alias("current"), is_stored
        )
        changes_df = (
            _get_latest_versions(versions_df)
            .join(current_df, _KEY_COLUMNS, "left")
            .filter(
                F.col("current").isNull()
                | (F.struct(*_VERSION_ORDER_COLUMNS) > F.col("current"))
            )
            .withColumn(
                "action", F.when(F.col("stored"), "updated").otherwise("inserted")
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.unkeyed.write(_filter_null_keys(versions_df), token),
            lambda: self.posts.write(changes_df, token),
        )


def _filter_null_keys(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(F.col("source").isNull() | F.col("id").isNull())


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return first_per_key(
        versions_df.dropna(subset=_KEY_COLUMNS),
        _KEY_COLUMNS,
        [F.desc(name) for name in _VERSION_ORDER_COLUMNS],
    )
