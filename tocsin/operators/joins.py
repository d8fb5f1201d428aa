"""Joins for skewed inputs, where one key may account for a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.functions.times import MINUTE, floor_time
from tocsin.session import materialize, shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 20_000


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit. Otherwise it is shuffled."""
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def salt(spark: SparkSession, *salt_by: Column | str) -> Column:
    """Return a deterministic salt that spreads one key's rows across all shuffle partitions."""
    return F.pmod(F.xxhash64(*salt_by), F.lit(4 * shuffle_partitions(spark)))


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has one row per join key.

    Rows are salted with a hash of ``salt_by``, which should have high cardinality within a key.
    Each lookup row is replicated only for the salts that occur for its key, so rare keys add no
    overhead and neither side needs to be small. ``how`` is ``inner`` or ``left``.
    """
    salted = df.withColumn("salt", salt(df.sparkSession, salt_by))
    replicated = salted.select(*on, "salt").distinct().join(lookup_df, list(on))
    return salted.join(replicated, [*on, "salt"], how).drop("salt")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    lookup_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, otherwise ``salted_lookup``."""
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_lookup(df, lookup_df, on, salt_by, how)


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return hashes and salt counts of keys above ``ROWS_PER_SALT``, for ``with_salt_counts``."""
    num_salts = F.ceil(F.count("*") / ROWS_PER_SALT).alias("salts")
    salt_counts = df.groupBy(F.xxhash64(key).alias("key_hash")).agg(num_salts)
    return materialize(salt_counts.filter("salts > 1"), "hot-keys")


def with_salt_counts(df: DataFrame, hot_keys_df: DataFrame, key: str) -> DataFrame:
    """Add ``salts``, the number of salt buckets for each row's key: 1 unless the key is hot."""
    joined = df.withColumn("key_hash", F.xxhash64(key)).join(
        F.broadcast(hot_keys_df), "key_hash", "left"
    )
    return joined.drop("key_hash").fillna({"salts": 1})


def join_next_event(
    df: DataFrame, events: DataFrame, key: str, time_col: str, salt_by: str
) -> DataFrame:
    """Forward as-of join each row to its key's earliest event at or after its ``time_col``.

    The match is added as the struct ``next_event``, null if there is none. Ties are broken by the
    event's other columns, ascending. To avoid a range join, each (key, minute) bucket is scanned
    independently, and only one aggregate row per bucket looks ahead to later minutes.
    """
    salted = df.withColumn("salt", salt(df.sparkSession, salt_by))
    event = F.struct(
        time_col, *(name for name in events.columns if name not in (key, time_col))
    )
    candidate_events = events.select(key, time_col, event.alias("event"))
    timeline = (
        salted.select(key, time_col, "salt")
        .unionByName(candidate_events, allowMissingColumns=True)
        .withColumn("minute", floor_time(time_col, MINUTE))
    )

    later_minutes_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_after_minute = (
        timeline.groupBy(key, "minute")
        .agg(F.min("event").alias("event"))
        .select(
            key, "minute", F.min("event").over(later_minutes_window).alias("beyond")
        )
    )
    rest_of_minute_window = Window.partitionBy(key, "minute").orderBy(F.desc(time_col))
    next_event = F.coalesce(F.min("event").over(rest_of_minute_window), "beyond")
    matches = (
        timeline.groupBy(key, "minute", time_col, "salt")
        .agg(F.min("event").alias("event"))
        .join(next_after_minute, [key, "minute"])
        .select(key, time_col, "salt", next_event.alias("next_event"))
    )
    return salted.join(matches, [key, time_col, "salt"], "left").drop("salt")
