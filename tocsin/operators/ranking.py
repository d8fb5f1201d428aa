"""Top-N ranking and deduplication per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.operators.filters import filter_has_title

Order = Sequence[Column | str]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, ranked from 1.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``, or
    ``TakeOrderedAndProject`` without keys), so a hot key shuffles only ``limit`` rows per task.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(limit)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "place_in_key").drop("place_in_key")


def first_seen(
    df: DataFrame, keys: Sequence[str], arrival_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row to arrive per key, in a batch DataFrame or an update-mode stream.

    A stream keeps the row from the earliest micro-batch, breaking ties by the smallest
    ``arrival_cols``. Unlike ``dropDuplicates``, this is deterministic and pre-aggregates hot keys
    before the shuffle. State is never evicted; use ``RecentKeyStore`` to expire keys.
    """
    if not df.isStreaming:
        return first_per_key(df, keys, arrival_cols)
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct(*value_cols), F.struct(*arrival_cols)).alias("first"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
    )
    # Update mode emits every key in this micro-batch; keep those not seen in an earlier one.
    return (
        first_rows.filter("first_batch = last_batch")
        .select(*keys, "first.*")
        .select(*df.columns)
    )


def dedupe_titles(
    df: DataFrame, order_by: Order, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per title key within ``keys``. Blank titles are dropped."""
    return first_per_key(filter_has_title(df), [*keys, "title_key"], order_by).drop(
        "title_key"
    )


def top_distinct_titles(
    df: DataFrame, keys: Sequence[str], order_by: Order, num_candidates: int, limit: int
) -> DataFrame:
    """Rank up to ``limit`` distinct titles among the first ``num_candidates`` rows per key.

    Duplicates and blank titles count towards ``num_candidates``, so fewer than ``limit`` rows may
    be returned even if lower-ranked rows have other titles.
    """
    candidates = top_per_key(df, keys, order_by, num_candidates)
    return top_per_key(dedupe_titles(candidates, order_by, keys), keys, order_by, limit)
