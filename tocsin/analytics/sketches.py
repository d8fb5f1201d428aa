"""Approximate metrics from fixed-size sketches, each in one scan with no author or title shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.posts import has_author, platform
from tocsin.functions.text import title_key
from tocsin.functions.times import seconds_between, utc_date
from tocsin.operators.filters import (
    filter_crisis_posts,
    filter_has_event_time,
    filter_has_title,
)

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# The count error is less than 3.5 / _MAX_TRACKED_TITLES of the total post count.
_MAX_TRACKED_TITLES = 10_000
_SKETCH_GROUPS = 256


def approximate_reach(posts: DataFrame) -> DataFrame:
    """Estimate distinct ``authors`` and ``titles`` per label, daily and overall (period ``all``)."""
    author = F.when(has_author(), F.col("author"))
    daily_sketches = (
        filter_has_event_time(filter_crisis_posts(posts))
        .groupBy("crisis_type", utc_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg(author, _HLL_PRECISION).alias("authors"),
            F.hll_sketch_agg(title_key(), _HLL_PRECISION).alias("titles"),
        )
    )
    periods = F.array(F.col("day").cast("string"), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("crisis_type", "period")
        .agg(
            F.sum("posts").alias("posts"),
            _estimate_distinct("authors"),
            _estimate_distinct("titles"),
        )
    )


def lag_percentiles(posts: DataFrame) -> DataFrame:
    """Estimate ingestion lag percentiles in seconds, per platform and processing date."""
    lag = seconds_between("event_time", "processing_time")
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        lag, [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        filter_has_event_time(posts)
        .groupBy(platform().alias("platform"), utc_date("processing_time").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            *(
                estimates[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
            F.max(lag).alias("max_lag"),
        )
    )


def frequent_titles(posts: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return crisis titles whose count ``estimate`` is at least ``min_share`` of the exact ``total``.

    The estimation error is within 0.035% of the total, so the default threshold reports every
    title with at least 0.2% of the posts and none with less than 0.1%.
    """
    # Merge sketches in two stages, so that no single task receives one from every partition.
    sketches = (
        filter_has_title(filter_crisis_posts(posts))
        .withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(title_key, {_MAX_TRACKED_TITLES})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail to combine.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("total").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_TITLES})").alias("sketch"),
    )
    top_titles = F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_TITLES})")
    return merged.select(
        F.inline(top_titles).alias("title_key", "estimate"), "total"
    ).filter(F.col("estimate") >= F.col("total") * min_share)


def _estimate_distinct(sketch_col: str) -> Column:
    merged = F.hll_union_agg(sketch_col)
    # A self-union keeps only the HLL registers, making the estimate independent of input order.
    return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(sketch_col)
