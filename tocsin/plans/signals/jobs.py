"""Jobs that detect emerging trends and measure author activity, reach and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.analytics import signals, sketches
from tocsin.functions.times import TimestampLike
from tocsin.plans import AS_OF
from tocsin.sources.tables import read_table


def crisis_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a crisis type's volume far exceeds its baseline over the prior day."""
    return signals.detect_crisis_spikes(_read_posts(spark, data_dir))


def trending_words(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return the top ten trending title words per crisis type over the last six hours."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return signals.trending_words(_read_posts(spark, data_dir), stop_words, as_of)


def cross_platform_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crisis headlines seen on multiple platforms, and the first platform to report each."""
    return signals.cross_platform_stories(_read_posts(spark, data_dir))


def source_crisis_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's distribution of crisis types with the overall distribution."""
    return signals.source_crisis_mix(_read_posts(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors per crisis type by distinct headline count."""
    return signals.top_authors(_read_posts(spark, data_dir))


def author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more posts by one author, with gaps of at most 30 minutes."""
    return signals.detect_author_bursts(_read_posts(spark, data_dir))


def approximate_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and headline counts per crisis type, by day and overall."""
    return sketches.approximate_reach(_read_posts(spark, data_dir))


def lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag percentiles per platform and day."""
    return sketches.lag_percentiles(_read_posts(spark, data_dir))


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent crisis headlines with approximate counts."""
    return sketches.frequent_titles(_read_posts(spark, data_dir))


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_posts")
