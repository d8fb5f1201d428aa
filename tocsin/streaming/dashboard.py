"""The dashboard's four materialized views, maintained from a stream of labelled posts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin import schemas
from tocsin.analytics import charts, feed
from tocsin.functions.times import (
    DAY,
    SECOND,
    TimestampLike,
    format_utc_timestamp,
    floor_time,
    timestamp_literal,
    shift_time,
    to_utc,
)
from tocsin.operators.filters import (
    exclude_none,
    filter_crisis_posts,
    filter_has_event_time,
    with_event_time,
)
from tocsin.session import run_concurrently
from tocsin.storage.table import Table
from tocsin.streaming.runner import Batch, MaterializingJob

CHART_VIEWS = ("trend", "distribution", "heatmap")
FEED_VIEWS = ("feed",)

_WEIGHTED_COUNTS_SCHEMA = (
    "crisis_type string, event_time timestamp, weight bigint, week bigint"
)
_LATEST_POSTS_SCHEMA = f"""
    record_id bigint, {schemas.MESSAGE_KEY_SCHEMA}, {schemas.POST_SCHEMA}, crisis_type string,
    event_time timestamp"""
_VIEW_SCHEMAS = {
    "trend": "date timestamp, count bigint",
    "distribution": "rank int, crisis_type string, count bigint",
    "heatmap": "crisis_type string, "
    + ", ".join(f"{hour} bigint" for hour in charts.HOUR_COLUMNS),
    "feed": """
        rank int, record_id bigint, heading string, crisis_type string, timestamp string,
        source string, url string, color string""",
}


def refresh_views(
    posts: DataFrame,
    as_of: TimestampLike | None = None,
    feed_posts: DataFrame | None = None,
    view_names: Sequence[str] = CHART_VIEWS + FEED_VIEWS,
) -> dict[str, DataFrame]:
    """Compute the dashboard views at ``as_of``. The feed uses ``feed_posts`` if provided."""
    as_of, feed_posts = to_utc(as_of), posts if feed_posts is None else feed_posts
    view_builders = {
        "trend": lambda: charts.crisis_trend(posts, as_of).select("date", "count"),
        "distribution": lambda: charts.crisis_distribution(posts, as_of),
        "heatmap": lambda: charts.crisis_heatmap(posts, as_of),
        "feed": lambda: feed.format_feed_cards(feed.live_feed(feed_posts)),
    }
    return {name: view_builders[name]() for name in view_names}


def aggregate_weighted_counts(posts: DataFrame) -> DataFrame:
    """Aggregate crisis posts into at most two weighted rows per label and second.

    One row counts the posts exactly on the second; the other, timestamped at the half second,
    counts the rest. This keeps counts exact for any range with inclusive, whole-second bounds.
    """
    second = floor_time("event_time", SECOND)
    bin_time = F.when(F.col("event_time") == second, second).otherwise(
        shift_time(second, SECOND / 2)
    )
    grouped_posts = filter_has_event_time(filter_crisis_posts(posts)).groupBy(
        "crisis_type", bin_time.alias("event_time")
    )
    return grouped_posts.agg(F.count("*").alias("weight"))


class Dashboard(MaterializingJob):
    """Refreshes the views after each micro-batch, at a fixed ``as_of`` or the current time.

    With ``on_timer``, micro-batches only ingest posts and ``run_monitor`` triggers the refresh. A
    refresh reads only the last day's aggregated counts and the feed candidates, so its cost is
    independent of the number of posts. Late posts are always counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of: TimestampLike | None = None,
        on_timer: bool = False,
    ):
        self.spark = spark
        self.as_of = as_of
        self.on_timer = on_timer
        self.tallies = Table(
            spark, f"{path}/tallies", _WEIGHTED_COUNTS_SCHEMA, partition_by=["week"]
        )
        self.newest = Table(spark, f"{path}/newest", _LATEST_POSTS_SCHEMA)
        self.views = {
            name: Table(spark, f"{path}/{name}", schema)
            for name, schema in _VIEW_SCHEMAS.items()
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = with_event_time(exclude_none(stream))
        return posts.to(StructType.fromDDL(_LATEST_POSTS_SCHEMA))

    def handle(self, batch: Batch) -> None:
        feed_candidates = feed.get_latest_posts(
            batch.rows.unionByName(self.newest.read())
        )
        weighted_counts = aggregate_weighted_counts(batch.rows).withColumn(
            "week", _week_number(F.col("event_time"))
        )
        run_concurrently(
            self.spark,
            lambda: self.tallies.write(weighted_counts, batch.token),
            lambda: self.newest.replace(feed_candidates, batch.token),
        )
        if not self.on_timer:
            self.refresh(self.as_of)

    def refresh(
        self,
        as_of: TimestampLike | None = None,
        view_names: Sequence[str] = CHART_VIEWS + FEED_VIEWS,
    ) -> None:
        """Recompute the views at ``as_of``, truncated to the second. Does not require new data."""
        refresh_time = to_utc(as_of).replace(microsecond=0)
        week_bounds = (
            _week_number(timestamp_literal(bound))
            for bound in (refresh_time - DAY, refresh_time)
        )
        weighted_counts = self.tallies.read().filter(
            F.col("week").between(*week_bounds)
        )
        latest_posts = self.newest.read()

        def overwrite_view(name: str) -> None:
            self.views[name].replace(
                refresh_views(weighted_counts, refresh_time, latest_posts, [name])[name]
            )

        run_concurrently(
            self.spark, *(partial(overwrite_view, name) for name in view_names)
        )

    def read(self) -> DataFrame:
        """Return the union of the four views in long format: ``(view_name, item, value)``."""
        views = {name: table.read() for name, table in self.views.items()}
        views["heatmap"] = (
            views["heatmap"]
            .unpivot("crisis_type", None, "hour", "count")
            .filter(F.col("count") > 0)
        )
        cell_label = F.format_string(
            "%s@%s:00", "crisis_type", F.substring("hour", 2, 2)
        )
        columns_by_view = {
            "trend": (
                F.substring(format_utc_timestamp("date"), 1, len("YYYY-MM-DD hh:mm")),
                "count",
            ),
            "distribution": ("crisis_type", "count"),
            "heatmap": (cell_label, "count"),
            "feed": (F.col("rank").cast("string"), "record_id"),
        }
        long_views = (
            views[name].select(F.lit(name), *columns)
            for name, columns in columns_by_view.items()
        )
        return reduce(DataFrame.union, long_views).toDF("view_name", "item", "value")


def _week_number(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(timestamp) / (7 * DAY).total_seconds())
