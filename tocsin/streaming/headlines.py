"""Stateful jobs that track each headline across a stream of labelled posts.

The data is heavily skewed: one headline may account for a third of all posts, and Spark's per-key
stateful operators would send all of them to one task. These jobs instead reduce each batch with
regular aggregations and store their state in tables. State is written last, so a replayed batch
either sees the previous state or finds all of its writes already committed. The tables are
partitioned by date or by a hash of the headline, and a batch reads only the affected partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.posts import has_author, platform
from tocsin.functions.times import (
    HOUR,
    floor_time,
    seconds_between,
    shift_time,
    utc_date,
)
from tocsin.operators.filters import (
    exclude_none,
    filter_crisis_posts,
    filter_has_event_time,
    filter_has_title,
)
from tocsin.operators.joins import join_next_event, salted_lookup
from tocsin.operators.ranking import first_per_key, top_per_key
from tocsin.operators.timeseries import throttle_events, with_session_start
from tocsin.storage.table import Table, Transform
from tocsin.streaming.runner import Batch, MaterializingJob, cached

# Must not change for an existing ``witnesses`` table, which is partitioned by bucket.
HEADLINE_BUCKETS = 32


class HeadlineTicker(MaterializingJob):
    """Emits each headline at most once per ``throttle_period`` of processing time.

    Suppressed posts do not extend the period, and a headline is evicted from the ``muted`` state
    table when its period expires. Posts must arrive in processing-time order across batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, throttle_period: timedelta = HOUR
    ):
        self.quiet = throttle_period
        self.muted = Table(
            spark, f"{path}/muted", "title_key string, processing_time timestamp"
        )
        self.shown = Table(
            spark,
            f"{path}/shown",
            """record_id bigint, title_key string, processing_time timestamp, title string,
            crisis_type string""",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = filter_has_title(exclude_none(stream))
        return posts.select(
            "record_id", "title_key", "processing_time", "title", "crisis_type"
        )

    def handle(self, batch: Batch) -> None:
        muted = self.muted.read()
        now = batch.rows.select(F.max("processing_time")).scalar()
        join_keys = ["title_key", "processing_time"]
        with cached(
            throttle_events(batch.rows, muted, *join_keys, self.quiet)
        ) as emitted:
            shown = first_per_key(batch.rows, join_keys, ["record_id"]).join(
                emitted, join_keys
            )
            self.shown.write(shown, batch.token)
            is_still_muted = shift_time("processing_time", self.quiet) > now
            self.muted.replace(
                muted.unionByName(emitted).filter(is_still_muted), batch.token
            )

    def read(self) -> DataFrame:
        return self.shown.read()


class StoryAlerts(MaterializingJob):
    """Raises one alert per crisis headline, when it reaches ``min_authors`` distinct authors.

    The ``witnesses`` state table holds only the first ``min_authors`` authors of each headline.
    Posts must arrive in processing-time order across batches.
    """

    def __init__(self, spark: SparkSession, path: str, min_authors: int = 3):
        self.authors = min_authors
        self.witnesses = Table(
            spark,
            f"{path}/witnesses",
            """title_key string, author string, posts bigint,
            post struct<processing_time: timestamp, record_id: bigint, crisis_type: string>,
            bucket int""",
            key=["title_key", "author"],
            partition_by=["bucket"],
        )
        self.alerts = Table(
            spark,
            f"{path}/alerts",
            """title_key string, record_id bigint, crisis_type string, first_at timestamp,
            alerted_at timestamp, posts bigint""",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        post = F.struct("processing_time", "record_id", "crisis_type").alias("post")
        crisis_posts = filter_has_title(
            filter_crisis_posts(stream).filter(has_author())
        )
        return crisis_posts.select("title_key", "author", post)

    def handle(self, batch: Batch) -> None:
        partition_filter = F.col("bucket").isin(
            _collect_partition_values(batch.rows, _headline_bucket())
        )
        stored_authors = self.witnesses.read(
            _make_headline_filter(batch.rows, partition_filter)
        )
        stored_authors = stored_authors.withColumnRenamed("posts", "earlier")
        authors = (
            batch.rows.unionByName(stored_authors, allowMissingColumns=True)
            .groupBy("title_key", "author")
            .agg(
                F.min("post").alias("post"),
                F.sum("earlier").alias("earlier"),
                F.sum(F.coalesce("earlier", F.lit(1))).alias("posts"),
            )
        )
        is_new = F.col("earlier").isNull()
        with cached(
            top_per_key(authors, ["title_key"], [is_new, "post"], self.authors)
        ) as first_authors:
            trigger = F.when(is_new & (F.col("rank") == self.authors), F.col("post"))
            triggers = (
                first_authors.groupBy("title_key")
                .agg(
                    F.max(trigger).alias("trigger"),
                    F.min("post.processing_time").alias("first_at"),
                    F.coalesce(F.sum("earlier"), F.lit(0)).alias("earlier"),
                )
                .filter(F.col("trigger").isNotNull())
            )
            alerts = (
                salted_lookup(batch.rows, triggers, ["title_key"], "post")
                .filter(F.col("post") <= F.col("trigger"))
                .groupBy("title_key", "trigger", "first_at", "earlier")
                .agg((F.col("earlier") + F.count("*")).alias("posts"))
                .select("*", "trigger.*")
                .withColumnRenamed("processing_time", "alerted_at")
            )
            self.alerts.write(alerts, batch.token)
            self.witnesses.write(
                first_authors.withColumn("bucket", _headline_bucket()), batch.token
            )

    def read(self) -> DataFrame:
        return self.alerts.read()


class StorySessionizer(MaterializingJob):
    """Groups each crisis headline's posts into sessions, with at most ``gap`` between posts.

    Late posts are never dropped. If a post merges two sessions or moves a session's start, the
    resulting session replaces the stored ones.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = 2 * HOUR):
        self.gap = gap
        self.waves = Table(
            spark,
            path,
            "title_key string, first_at timestamp, last_at timestamp, posts bigint, last_date date",
            key=["title_key", "first_at"],
            partition_by=["last_date"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_has_title(
            filter_has_event_time(filter_crisis_posts(stream))
        ).select("title_key", "event_time")

    def handle(self, batch: Batch) -> None:
        incoming = batch.rows.groupBy(
            "title_key", floor_time("event_time", self.gap)
        ).agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            F.count("*").alias("posts"),
        )
        # A session's end never decreases, so pruning cannot keep an old version but miss a newer one.
        min_date = F.min(F.unix_date(utc_date(shift_time("event_time", -self.gap))))
        partition_filter = (
            F.unix_date("last_date") >= batch.rows.select(min_date).first()[0]
        )
        stored = _drop_tombstones(
            self.waves.read(_make_headline_filter(batch.rows, partition_filter))
        )
        partial_sessions = incoming.select(
            *stored.columns, F.lit(True).alias("is_new")
        ).unionByName(stored.withColumn("is_new", F.lit(False)))
        # Write a tombstone (zero posts) for each stored row that no longer starts a session.
        is_superseded = ~F.col("is_new") & (F.col("first_at") != F.col("session_start"))
        starts = F.array_compact(
            F.array("session_start", F.when(is_superseded, F.col("first_at")))
        )
        in_session = F.col("start") == F.col("session_start")
        changes = (
            with_session_start(partial_sessions, "title_key", self.gap)
            .withColumn("start", F.explode(starts))
            .groupBy("title_key", F.col("start").alias("first_at"))
            .agg(
                F.max("last_at").alias("last_at"),
                F.sum(F.when(in_session, F.col("posts")).otherwise(0)).alias("posts"),
                F.bool_or(F.col("is_new") | ~in_session).alias("changed"),
            )
        )
        changes = changes.filter("changed").withColumn("last_date", utc_date("last_at"))
        self.waves.write(changes, batch.token)

    def read(self) -> DataFrame:
        return _drop_tombstones(self.waves.read())


class NewsConfirmation(MaterializingJob):
    """Matches each social crisis post with the first news item of its headline within ``horizon``.

    Either side may arrive first and late data is never dropped, so a match can be replaced by an
    earlier one. A stream-stream join would produce every pair per headline and drop late posts.
    """

    def __init__(self, spark: SparkSession, path: str, horizon: timedelta = 6 * HOUR):
        self.horizon = horizon
        self.news = Table(
            spark,
            f"{path}/news",
            "title_key string, event_time timestamp, record_id bigint, event_date date",
            partition_by=["event_date"],
        )
        self.matches = Table(
            spark,
            f"{path}/matches",
            """record_id bigint, title_key string, event_time timestamp, news_record_id bigint,
            delay_seconds double, event_date date""",
            key=["record_id"],
            partition_by=["event_date"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        def prepare_join_side(posts: DataFrame, is_news: bool) -> DataFrame:
            valid_posts = filter_has_title(filter_has_event_time(posts)).withColumn(
                "is_news", F.lit(is_news)
            )
            return valid_posts.select("record_id", "title_key", "event_time", "is_news")

        social = filter_crisis_posts(stream).filter(
            platform().isin("reddit", "bluesky")
        )
        news = stream.filter(platform() == "news")
        return prepare_join_side(social, False).unionByName(
            prepare_join_side(news, True)
        )

    def handle(self, batch: Batch) -> None:
        new_social = batch.rows.filter(~F.col("is_news")).drop("is_news")
        new_news = batch.rows.filter("is_news").drop("is_news")
        affected_matches = self.matches.read(
            _make_time_range_filter(new_news, self.horizon, timedelta())
        )
        stored_social = affected_matches.select(
            *new_social.columns, F.struct("news_record_id").alias("earlier")
        )
        social = new_social.unionByName(stored_social, allowMissingColumns=True)
        stored_news = self.news.read(
            _make_time_range_filter(social, timedelta(), self.horizon)
        ).drop("event_date")

        joined = join_next_event(
            social,
            new_news.unionByName(stored_news),
            "title_key",
            "event_time",
            "record_id",
        )
        delay = seconds_between("event_time", "next_event.event_time")
        within_horizon = delay <= self.horizon.total_seconds()
        match_columns = {
            "news_record_id": F.when(within_horizon, F.col("next_event.record_id")),
            "delay_seconds": F.when(within_horizon, delay),
            "event_date": utc_date("event_time"),
        }
        is_unchanged = F.col("earlier").eqNullSafe(F.struct("news_record_id"))
        self.matches.write(
            joined.withColumns(match_columns).filter(~is_unchanged), batch.token
        )
        self.news.write(
            new_news.withColumn("event_date", utc_date("event_time")), batch.token
        )

    def read(self) -> DataFrame:
        return self.matches.read().drop("event_time", "event_date")


def _headline_bucket() -> Column:
    return F.pmod(F.xxhash64("title_key"), F.lit(HEADLINE_BUCKETS))


def _collect_partition_values(df: DataFrame, partition_col: Column) -> list:
    """Collect distinct partition values. These are dates or buckets, so the result is small."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


def _make_headline_filter(posts: DataFrame, partition_filter: Column) -> Transform:
    """Build a transform that prunes partitions and keeps rows whose headline is in ``posts``."""
    headlines = posts.select("title_key").distinct()
    return lambda stored: stored.filter(partition_filter).join(
        headlines, "title_key", "left_semi"
    )


def _make_time_range_filter(
    posts: DataFrame, before: timedelta, after: timedelta
) -> Transform:
    """Build a transform that keeps rows within each headline's padded time range in ``posts``."""
    time_ranges = posts.groupBy("title_key").agg(
        shift_time(F.min("event_time"), -before).alias("span_start"),
        shift_time(F.max("event_time"), after).alias("span_end"),
    )
    in_range = F.col("event_time").between(F.col("span_start"), F.col("span_end"))
    date_bounds = (
        F.unix_date(utc_date(shift_time("event_time", offset)))
        for offset in (-before, after)
    )
    days = _collect_partition_values(posts, F.explode(F.sequence(*date_bounds)))

    def filter_by_time_range(stored: DataFrame) -> DataFrame:
        pruned = stored.filter(F.unix_date("event_date").isin(days))
        return salted_lookup(pruned, time_ranges, ["title_key"], "record_id").filter(
            in_range
        )

    return filter_by_time_range


def _drop_tombstones(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("posts") > 0).drop("last_date")
