"""Tests for chart and feed edge cases and for the streaming dashboard."""

from operator import itemgetter

import pytest

from tests import plain
from tests.support import (
    at,
    add_stream_file,
    make_post_records,
    records,
    stored_posts,
    read_table_records,
    values,
)
from tocsin.analytics import charts, feed
from tocsin.functions.times import timestamp_literal, to_utc
from tocsin.plans.processing.jobs import SIMULATED_TICKS, monitor_on_timer
from tocsin.schemas import MESSAGE_KEY_FIELDS
from tocsin.sources.tables import read_file_stream, read_table
from tocsin.streaming.dashboard import (
    Dashboard,
    refresh_views,
    aggregate_weighted_counts,
)
from tocsin.streaming.monitor import run_monitor
from tocsin.streaming.runner import JobGroup

AS_OF = "2024-01-20 12:30:45"


def make_posts_at(spark, *times):
    return stored_posts(spark, [{"timestamp": at(time).isoformat()} for time in times])


def test_trend_switches_to_half_hour_bins_at_eleven_distinct_minutes(spark):
    ten_minutes = [f"10:{minute:02d}" for minute in range(10)]
    minute_trend = charts.crisis_trend(
        make_posts_at(spark, *ten_minutes, *ten_minutes), AS_OF
    )
    assert values(minute_trend) == [(at(minute), 1, 2) for minute in ten_minutes]
    half_hour_trend = charts.crisis_trend(
        make_posts_at(spark, *ten_minutes, "11:10"), AS_OF
    )
    assert values(half_hour_trend) == [
        (at("10:00"), 30, 10),
        (at("10:30"), 30, 0),
        (at("11:00"), 30, 1),
    ]


def test_current_minute_is_included_in_distribution_but_not_trend(spark):
    posts = make_posts_at(spark, "12:30:10")
    assert values(charts.crisis_trend(posts, AS_OF)) == []
    assert values(charts.crisis_distribution(posts, AS_OF)) == [(1, "war", 1)]


def test_heatmap_sums_both_partial_hours(spark):
    posts = make_posts_at(
        spark, "2024-01-19 12:15", "2024-01-19 12:45", "03:00", "12:15"
    )
    heatmap = charts.crisis_heatmap(posts, AS_OF, dense=False)
    assert records(heatmap) == [{"crisis_type": "war", "h03": 1, "h12": 2}]


def test_counts_default_to_minutes_and_drop_null_timestamps_only_when_bounded(spark):
    posts = stored_posts(spark, [{"timestamp": "2024-01-20T10:05:30"}, {}])
    assert values(charts.counts_by_type(posts, unit="week"), "date") == [
        None,
        at("10:05"),
    ]
    assert values(
        charts.counts_by_type(posts, end="2024-01-20T10:05:30", unit="day"), "date"
    ) == [at("00:00")]


def test_duplicates_count_toward_feed_candidate_limit(spark):
    newest = [{"title": "flood", "timestamp": "2024-01-20T12:00:00"}]
    older = [{"title": "riot", "timestamp": "2024-01-20T11:00:00"}]
    assert values(
        feed.live_feed(stored_posts(spark, newest * 50 + older)), "title"
    ) == ["flood"]
    assert values(
        feed.live_feed(stored_posts(spark, newest * 49 + older)), "title"
    ) == ["flood", "riot"]


@pytest.mark.parametrize("as_of", ["2024-01-20 06:30:44", "2024-01-20 12:30:00"])
def test_preaggregated_counts_give_same_charts_as_raw_posts(spark, awkward_dir, as_of):
    posts = read_table(spark, awkward_dir, "stored_posts")
    raw_views = refresh_views(posts, as_of)
    aggregated_views = refresh_views(aggregate_weighted_counts(posts), as_of, posts)
    for view in ("trend", "distribution", "heatmap"):
        assert values(aggregated_views[view]) == values(raw_views[view]) != []


def test_rows_expire_from_views_without_new_posts(spark, tmp_path):
    add_stream_file(
        tmp_path / "in",
        make_post_records([{"title": "t", "timestamp": "2024-01-20T12:00:00"}]),
        "stored_posts",
    )
    dashboard = Dashboard(spark, tmp_path / "dashboard", AS_OF)
    stream = read_file_stream(spark, str(tmp_path / "in"), "stored_posts", "parquet")
    dashboard.start(stream, tmp_path / "checkpoint").awaitTermination()
    assert values(dashboard.read(), "view_name") == [
        "distribution",
        "feed",
        "heatmap",
        "trend",
    ]

    dashboard.refresh("2024-01-20 18:00:01")
    assert values(dashboard.read(), "view_name") == ["feed", "heatmap", "trend"]
    dashboard.refresh()
    assert values(dashboard.read()) == [("feed", "1", 0)]


def test_idle_monitor_refreshes_each_view_on_its_own_interval(spark, tmp_path):
    post = {"title": "t", "timestamp": "2024-01-20T06:00:00"}
    add_stream_file(tmp_path / "in", make_post_records([post]), "stored_posts")
    stream = read_file_stream(spark, str(tmp_path / "in"), "stored_posts", "parquet")
    dashboard = Dashboard(spark, tmp_path / "dashboard", on_timer=True)
    row_counts = []

    def fake_clock(streams):
        streams.processAllAvailable()
        for time in ("12:00:00", "12:00:10", "12:00:20"):
            yield at(time)
            row_counts.append(dashboard.views["distribution"].read().count())

    streams = JobGroup(
        {"feed": lambda: dashboard.start(stream, tmp_path / "checkpoint", "1 second")}
    )
    run_monitor(streams, dashboard, clock=fake_clock)
    assert row_counts == [1, 1, 0] and not streams.isActive


def test_views_reflect_exactly_the_messages_received_by_each_tick(spark, sample_dir):
    ticks = SIMULATED_TICKS[0], SIMULATED_TICKS[1], SIMULATED_TICKS[5]
    message_key = itemgetter(*MESSAGE_KEY_FIELDS)
    arrival_times = {
        message_key(row): row["arrived_at"]
        for row in read_table_records(sample_dir, "topic_messages")
    }
    messages = sorted(plain.labelled_messages(sample_dir), key=message_key)
    views = monitor_on_timer(spark, sample_dir, ticks)
    for tick in ticks:
        received = [
            post
            for post in messages
            if to_utc(arrival_times[message_key(post)]) <= tick
        ]
        expected = refresh_views(stored_posts(spark, received), tick)
        actual = plain.group_by(
            values(views.filter(views.as_of == timestamp_literal(tick))), itemgetter(1)
        )
        actual = {
            name: dict(row[2:] for row in actual.get(name, ())) for name in expected
        }
        feed_rows = values(expected["feed"], "rank", "record_id")
        assert actual["feed"] == {
            str(rank): received[record_id]["msg_offset"]
            for rank, record_id in feed_rows
        }
        assert actual["distribution"] == dict(
            values(expected["distribution"], "crisis_type", "count")
        )
        assert actual["trend"] == {
            f"{date:%F %R}": count for date, count in values(expected["trend"])
        }
        assert sum(actual["heatmap"].values()) == sum(
            sum(row[1:]) for row in values(expected["heatmap"])
        )
