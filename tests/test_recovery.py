"""Crash recovery tests: a stream that fails after any write must still produce correct output."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, add_stream_file, make_post_records, values
from tocsin.sources.replay import BATCH_BYTES_CONF, TableReplay
from tocsin.sources.tables import read_file_stream
from tocsin.storage.files import Folder
from tocsin.streaming.headlines import (
    NewsConfirmation,
    StoryAlerts,
    StorySessionizer,
    HeadlineTicker,
)
from tocsin.streaming.runner import StreamJob

STREAMS = [
    "reddit_ingest",
    "bluesky_ingest",
    "topic_tail",
    "stream_first_seen",
    "stream_minute_counts",
    "stream_sliding_distribution",
    "stream_repeat_suppression",
    "stream_search_alerts",
    "stream_story_alerts",
    "stream_story_sessions",
    "stream_news_confirmation",
    "dashboard_refresh",
]


@pytest.fixture
def crashes(monkeypatch):
    """Crash a stream after every write of its second micro-batch and restart it each time."""
    crashed_paths = []
    original_publish = Folder.publish_as
    original_start = StreamJob.start

    def publish_then_crash(staging_dir, target):
        original_publish(staging_dir, target)
        if target.path.endswith("-1"):
            crashed_paths.append(target.path)
            raise RuntimeError("simulated crash")

    def start_with_retries(job, *args):
        while True:
            query = original_start(job, *args)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                assert "simulated crash" in str(exc)

    monkeypatch.setattr(Folder, "publish_as", publish_then_crash)
    monkeypatch.setattr(StreamJob, "start", start_with_retries)
    return crashed_paths


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that runs posts, with a shared default title, as a job's next micro-batch."""
    start_ids = itertools.count(0, 10)

    def send_posts(job, *posts, interval=None):
        rows = make_post_records(
            [{"title": "flood", **post} for post in posts], next(start_ids)
        )
        add_stream_file(tmp_path / "in", rows, "stored_posts")
        stream = read_file_stream(
            spark, str(tmp_path / "in"), "stored_posts", "parquet"
        )
        query = job.start(stream, tmp_path / "checkpoint", interval)
        return query if interval else query.awaitTermination()

    return send_posts


def test_multi_batch_table_is_replayed_in_order(spark, awkward_dir, set_conf, tmp_path):
    set_conf(
        BATCH_BYTES_CONF,
        Folder(spark, f"{awkward_dir}/stored_posts.parquet").size() // 4 + 1,
    )
    replay = TableReplay(spark, awkward_dir, "stored_posts", ordered=True)
    batches = []
    writer = replay.stream.writeStream.trigger(availableNow=True).foreachBatch(
        lambda batch_df, _: batches.append(
            values(batch_df, "processing_time", "record_id")
        )
    )
    while replay.advance():
        writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    source_df = spark.read.parquet(f"{awkward_dir}/stored_posts.parquet")
    assert len(batches) == 4
    assert sum(batches, []) == values(source_df, "processing_time", "record_id")


def test_ticker_evicts_headline_state_after_one_hour(spark, send, tmp_path):
    ticker = HeadlineTicker(spark, tmp_path / "ticker")
    send(
        ticker,
        {"processing_time": at("10:00")},
        {"processing_time": at("10:00"), "title": "riot"},
    )
    send(ticker, {"processing_time": at("10:59:59")})
    assert values(ticker.muted.read(), "title_key") == ["flood", "riot"]
    send(ticker, {"processing_time": at("11:00")})
    assert values(ticker.read(), "record_id") == [0, 1, 20]
    assert values(ticker.muted.read()) == [("flood", at("11:00"))]


def test_alert_is_written_exactly_once_by_triggering_batch(spark, send, tmp_path):
    job = StoryAlerts(spark, tmp_path / "alerts")
    send(job, {"author": "a"}, {"author": "a"}, {"author": "b"}, {"author": "None"})
    assert job.read().isEmpty()
    send(job, {"author": "b"}, {"author": "c"}, {"author": "d"})
    assert values(job.read(), "record_id", "posts") == [(11, 5)]
    send(job, {"author": "e"}, {"author": "f"}, {"author": "g"})
    assert values(job.read(), "record_id", "posts") == [(11, 5)]


def test_late_post_merges_two_sessions_in_running_stream(spark, send, tmp_path):
    job = StorySessionizer(spark, tmp_path / "waves")
    first = {"timestamp": "2024-01-20T08:00:00"}
    last = {"timestamp": "2024-01-20T12:00:00"}
    query = send(job, first, last, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(job.read(), "posts") == [1, 1]
        late_posts = make_post_records(
            [{"title": "flood", "timestamp": "2024-01-20T10:00:00"}]
        )
        add_stream_file(tmp_path / "in", late_posts, "stored_posts")
        query.processAllAvailable()
        assert values(job.read()) == [("flood", at("08:00"), at("12:00"), 3)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job_type", "column"),
    [
        (StoryAlerts, "bucket"),
        (StorySessionizer, "last_date"),
        (NewsConfirmation, "event_date"),
    ],
)
def test_batch_reads_only_affected_state_partitions(
    spark, send, tmp_path, job_type, column
):
    job = job_type(spark, tmp_path / "state")
    post = {"author": "a", "source": "r/news"}
    old_post = {**post, "title": "riot", "timestamp": "2024-01-10T12:00:00"}
    send(job, old_post, {**old_post, "source": "Google News RSS"})
    unaffected_files = list((tmp_path / "state").rglob(f"{column}=*/*.parquet"))
    for file in unaffected_files:
        # Corrupt the file so that the batch fails if its partition is not pruned.
        file.write_bytes(b"not parquet")
    new_post = {**post, "timestamp": "2024-01-20T12:00:00"}
    send(job, new_post, {**new_post, "source": "Google News RSS"})
    assert unaffected_files
