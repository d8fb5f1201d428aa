"""Tests for file-backed topic logs with offsets and a per-batch message limit."""

from collections import Counter
from operator import itemgetter

import pytest

from tests import plain
from tests.support import records, stored_posts, read_table_records, values
from tocsin.analytics.audit import find_offset_gaps
from tocsin.functions.posts import TOPICS
from tocsin.plans.processing.jobs import replay_topic_log
from tocsin.sources.topic_log import LogTopicStore
from tocsin.sources.topics import open_topic_store
from tocsin.streaming.followers import MessageArchive


def test_backlog_gets_sequential_offsets_and_is_consumed_in_capped_batches(
    spark, data_dir
):
    partition_key = itemgetter("topic", "partition_no")
    produced = sorted(
        read_table_records(data_dir, "topic_messages"), key=itemgetter("msg_offset")
    )
    produced = plain.group_by(
        [row for row in produced if row["topic"] in TOPICS], partition_key
    )
    rows = sorted(
        records(replay_topic_log(spark, data_dir)), key=itemgetter("log_offset")
    )
    consumed = plain.group_by(rows, partition_key)
    assert consumed.keys() == produced.keys()
    for topic_partition, messages in produced.items():
        sizes = [
            None if row["value"] is None else len(row["value"]) for row in messages
        ]
        offsets, lengths, batch_ids = zip(
            *map(
                itemgetter("log_offset", "value_bytes", "batch_no"),
                consumed[topic_partition],
            )
        )
        assert list(zip(offsets, lengths)) == list(enumerate(sizes))
        assert list(batch_ids) == sorted(batch_ids)

    sizes, batch_cap = Counter(row["batch_no"] for row in rows), max(
        1_000, -(-len(rows) // 20)
    )
    assert sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= batch_cap
    assert all(sizes[batch_id] >= batch_cap / 2 for batch_id in range(len(sizes) - 1))


def test_offsets_continue_across_writes_and_missing_segment_is_reported_as_gap(
    spark, tmp_path
):
    posts = stored_posts(spark, [{"id": str(i), "source": "r/news"} for i in range(6)])
    for token in ("a", "a", "b"):
        LogTopicStore(
            spark, tmp_path / "log", segment_messages=2, partitions=1
        ).publish(posts, token)
    store = open_topic_store(spark, f"log:{tmp_path}/log")
    assert values(store.read(), "msg_offset") == list(range(12))
    with pytest.raises(ValueError, match="2 messages or more"):
        store.subscribe(batch_cap=1)

    next(tmp_path.glob("log/reddit_posts/a/segment=1/part-*")).unlink()
    archive = MessageArchive(spark, tmp_path / "archive")
    for _ in range(2):
        archive.start(
            store.subscribe(batch_cap=5), tmp_path / "checkpoint"
        ).awaitTermination()
    assert values(archive.read(), "batch_no") == [0] * 4 + [1] * 4 + [2] * 2
    assert values(
        find_offset_gaps(archive.read()), "first_missing", "last_missing"
    ) == [(2, 3)]
