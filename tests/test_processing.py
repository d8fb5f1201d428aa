"""Tests for the main streaming job and related jobs against a pure-Python reference."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import numpy as np
import pytest

from tests import plain
from tests.support import (
    assert_same_rows,
    at,
    add_stream_file,
    records,
    read_table_records,
    values,
)
from tocsin.functions.posts import POINT_KEY_COLUMNS
from tocsin.models.lexical import KeywordClassifier
from tocsin.plans.labelling.jobs import classifier_prompts
from tocsin.plans.processing import jobs
from tocsin.schemas import INPUT_TABLES, POST_FIELDS, VECTOR_DIM
from tocsin.sources.tables import read_file_stream
from tocsin.storage.table import Table
from tocsin.taxonomy import LABELS


def identity(row):
    return tuple(row[name] or "" for name in POINT_KEY_COLUMNS)


def assert_points_for(points, posts, existing=()):
    """Assert one point per distinct titled post, labelled from the last post with that key."""
    expected = {
        identity(post): "none" if post["crisis_type"] is None else post["crisis_type"]
        for post in posts
        if plain.title_key(post["title"])
    }
    assert sorted((identity(p), p["crisis_type"]) for p in points) == sorted(
        expected.items()
    )
    assert len({point["point_id"] for point in points}) == len(points)

    vectors = np.array([point["vector"] for point in points])
    assert vectors.shape[1] == VECTOR_DIM and np.isfinite(vectors).all()
    encoded = {(point["title"].strip(), tuple(point["vector"])) for point in points}
    assert len(dict(encoded)) == len(encoded)
    new = encoded - {
        ((point["title"] or "").strip(), tuple(point["vector"])) for point in existing
    }
    assert len({vector for _, vector in new}) >= 0.99 * len(new)


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that writes one message per title, if any, and runs a job on new input."""

    def send_titles(job, *titles, topic="reddit_posts", checkpoint="checkpoint"):
        payloads = (json.dumps({"title": title}).encode() for title in titles)
        if titles:
            add_stream_file(
                tmp_path / "in",
                [(topic, 0, 0, at("12:00"), payload) for payload in payloads],
                "topic_messages",
            )
        stream = read_file_stream(
            spark, str(tmp_path / "in"), "topic_messages", "parquet"
        )
        job.start(stream, tmp_path / checkpoint).awaitTermination()

    return send_titles


def test_classify_and_store(spark, data_dir):
    start_time = datetime.now(UTC).replace(tzinfo=None)
    posts = records(jobs.classify_and_store(spark, data_dir))
    assert all(post.pop("processing_time") >= start_time for post in posts)
    assert_same_rows(posts, plain.labelled_messages(data_dir))


def test_embed_and_index(spark, data_dir):
    points = records(jobs.embed_and_index(spark, data_dir))
    assert_points_for(points, plain.labelled_messages(data_dir))


def test_stream_batch_metrics(spark, data_dir):
    batches = records(jobs.stream_batch_metrics(spark, data_dir))
    total = len(plain.labelled_messages(data_dir))
    assert len({batch["batch_id"] for batch in batches}) == len(batches) >= 2
    assert sum(batch["records"] for batch in batches) == total
    for batch in batches:
        assert (
            batch["records"] > 0
            and batch["seconds"] > 0
            and batch["total_records"] == total
        )
        assert batch["records_per_sec"] == batch["records"] / batch["seconds"]


def test_publish_posts_round_trips_exactly(spark, data_dir):
    topic_by_prefix = {
        "r/": "reddit_posts",
        "Bluesky:": "bluesky_posts",
        "Google News RSS": "google_news_posts",
    }
    expected = [
        {"topic": topic, "key_count": 6, **{name: post[name] for name in POST_FIELDS}}
        for post in read_table_records(data_dir, "stored_posts")
        for prefix, topic in topic_by_prefix.items()
        if (post["source"] or "").startswith(prefix)
    ]
    messages = records(jobs.publish_posts(spark, data_dir))
    for message in messages:
        payload_fields = list(json.loads(message.pop("payload")).items())
        assert payload_fields == [(name, message[name]) for name in POST_FIELDS]
    assert_same_rows(messages, expected)


def test_classifier_prompts(spark, data_dir):
    prompts = records(classifier_prompts(spark, data_dir))
    (instruction,) = {
        row.pop("prompt").removesuffix(f"Text: {row['input_text']}") for row in prompts
    }
    assert ", ".join(LABELS) in instruction
    expected = [
        {"record_id": post["record_id"], "input_text": post["title"].strip()}
        for post in read_table_records(data_dir, "stored_posts")
        if post["title"] is not None
    ]
    assert_same_rows(prompts, expected)


def test_undecodable_messages_are_quarantined_with_raw_payload(
    spark, awkward_dir, tmp_path
):
    decoded_df = jobs.decode_messages(spark, awkward_dir, str(tmp_path))
    offsets = values(decoded_df.filter("status != 'ok'"), "msg_offset")
    expected = [
        row
        for row in read_table_records(awkward_dir, "topic_messages")
        if row["msg_offset"] in offsets
    ]
    assert len(expected) == 13
    assert_same_rows(
        records(Table(spark, tmp_path, INPUT_TABLES["topic_messages"]).read()), expected
    )
