"""Tests for file-backed topic stores, and for the Kafka store using a fake connector."""

import json
from datetime import UTC
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import at, create_df, records, values
from tocsin.schemas import POST_SCHEMA
from tocsin.sources.topics import KafkaTopicStore, RecordingTopicStore, open_topic_store
from tocsin.storage.table import Table


def collect_micro_batches(stream, checkpoint):
    batches = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(records(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(checkpoint)
    ).awaitTermination()
    return batches


@pytest.fixture
def kafka(spark, monkeypatch, tmp_path):
    """Kafka store whose fake connector emits its options as one message and writes to a file."""
    arrived_at = at("12:00").replace(tzinfo=UTC)
    output_path = str(tmp_path / "sent")

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.message = (
                None,
                json.dumps(dict(options)).encode(),
                "t",
                3,
                7,
                arrived_at,
                0,
            )

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter([self.message][start["next"] :]), {"next": 1}

        def readBetweenOffsets(self, start, end):
            return iter([self.message])

    class Writer(DataSourceWriter):
        def write(self, rows):
            Path(output_path).write_text(
                json.dumps([[row.topic, row.value.decode()] for row in rows])
            )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return """key binary, value binary, topic string, partition int, offset bigint,
                timestamp timestamp, timestampType int"""

        def simpleStreamReader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer()

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaTopicStore, "connector", FakeKafkaDataSource.name())
    return open_topic_store(spark, "kafka://broker.example:9092")


def test_kafka_options_and_columns(spark, kafka, tmp_path):
    ((message,),) = collect_micro_batches(
        kafka.subscribe(batch_cap=1000), tmp_path / "checkpoint"
    )
    assert json.loads(message.pop("value")) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "reddit_posts,bluesky_posts,google_news_posts",
        "startingoffsets": "latest",
        "failondataloss": "false",
        "maxoffsetspertrigger": "1000",
    }
    assert message == {
        "topic": "t",
        "partition_no": 3,
        "msg_offset": 7,
        "arrived_at": at("12:00"),
    }

    kafka.publish(
        create_df(spark, [{"source": "r/law"}, {"source": "?"}], POST_SCHEMA).coalesce(
            1
        )
    )
    ((topic, value),) = json.loads((tmp_path / "sent").read_text())
    assert (topic, json.loads(value)["source"]) == ("reddit_posts", "r/law")


def test_file_topic_store_delivers_each_batch_once_within_batch_cap(spark, tmp_path):
    store = open_topic_store(spark, f"{tmp_path}/topics")
    stream = store.subscribe(batch_cap=1)
    assert collect_micro_batches(stream, tmp_path / "checkpoint") == []
    for token in ("first", "first", "second"):
        store.publish(
            create_df(spark, [{"id": token, "source": "r/law"}], POST_SCHEMA), token
        )
    assert [
        len(batch) for batch in collect_micro_batches(stream, tmp_path / "checkpoint")
    ] == [1, 1]


def test_recording_store_reads_recorded_rows_only_for_replayed_batch(spark, tmp_path):
    store = RecordingTopicStore(
        Mock(), Table(spark, tmp_path, f"topic string, {POST_SCHEMA}")
    )
    for post_id in ("first", "replayed"):
        store.publish(
            create_df(spark, [{"id": post_id, "source": "r/news"}], POST_SCHEMA),
            "batch",
        )
    first_df, replayed_df = (
        call.args[0] for call in store.topics.publish.call_args_list
    )
    assert values(first_df, "id") == values(replayed_df, "id") == ["first"]
    assert values(store.record.read(), "topic", "id") == [("reddit_posts", "first")]
    assert not first_df.inputFiles()
