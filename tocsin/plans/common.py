"""Helpers shared by the predefined jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tocsin.models.lexical import KeywordClassifier, StopWordDetector
from tocsin.session import new_scratch_path
from tocsin.sources.replay import TableReplay
from tocsin.sources.tables import read_table
from tocsin.storage.collection import Collection, ensure_collection
from tocsin.streaming.runner import StreamJob

# The encoder that produced the archived points and request vectors. Its weights are unavailable.
ARCHIVED_ENCODER = "archived sentence model"


def keyword_classifier(spark: SparkSession, data_dir: str) -> KeywordClassifier:
    """Build a keyword classifier from the ``crisis_terms`` table."""
    return KeywordClassifier.from_table(read_table(spark, data_dir, "crisis_terms"))


def stop_word_detector(spark: SparkSession, data_dir: str) -> StopWordDetector:
    """Build a language detector from the ``stop_words`` table."""
    return StopWordDetector.from_table(read_table(spark, data_dir, "stop_words"))


def load_collection(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> Collection:
    """Open the collection at ``path`` (a new one by default), loading ``post_vectors`` if empty."""
    collection = ensure_collection(
        spark, path or new_scratch_path(spark, "collections")
    )
    if not collection.points.next_commit():
        collection.restore(
            read_table(spark, data_dir, "post_vectors"), encoder=ARCHIVED_ENCODER
        )
    return collection


def run_to_completion(
    job: StreamJob, replay: TableReplay, checkpoint: str | None = None
) -> None:
    """Replay the rest of a table through ``job``, resuming from its checkpoint for each slice."""
    checkpoint = checkpoint or new_scratch_path(
        replay.stream.sparkSession, "checkpoint"
    )
    while replay.advance():
        job.start(replay.stream, checkpoint).awaitTermination()
