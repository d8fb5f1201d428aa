"""Tests for session defaults, the shared checkpoint directory and task input prefetching."""

import time

import pyarrow as pa
import pytest

from tests.support import values
from tocsin import session
from tocsin.functions import batches
from tocsin.functions.batches import map_groups


def test_defaults_do_not_override_explicit_config(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "77")
    session.configure(new_session)
    assert new_session.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "77"
    assert (
        new_session.conf.get("spark.sql.parquet.outputTimestampType")
        == "TIMESTAMP_MICROS"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = session.materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get(session.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_KEY):
        session.new_scratch_path(spark, "numbers")


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark, set_conf):
    def count_rows(group_batches):
        group = pa.concat_batches(list(group_batches))
        yield group[:1].append_column("rows", pa.array([len(group)]))

    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(500).selectExpr("id % 2 AS a", "bigint(sqrt(id)) AS b")
    counts_df = map_groups(df, ["a", "b"], count_rows, "a long, b long, rows long")
    assert values(counts_df) == values(df.groupBy("a", "b").count())


def count_prefetched_batches(monkeypatch, stall_in_function):
    """Return how many of 100 batches (800 bytes each) are read while the first result stalls."""
    monkeypatch.setattr(batches, "_PATIENCE_SECONDS", 0.005)
    monkeypatch.setattr(batches, "MAX_READ_AHEAD_BYTES", 8_000)
    fetched = []
    input_batches = (fetched.append(i) or pa.array([i] * 100) for i in range(100))

    def yield_first_values(arrays):
        for array in arrays:
            time.sleep(stall_in_function and array[0].as_py() == 0)
            yield array[0].as_py()

    results = batches.run_with_prefetch(yield_first_values, input_batches)
    assert next(results) == 0
    time.sleep(not stall_in_function)
    count = len(fetched)
    assert list(results) == list(range(1, 100))
    return count


def test_prefetches_up_to_byte_limit_when_consumer_stalls(monkeypatch):
    assert count_prefetched_batches(monkeypatch, stall_in_function=False) == 11


def test_prefetches_only_one_batch_when_function_stalls(monkeypatch):
    assert count_prefetched_batches(monkeypatch, stall_in_function=True) == 2


def test_prefetch_propagates_read_errors():
    with pytest.raises(ZeroDivisionError):
        list(
            batches.run_with_prefetch(
                iter, (pa.array([1 / divisor]) for divisor in (1, 0))
            )
        )
