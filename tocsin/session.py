"""Spark session configuration and shared scratch storage for intermediate tables."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    # The default, INT96, has no statistics, so time range filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loading ICU case mappings stalls every new executor for seconds; use the JVM's instead.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Small batches of vectors fit in the CPU cache and let Python compute overlap with JVM reads.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Cap the batch size in bytes so long strings and packed arrays cannot create oversized batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Encoding a megabyte of titles takes seconds, so small shuffles should stay parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    # Deduplication state never expires, so keep it off-heap and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_INTERMEDIATE_WRITE_OPTIONS = {
    # Files split only at row group boundaries, so small row groups increase read parallelism.
    "parquet.block.size": 4 << 20,
    # By default the first size check happens after 100 rows, regardless of row width.
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_DEFAULTS`` without overriding values already set on the session."""
    defaults = dict(SESSION_DEFAULTS)
    if _is_local(spark):
        # Streams keep one state store per partition; the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory shared by all cluster nodes."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/tocsin/{prefix}-{uuid.uuid4().hex}"
    )


def write_intermediate(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new directory ``path`` as Parquet tuned for downstream reads."""
    df.write.options(**_INTERMEDIATE_WRITE_OPTIONS).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and lets downstream steps
    prune columns and plan joins from actual sizes.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    write_intermediate(df, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, read from the Parquet footers."""
    materialized_df = materialize(df, prefix)
    return materialized_df, materialized_df.count()


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size together with its code. Each worker loads it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as ``value``. A plain broadcast pickles classes only by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tocsin-"))
    return sc.getCheckpointDir()
