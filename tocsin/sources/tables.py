"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.schemas import INPUT_TABLES
from tocsin.session import configure
from tocsin.storage.files import Folder

# Spark splits input well from this many bytes per core; below the task minimum, one task is fastest.
_MIN_SPLITTABLE_BYTES = 8 << 20
_MIN_TASK_BYTES = 64 << 10


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``: one Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table. Set ``spread`` to repartition a small one when per-row work is heavy."""
    path = table_path(data_dir, table_name)
    df = configure(spark).read.schema(INPUT_TABLES[table_name]).parquet(path)
    return repartition_small_input(df, Folder(spark, path).size()) if spread else df


def repartition_small_input(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition an input too small for Spark to split across cores. Large inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= num_cores * _MIN_SPLITTABLE_BYTES:
        return df
    return df.repartition(num_partitions)


def read_file_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "json",
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in ``path`` with the schema of input table ``table_name``.

    Limit the micro-batch size with either ``max_files`` or ``max_bytes``, not both.
    """
    limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
    return (
        configure(spark)
        .readStream.schema(INPUT_TABLES[table_name])
        .options(**{name: limit for name, limit in limits.items() if limit})
        .load(path, file_format)
    )
