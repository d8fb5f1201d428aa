"""Distributed summation of per-task statistics matrices, used to fit the small models."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tocsin.functions.batches import Batches, map_batches, map_groups

_MAX_SLICES = 256
_MIN_SLICE_VALUES = 256
_SLICE_SCHEMA = "slice int, values binary"


def sum_over_tasks(
    df: DataFrame,
    summarize: Callable[[Batches], np.ndarray],
    shape: tuple[int, int],
    dtype: type = np.int64,
) -> np.ndarray:
    """Apply ``summarize`` to each task's rows and sum the resulting matrices.

    ``shape`` is fixed by the model and does not grow with the row count. Matrices are split into
    slices that are summed in parallel. Integer sums do not depend on how ``df`` is partitioned.
    """
    num_slices = max(1, min(_MAX_SLICES, math.prod(shape) // _MIN_SLICE_VALUES))

    def summarize_partition(batches: Batches) -> Batches:
        chunks = np.array_split(
            summarize(batches).astype(dtype, copy=False).ravel(), num_slices
        )
        slice_ids = np.arange(num_slices, dtype=np.int32)
        yield pa.record_batch(
            {"slice": slice_ids, "values": [chunk.tobytes() for chunk in chunks]}
        )

    def sum_slice(batches: Batches) -> Batches:
        total = 0
        for batch in batches:
            for chunk in batch["values"]:
                total += np.frombuffer(chunk.as_py(), dtype)
        yield pa.record_batch(
            {"slice": batch["slice"][:1], "values": [total.tobytes()]}
        )

    summed = map_groups(
        map_batches(df, summarize_partition, _SLICE_SCHEMA),
        ["slice"],
        sum_slice,
        _SLICE_SCHEMA,
    ).toArrow()
    values = b"".join(summed.sort_by("slice")["values"].to_pylist())
    return (
        np.frombuffer(values, dtype).reshape(shape)
        if values
        else np.zeros(shape, dtype)
    )
