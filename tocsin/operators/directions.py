"""Vector preprocessing for jobs that scan the same points many times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, map_batches
from tocsin.functions.hashing import digest
from tocsin.functions.vectors import to_nonzero_matrix, to_packed
from tocsin.schemas import VECTOR_DIM
from tocsin.session import materialize


def with_direction_keys(points: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Materialize the points whose ``vector`` has ``dim`` finite values, not all zero.

    Packs ``vector`` as binary and adds ``direction``, a short hash key shared by equal vectors.
    """
    passthrough_cols = [name for name in points.columns if name != "vector"]

    def pack_vectors(batches: Batches) -> Batches:
        for batch in batches:
            valid_indices, matrix = to_nonzero_matrix(batch["vector"], dim)
            # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
            yield batch.select(passthrough_cols).take(valid_indices).append_column(
                "vector", to_packed(matrix + 0.0)
            )

    schema = points.select(
        *passthrough_cols, F.lit(None).cast("binary").alias("vector")
    ).schema
    packed = map_batches(points, pack_vectors, schema).withColumn(
        "direction", digest("vector")
    )
    return materialize(packed, "directions")
