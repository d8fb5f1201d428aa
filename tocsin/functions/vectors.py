"""Vector utilities for Spark columns, and for NumPy matrices inside tasks.

User-facing tables store ``array<float>``. Intermediate tables store *packed* vectors, the same
floats as one binary value, which Spark writes, shuffles and converts to Arrow several times faster.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tocsin.functions.batches import batch_udf

# Cosine similarities are rounded to this many decimals so floating-point error cannot break ties.
SIMILARITY_DIGITS = 6
SIMILARITY_SCALE = 10**SIMILARITY_DIGITS

_FLOAT = np.dtype("<f4")


def vector_validation_error(vector: Column | str, dim: int) -> Column:
    """Return an error code, or null if ``vector`` consists of ``dim`` finite values."""
    # Spark sorts NaN above infinity, and array_contains returns null on a miss if there are nulls.
    is_finite = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return (
        F.when(F.isnull(vector), "missing_vector")
        .when(F.array_size(vector) != dim, "wrong_size")
        .when(
            F.array_contains(vector, F.lit(math.nan).cast("float")).isNull(),
            "null_value",
        )
        .when(~is_finite, "not_finite")
    )


def is_valid_nonzero_vector(vector: Column | str, dim: int) -> Column:
    """Check whether ``vector`` consists of ``dim`` finite values that are not all zero."""
    is_nonzero = (F.array_min(vector) != 0) | (F.array_max(vector) != 0)
    return vector_validation_error(vector, dim).isNull() & is_nonzero


def pack_vector(vector: Column | str, dim: int) -> Column:
    """Pack ``vector`` as binary. Fails the job unless it consists of ``dim`` finite values."""

    @batch_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        valid_indices, matrix = to_matrix(vectors, dim)
        if len(valid_indices) < len(vectors):
            raise ValueError(f"Every vector must be {dim} finite values")
        return to_packed(matrix)

    return pack(vector)


def unpack_vector(vector: Column | str, dim: int) -> Column:
    """The ``array<float>`` that ``pack_vector`` was given."""

    @batch_udf("array<float>")
    def unpack(vectors: pa.Array) -> pa.Array:
        return to_lists(to_matrix(vectors, dim)[1])

    return unpack(vector)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and matrix of the list or packed vectors with ``dim`` finite values."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        lengths = pc.binary_length(vectors).fill_null(0).to_numpy()
        indices = np.flatnonzero(lengths == dim * _FLOAT.itemsize)
        data = vectors.take(indices).buffers()[2] or b""
        values = np.frombuffer(data, _FLOAT, len(indices) * dim)
    else:
        indices = np.flatnonzero(
            pc.list_value_length(vectors).fill_null(0).to_numpy() == dim
        )
        selected = vectors if len(indices) == len(vectors) else vectors.take(indices)
        values = selected.flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(-1, dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    return (
        (indices, matrix)
        if is_finite.all()
        else (indices[is_finite], matrix[is_finite])
    )


def to_nonzero_matrix(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_matrix``, but also drop zero vectors."""
    indices, matrix = to_matrix(vectors, dim)
    is_nonzero = matrix.any(axis=1)
    return indices[is_nonzero], matrix[is_nonzero]


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. All-zero rows are left unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert already validated vectors to a matrix of L2-normalized rows."""
    return unit_rows(to_matrix(vectors, dim)[1])


def to_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of ``matrix`` as ``array<float>`` values."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(_FLOAT, copy=False).ravel())


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of ``matrix`` to packed vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * _FLOAT.itemsize
    )
    values = matrix.astype(_FLOAT, copy=False).ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def quantize_similarity(cosines: np.ndarray) -> np.ndarray:
    """Scale cosines by ``SIMILARITY_SCALE`` to integers, rounding half away from zero."""
    return (cosines * SIMILARITY_SCALE + np.copysign(0.5, cosines)).astype(np.int64)


def min_cosine_for(similarity: float) -> float:
    """Return the smallest cosine that rounds to at least ``similarity``."""
    return similarity - 0.5 / SIMILARITY_SCALE


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` largest scores, in no particular order."""
    k = min(k, scores.shape[1])
    return np.argpartition(scores, -k, axis=1)[:, -k:]
