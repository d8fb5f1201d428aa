"""4-bit scalar quantization of vectors, used to prune dissimilar pairs.

Each quantized vector (``outline``) is stored with its angular quantization error (``slack``).
Angles obey the triangle inequality, so pruning has no false negatives for any input.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tocsin.functions.vectors import min_cosine_for, unit_rows

QUANTIZED_SCHEMA = "outline binary, slack float"

_LEVELS = 16
_MIDPOINT = (_LEVELS - 1) / 2

# Optimal quantization step for normally distributed values, in standard deviations.
_LEVEL_WIDTH = 0.3352
_ROUNDING_ERROR = 1e-3


class VectorQuantizer:
    """Quantizes vectors after a fixed random rotation that balances variance across dimensions."""

    def __init__(self, dim: int):
        gaussian = np.random.default_rng(0).standard_normal((dim + dim % 2, dim))
        self._rotation = np.linalg.qr(gaussian).Q.T

    def __call__(self, unit_vectors: np.ndarray) -> dict[str, pa.Array]:
        """Return the ``QUANTIZED_SCHEMA`` columns for a matrix of unit-length rows."""
        rotated = unit_vectors @ self._rotation
        scaled = rotated * (math.sqrt(rotated.shape[1]) / _LEVEL_WIDTH)
        levels = np.rint(scaled + _MIDPOINT).clip(0, _LEVELS - 1).astype(np.uint8)
        cosines = np.einsum("ij,ij->i", unit_rows(levels - _MIDPOINT), rotated)
        high, low = np.hsplit(levels, 2)
        return {
            "outline": pa.array(
                [row.tobytes() for row in high * _LEVELS + low], pa.binary()
            ),
            "slack": pa.array(np.arccos(cosines.clip(-1, 1)), pa.float32()),
        }


def candidate_pair_mask(batch: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return a mask of all row pairs that meet ``threshold``, possibly with false positives."""
    radii = (
        batch["slack"].to_numpy()
        + math.acos(np.clip(min_cosine_for(threshold), -1, 1)) / 2
    )
    if radii.max() >= math.pi / 2:
        return np.ones((len(batch), len(batch)), bool)
    packed = np.frombuffer(b"".join(batch["outline"].to_pylist()), np.uint8).reshape(
        len(batch), -1
    )
    dequantized = unit_rows(np.hstack(np.divmod(packed, _LEVELS)) - _MIDPOINT)
    # The two extra columns make the dot product subtract cos(radii[i] + radii[j]).
    left, right = (
        np.column_stack([dequantized, np.sin(radii), sign * np.cos(radii)]).astype(
            np.float32
        )
        for sign in (1, -1)
    )
    return left @ right.T >= -_ROUNDING_ERROR
