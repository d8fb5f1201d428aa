"""Tests that the quantized vector prefilter prunes dissimilar pairs with no false negatives."""

import numpy as np
import pyarrow as pa
import pytest

from tocsin.functions.outlines import VectorQuantizer, candidate_pair_mask
from tocsin.functions.vectors import unit_rows
from tocsin.schemas import VECTOR_DIM


def get_candidate_pairs(unit_vectors, threshold):
    return candidate_pair_mask(
        pa.record_batch(VectorQuantizer(unit_vectors.shape[1])(unit_vectors)), threshold
    )


@pytest.mark.parametrize("dim", [2, 7, VECTOR_DIM])
@pytest.mark.parametrize("threshold", [-1, -0.98, 0, 0.8, 1])
def test_keeps_pairs_at_threshold_for_heavy_tailed_vectors(dim, threshold):
    base, noise = map(
        unit_rows, np.random.default_rng(dim).standard_cauchy((2, 300, dim))
    )
    orthogonal = unit_rows(noise - base * (noise * base).sum(axis=1, keepdims=True))
    unit_vectors = np.vstack(
        [base, threshold * base + np.sqrt(1 - threshold**2) * orthogonal]
    )
    assert get_candidate_pairs(unit_vectors, threshold)[
        (unit_vectors @ unit_vectors.T).round(6) >= threshold
    ].all()


def test_prunes_orthogonal_vectors():
    assert get_candidate_pairs(np.eye(VECTOR_DIM), 0.8).sum() == VECTOR_DIM
