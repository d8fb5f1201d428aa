"""Deterministic spherical k-means whose result does not depend on how the input is partitioned.

MLlib's ``KMeans`` does not guarantee that, nor that clusters are non-empty and have converged.
Here seeds are sampled by hash and vectors are summed as fixed-point integers. Each iteration is
one scan with no shuffle of the points; only the ``k`` centres are collected and broadcast.

Input points must be in the format returned by ``with_direction_keys``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, batch_udf
from tocsin.functions.hashing import uniform_hash
from tocsin.functions.vectors import to_unit_matrix, unit_rows
from tocsin.operators.sums import sum_over_tasks

# Clustering has converged when this fraction of the points would gain at most REASSIGNMENT_MARGIN
# in cosine similarity by moving to the nearest centre.
CONVERGENCE_SHARE = 0.98
REASSIGNMENT_MARGIN = 0.0009
MAX_ITERATIONS = 200

_SEED_SAMPLE_PER_CLUSTER = 50
_SEED_ITERATIONS = 10
_FIXED_POINT_SCALE = 1 << 25
_SAME_DIRECTION_COSINE = 1 - 1e-12


class Clustering(NamedTuple):
    """Points are assigned to the nearest of ``anchors``; ``centres`` are the resulting means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def sample_directions(
    points: DataFrame, num_points: int, sample_size: int, dim: int
) -> np.ndarray:
    """Sample the points uniformly by hash, returning up to ``sample_size`` distinct unit vectors."""
    sampled = (
        points.filter(uniform_hash("point_id") < 4 * sample_size / max(num_points, 1))
        .groupBy("direction", "vector")
        .agg(F.min(uniform_hash("point_id")).alias("lot"))
        .orderBy("lot", "direction")
        .limit(sample_size)
    )
    return to_unit_matrix(sampled.select("vector").toArrow()["vector"], dim)


def update_clusters(
    points: DataFrame, anchors: np.ndarray, previous_anchors: np.ndarray | None = None
) -> tuple[Clustering, int]:
    """Assign points to their nearest anchors and recompute the centres, dropping empty clusters.

    Also returns the number of points whose similarity improves by more than
    ``REASSIGNMENT_MARGIN`` when they leave the cluster assigned by ``previous_anchors``.
    """
    broadcast_anchors = points.sparkSession.sparkContext.broadcast(
        (anchors, previous_anchors)
    )
    k, dim = anchors.shape

    def sum_cluster_stats(batches: Batches) -> np.ndarray:
        current, previous = broadcast_anchors.value
        # One row per cluster: vector sum, point count, reassigned point count.
        totals = np.zeros((k, dim + 2), np.int64)
        for batch in batches:
            unit_vectors = to_unit_matrix(batch["vector"], dim)
            cosines = unit_vectors @ current.T
            assignments = _nearest_centre_index(cosines)
            previous_assignments = (
                assignments
                if previous is None
                else _nearest_centre_index(unit_vectors @ previous.T)
            )
            gain = (
                cosines.max(axis=1)
                - cosines[np.arange(len(unit_vectors)), previous_assignments]
            )
            quantized = np.rint(unit_vectors * _FIXED_POINT_SCALE).astype(np.int64)
            for cluster_index in np.unique(assignments):
                totals[cluster_index, :dim] += quantized[
                    assignments == cluster_index
                ].sum(axis=0)
            totals[:, dim] += np.bincount(assignments, minlength=k)
            totals[:, dim + 1] += np.bincount(
                assignments[gain > REASSIGNMENT_MARGIN], minlength=k
            )
        return totals

    totals = sum_over_tasks(points.select("vector"), sum_cluster_stats, (k, dim + 2))
    non_empty = totals[:, dim] > 0
    centres = unit_rows(totals[non_empty, :dim].astype(np.float64))
    return Clustering(anchors[non_empty], centres, totals[non_empty, dim]), int(
        totals[:, dim + 1].sum()
    )


def fit_kmeans(points: DataFrame, k: int, dim: int) -> Clustering:
    """Fit ``k`` non-empty clusters, or one per distinct direction if there are fewer than ``k``."""
    num_points = points.count()
    sample = sample_directions(points, num_points, k * _SEED_SAMPLE_PER_CLUSTER, dim)
    if not num_points:
        return Clustering(sample, sample, np.zeros(0, np.int64))
    anchors = _refine_seeds(_add_seeds(sample[:1], sample, k), sample)
    previous = None
    for _ in range(MAX_ITERATIONS):
        clustering, num_reassigned = update_clusters(
            points, anchors, previous and previous.anchors
        )
        if previous and num_reassigned <= (1 - CONVERGENCE_SHARE) * num_points:
            return previous
        anchors, previous = clustering.centres, clustering
        if len(anchors) < k and len(
            candidates := _find_farthest_directions(points, anchors, k)
        ):
            anchors = _add_seeds(anchors, candidates, k)
            previous = None
    raise RuntimeError(f"The clusters did not settle in {MAX_ITERATIONS} passes")


def assign(points: DataFrame, clustering: Clustering) -> DataFrame:
    """Add each point's ``cluster_no`` and its ``similarity`` to that cluster's centre."""
    assigned = points.withColumn(
        "place", _assign_cluster(points, clustering.anchors, clustering.centres)
    )
    return assigned.select(*points.columns, "place.*")


def _assign_cluster(
    points: DataFrame, anchors: np.ndarray, centres: np.ndarray
) -> Column:
    broadcast_model = points.sparkSession.sparkContext.broadcast((anchors, centres))

    @batch_udf("cluster_no int, similarity double")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        anchors, centres = broadcast_model.value
        unit_vectors = to_unit_matrix(vectors, anchors.shape[1])
        assignments = _nearest_centre_index(unit_vectors @ anchors.T)
        similarity = np.einsum("ij,ij->i", unit_vectors, centres[assignments]).clip(
            -1, 1
        )
        columns = [pa.array(assignments, pa.int32()), pa.array(similarity)]
        return pa.StructArray.from_arrays(columns, ["cluster_no", "similarity"])

    return assign_batch("vector")


def _nearest_centre_index(cosines: np.ndarray) -> np.ndarray:
    # Floating-point error varies with a row's position in its batch, so ties need a tolerance.
    return (cosines >= cosines.max(axis=1, keepdims=True) - 1e-13).argmax(axis=1)


def _find_farthest_directions(
    points: DataFrame, centres: np.ndarray, k: int
) -> np.ndarray:
    """Return the directions farthest from their nearest centre, as candidates for new seeds."""
    assigned = points.select(
        "direction", "vector", _assign_cluster(points, centres, centres).alias("place")
    )
    farthest = (
        assigned.groupBy("direction", "vector")
        .agg(F.round(F.max("place.similarity"), 13).alias("similarity"))
        .filter(F.col("similarity") < _SAME_DIRECTION_COSINE)
        .orderBy("similarity", "direction")
        .limit(k * _SEED_SAMPLE_PER_CLUSTER)
    )
    return to_unit_matrix(
        farthest.select("vector").toArrow()["vector"], centres.shape[1]
    )


def _add_seeds(seeds: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """Extend ``seeds`` to ``k`` by k-means++, stopping early if the sample has no new directions."""
    rng = np.random.default_rng(0)
    while len(seeds) < k:
        distance = (_SAME_DIRECTION_COSINE - (sample @ seeds.T).max(axis=1)).clip(min=0)
        if not distance.any():
            break
        seeds = np.vstack([seeds, rng.choice(sample, p=distance / distance.sum())])
    return seeds


def _refine_seeds(seeds: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Move the seeds towards the sample's cluster means, to reduce the number of full scans."""
    for _ in range(_SEED_ITERATIONS):
        membership = np.eye(len(seeds))[_nearest_centre_index(sample @ seeds.T)]
        seeds = unit_rows(membership.T @ sample + seeds)
    return seeds
