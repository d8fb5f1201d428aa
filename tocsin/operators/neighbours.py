"""Approximate similarity self-join that avoids an all-pairs comparison.

Vectors are recursively partitioned into small overlapping *cells*: an oversized cell samples some
of its members as leaders, and every member is assigned to the cells of its few nearest leaders,
until no cell is oversized. Leaders follow the density of the data, so one very large story is split
like any other. Vectors are then compared within each cell only, and a cell emits a few rows per
member, never all pairs.

Every reported similarity is exact, but a similar pair that shares no cell is missed. To improve
recall, several independent partitionings are unioned (more for deeper splits), so a pair is lost
only if all of them miss it. Inputs of every size use the same code path.

A member is replicated to a dozen cells or more, so only its compact quantized sketch is shuffled to
them. Each cell is then split into candidate groups with no possible edges between them. Cells mostly
produce the same groups, so overlapping groups are merged, and only these final cells receive the
full vectors.

Inputs have one row per ``direction``, with its packed ``vector``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, map_batches, map_groups
from tocsin.functions.hashing import uniform_hash
from tocsin.functions.outlines import (
    QUANTIZED_SCHEMA,
    VectorQuantizer,
    candidate_pair_mask,
)
from tocsin.functions.vectors import (
    SIMILARITY_SCALE,
    top_k_indices,
    min_cosine_for,
    quantize_similarity,
    to_unit_matrix,
    unit_rows,
)
from tocsin.operators.joins import broadcast_if_small
from tocsin.schemas import VECTOR_DIM
from tocsin.session import materialize, materialize_with_count, share

_MAX_BROADCAST_CELLS = 2_000_000
_ASSIGNMENT_SCHEMA = f"hash bigint, {QUANTIZED_SCHEMA}, cells array<bigint>"
_JITTER_SCALE = 1e-12 / 2**63
_ASSIGNMENT_BYTES = 48
_ROWS_PER_BLOCK = 256
_SINGLE_PRECISION_ERROR = 3e-5
_EXPECTED_REPLICATION = 5


@dataclass(frozen=True)
class PartitioningConfig:
    """Settings for partitioning vectors into cells.

    Cells above ``max_size`` are split into cells of about ``target_size``, using at most
    ``max_leaders`` leaders per split. Each member is assigned to ``overlap * log2(leaders)``
    leaders, or more if cells would otherwise be tiny. With the defaults, a split separates about
    one pair in 20 at a cosine of 0.8, and one in 70 at 0.87. Lower overlap reduces shuffle volume
    at the cost of recall.
    """

    max_size: int = 4_000
    target_size: int = 700
    min_leaders: int = 48
    max_leaders: int = 8_192
    overlap: float = 0.6

    def repeats(self, size: int) -> int:
        """Return the number of partitionings: the split depth for ``size`` vectors, plus one."""
        num_cells = max(size / self.max_size, 2)
        return 1 + math.ceil(
            math.log(num_cells, self.max_leaders / _EXPECTED_REPLICATION)
        )


def partition_into_cells(
    directions: DataFrame,
    carving: PartitioningConfig = PartitioningConfig(),
    dim: int = VECTOR_DIM,
    threshold: float = -1.0,
) -> DataFrame:
    """Return the rows of ``directions``, replicated once per assigned ``cell``.

    Pairs with a similarity below ``threshold`` need not share a cell, which prunes most rows. A
    direction that is far from all others may therefore not be assigned to any cell.
    """
    hashed = directions.withColumn("hash", F.xxhash64("direction"))
    groups = _find_candidate_groups(
        _partition_sketches(hashed, carving, dim), threshold
    )
    for merge_key in (F.array_min("members"), F.array_max("members")):
        groups = _merge_groups(groups, merge_key, carving.max_size)
    cells = materialize(
        groups.withColumn("cell", F.xxhash64("members")), "cell-members"
    )
    assignments = cells.select("cell", F.explode("members").alias("hash"))
    assignments = broadcast_if_small(
        assignments, assignments.count() * _ASSIGNMENT_BYTES
    )
    return hashed.join(assignments, "hash").drop("hash")


def nearest_neighbours(
    cells: DataFrame,
    k: int,
    threshold: float,
    target_flag_col: str | None = None,
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Return ``(direction, neighbour, score)`` for each member's top ``k`` neighbours per cell.

    Only scores of at least ``threshold`` are kept. If the boolean column ``target_flag_col`` is
    given, members where it is false are searched against members where it is true.
    """

    def search_cell(batches: Batches) -> Batches:
        cell = pa.concat_batches(list(batches)).sort_by("direction")
        unit_vectors = to_unit_matrix(cell["vector"], dim)
        queries = targets = np.arange(len(cell))
        if target_flag_col:
            is_target = cell[target_flag_col].to_numpy(zero_copy_only=False)
            queries = queries[~is_target & is_target.any()]
            targets = targets[is_target]
        matches = [(queries[:0], targets[:0], np.zeros(0))]
        for rows, cosines, adjacency in _compare_blocks(
            unit_vectors, queries, targets, threshold
        ):
            rows_over_k = np.flatnonzero(adjacency.sum(axis=1) > k)
            top_k = top_k_indices(cosines[rows_over_k], k)
            adjacency[rows_over_k] = False
            adjacency[rows_over_k[:, None], top_k] = True
            row, column = np.nonzero(adjacency)
            pair = rows[row], targets[column]
            matches.append(
                (
                    *pair,
                    np.einsum("ij,ij->i", unit_vectors[pair[0]], unit_vectors[pair[1]]),
                )
            )
        query_idx, target_idx, cosine = map(np.concatenate, zip(*matches))
        scores = pa.array(quantize_similarity(cosine) / SIMILARITY_SCALE)
        yield _build_edge_batch(cell, query_idx, target_idx).append_column(
            "score", scores
        )

    schema = "direction binary, neighbour binary, score double"
    cell_edges = map_groups(cells, ["cell"], search_cell, schema)
    filtered_edges = cell_edges.filter(F.col("score") >= threshold)
    return filtered_edges.groupBy("direction", "neighbour").agg(
        F.max("score").alias("score")
    )


def spanning_forest_edges(
    cells: DataFrame, threshold: float, dim: int = VECTOR_DIM
) -> DataFrame:
    """Return the ``(direction, neighbour)`` edges of a spanning forest of each cell.

    Edges have a similarity of at least ``threshold``. The forest preserves the cell's connected
    components with at most one row per member.
    """

    def build_cell_forest(batches: Batches) -> Batches:
        cell = pa.concat_batches(list(batches)).sort_by("direction")
        indices = np.arange(len(cell))
        blocks = _compare_blocks(
            to_unit_matrix(cell["vector"], dim), indices, indices, threshold
        )
        parents = _breadth_first_parents(
            np.vstack([adjacency for _, _, adjacency in blocks])
        )
        children = indices[parents != indices]
        yield _build_edge_batch(cell, children, parents[children])

    schema = "direction binary, neighbour binary"
    return map_groups(cells, ["cell"], build_cell_forest, schema).distinct()


class _CellRouter:
    """Assigns the ``size`` members of a cell to the child cells of their nearest leaders."""

    def __init__(
        self, leaders: pa.Table, size: int, carving: PartitioningConfig, dim: int
    ):
        leaders = leaders.sort_by("new_cell")
        # Centre on the centroid so that no leader is close to every member, even in a dense cell.
        leader_vectors = to_unit_matrix(leaders["vector"], dim)
        self._middle = leader_vectors.mean(axis=0)
        self._headings = unit_rows(leader_vectors - self._middle).T
        self._new_cells = leaders["new_cell"].to_numpy()
        min_copies = len(leaders) * carving.target_size / (4 * size)
        self._copies = math.ceil(
            max(carving.overlap * math.log2(len(leaders)), min_copies)
        )

    def __call__(self, unit_vectors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        scores = (unit_vectors - self._middle) @ self._headings
        # Tiny hash-based jitter separates even vectors that differ only in magnitude.
        scores += np.outer(hashes, self._new_cells) * _JITTER_SCALE
        return self._new_cells[top_k_indices(scores, self._copies)]


def _partition_sketches(
    directions: DataFrame, carving: PartitioningConfig, dim: int
) -> DataFrame:
    """Return each direction's ``hash`` and sketch, once per ``cell`` across all partitionings."""
    assignments = _split_root_cell(directions, carving, dim)
    finished = []
    while True:
        sizes = assignments.groupBy("cell").agg(F.count("*").alias("size"))
        oversized = sizes.filter(F.col("size") > carving.max_size)
        oversized, oversized_count = materialize_with_count(oversized, "crowded-cells")
        if not oversized_count:
            return reduce(DataFrame.unionByName, finished, assignments)
        # Oversized cells are either few enough to broadcast, or so many that none is a hot key.
        if oversized_count <= _MAX_BROADCAST_CELLS:
            oversized = F.broadcast(oversized)
        finished.append(assignments.join(oversized, "cell", "left_anti"))
        to_reassign = assignments.select("cell", "hash").join(oversized, "cell")
        to_reassign = broadcast_if_small(
            to_reassign, to_reassign.count() * _ASSIGNMENT_BYTES
        )
        assignments = _split_oversized_cells(
            directions.join(to_reassign, "hash"), carving, dim
        )


def _split_root_cell(
    directions: DataFrame, carving: PartitioningConfig, dim: int
) -> DataFrame:
    """Assign all directions to the first-level cells of each partitioning, via broadcast leaders."""
    size = max(directions.count(), 1)
    roots = F.lit(list(range(carving.repeats(size)))).cast("array<bigint>")
    members = directions.withColumn("cell", F.explode(roots)).withColumn(
        "size", F.lit(size)
    )
    # Collects at most about ``max_leaders`` rows per partitioning, regardless of input size.
    sampled = (
        _sample_leaders(members, carving).select("cell", "new_cell", "vector").toArrow()
    )
    root_ids = sampled["cell"].to_numpy()
    leaders_by_root = share(
        directions.sparkSession,
        [sampled.filter(root_ids == n) for n in np.unique(root_ids)],
    )
    quantizer = VectorQuantizer(dim)

    def route(batches: Batches) -> Batches:
        routers = [
            _CellRouter(leaders, size, carving, dim)
            for leaders in leaders_by_root.value
        ]
        for batch in batches:
            yield from _assign_to_cells(pa.table(batch), routers, quantizer, dim)

    return _explode_assignments(
        map_batches(directions.select("hash", "vector"), route, _ASSIGNMENT_SCHEMA)
    )


def _split_oversized_cells(
    members: DataFrame, carving: PartitioningConfig, dim: int
) -> DataFrame:
    """Split oversized cells shard by shard, returning each member's sketch once per child cell."""
    # All leaders are replicated to every shard, so a shard should hold more members than leaders.
    shard_size = F.greatest(2 * _target_leader_count(carving), F.lit(carving.max_size))
    num_shards = F.ceil(F.col("size") / shard_size)
    leaders = _sample_leaders(members, carving).select(
        "cell",
        F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
        "new_cell",
        "vector",
    )
    sharded = members.select(
        "cell", F.pmod("hash", num_shards).alias("shard"), "hash", "vector", "size"
    )
    quantizer = VectorQuantizer(dim)

    def route(batches: Batches) -> Batches:
        shard = pa.Table.from_batches(list(batches))
        leaders = shard.filter(shard["new_cell"].is_valid())
        shard_members = shard.filter(shard["new_cell"].is_null())
        if len(shard_members):
            router = _CellRouter(
                leaders, shard_members["size"][0].as_py(), carving, dim
            )
            yield from _assign_to_cells(shard_members, [router], quantizer, dim)

    combined = sharded.unionByName(leaders, allowMissingColumns=True)
    return _explode_assignments(
        map_groups(combined, ["cell", "shard"], route, _ASSIGNMENT_SCHEMA)
    )


def _target_leader_count(carving: PartitioningConfig) -> Column:
    required = (
        F.col("size").cast("bigint") * _EXPECTED_REPLICATION / carving.target_size
    )
    return F.least(
        F.greatest(required, F.lit(carving.min_leaders)), F.lit(carving.max_leaders)
    )


def _sample_leaders(members: DataFrame, carving: PartitioningConfig) -> DataFrame:
    sampled = members.filter(
        uniform_hash("direction", "cell")
        < _target_leader_count(carving) / F.col("size")
    )
    return sampled.withColumn("new_cell", F.xxhash64("cell", "direction"))


def _assign_to_cells(
    members: pa.Table,
    routers: Sequence[_CellRouter],
    quantizer: VectorQuantizer,
    dim: int,
) -> Batches:
    for block in filter(len, members.to_batches(_ROWS_PER_BLOCK)):
        unit_vectors, hashes = (
            to_unit_matrix(block["vector"], dim),
            block["hash"].to_numpy(),
        )
        cells = np.hstack([router(unit_vectors, hashes) for router in routers])
        cells = pa.array(list(cells), pa.list_(pa.int64()))
        yield pa.record_batch(
            {"hash": hashes, **quantizer(unit_vectors), "cells": cells}
        )


def _explode_assignments(assignments: DataFrame) -> DataFrame:
    return (
        materialize(assignments, "cells")
        .withColumn("cell", F.explode("cells"))
        .drop("cells")
    )


def _find_candidate_groups(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return each cell's connected components of candidate pairs, with two or more ``members``."""

    def find_components(batches: Batches) -> Batches:
        cell = pa.concat_batches(list(batches))
        candidate_mask = candidate_pair_mask(cell, threshold)
        np.fill_diagonal(candidate_mask, False)
        roots = _breadth_first_parents(candidate_mask)
        while (roots != roots[roots]).any():
            roots = roots[roots]
        groups = pa.table({"root": roots, "hash": cell["hash"]}).group_by(
            "root", use_threads=False
        )
        members = groups.aggregate([("hash", "list")])["hash_list"]
        yield pa.record_batch({"members": members.combine_chunks()})

    groups = map_groups(sketches, ["cell"], find_components, "members array<bigint>")
    sorted_members = F.sort_array(F.array_distinct("members")).alias("members")
    return groups.filter(F.array_size("members") > 1).select(sorted_members)


def _merge_groups(groups: DataFrame, merge_key: Column, max_size: int) -> DataFrame:
    """Merge the few groups that share a ``merge_key``, unless the result exceeds ``max_size``."""
    overlapping = groups.groupBy(merge_key).agg(
        F.collect_set("members").alias("groups")
    )
    merged = F.sort_array(F.array_distinct(F.flatten("groups")))
    within_limit = F.array_size("united") <= max_size
    output_groups = F.when(within_limit, F.array("united")).otherwise(F.col("groups"))
    return overlapping.withColumn("united", merged).select(
        F.explode(output_groups).alias("members")
    )


def _compare_blocks(
    unit_vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block of ``rows`` with its approximate cosines and exact adjacency to ``columns``.

    Self-pairs are excluded.
    """
    min_cosine = min_cosine_for(threshold)
    vectors_f32 = unit_vectors.astype(np.float32)
    column_vectors = vectors_f32[columns].T
    for start in range(0, len(rows), _ROWS_PER_BLOCK):
        block = rows[start : start + _ROWS_PER_BLOCK]
        cosines = vectors_f32[block] @ column_vectors
        adjacency = cosines >= min_cosine + _SINGLE_PRECISION_ERROR
        borderline = adjacency != (cosines >= min_cosine - _SINGLE_PRECISION_ERROR)
        row = np.flatnonzero(borderline.any(axis=1))
        column = np.flatnonzero(borderline.any(axis=0))
        adjacency[np.ix_(row, column)] = (
            unit_vectors[block[row]] @ unit_vectors[columns[column]].T >= min_cosine
        )
        self_pairs = np.intersect1d(
            block, columns, assume_unique=True, return_indices=True
        )[1:]
        cosines[self_pairs], adjacency[self_pairs] = -np.inf, False
        yield block, cosines, adjacency


def _breadth_first_parents(adjacency: np.ndarray) -> np.ndarray:
    """Return each node's parent in a BFS forest of ``adjacency``. A root is its own parent."""
    parents = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = np.array([root] if unvisited[root] else [], np.int64)
        while len(frontier):
            unvisited[frontier] = False
            frontier_edges = adjacency[frontier] & unvisited
            reached = np.flatnonzero(frontier_edges.any(axis=0))
            parents[reached] = frontier[frontier_edges[:, reached].argmax(axis=0)]
            frontier = reached
    return parents


def _build_edge_batch(
    cell: pa.RecordBatch, rows: np.ndarray, neighbours: np.ndarray
) -> pa.RecordBatch:
    keys = cell["direction"]
    return pa.record_batch(
        {"direction": keys.take(rows), "neighbour": keys.take(neighbours)}
    )
