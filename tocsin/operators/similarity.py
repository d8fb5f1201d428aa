"""Cosine similarity search of a table of query vectors against a table of points.

Points are scored within their partitions, one Arrow batch at a time, and tasks emit only hits. Up
to ``MAX_BROADCAST_QUERIES`` queries are broadcast, so the points are not shuffled. Above that, both
sides are split into blocks of bounded size, and each pair of blocks is scored as one tile.

``points`` has a ``vector`` column; any other columns are passed through to each hit. ``queries``
has ``query_id`` and ``query_vector``. Vectors that are not ``dim`` finite values are skipped, and a
zero vector scores 0. Each hit has the exact ``cosine`` and the rounded ``score`` used for ranking.

The search is exact, unless the points have a ``list_no`` and the queries a ``lists`` array, in
which case each query probes only the points in those inverted lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tocsin.functions.batches import Batches, map_batches, map_groups
from tocsin.functions.vectors import (
    SIMILARITY_SCALE,
    top_k_indices,
    min_cosine_for,
    quantize_similarity,
    to_matrix,
    unit_rows,
)
from tocsin.operators.ranking import top_per_key
from tocsin.schemas import VECTOR_DIM

MAX_BROADCAST_QUERIES = 20_000
QUERIES_PER_TILE = 8_192
POINTS_PER_TILE = 16_384

# Queries per matrix multiplication, which bounds the memory used by a batch's score matrix.
_QUERIES_PER_BLOCK = 256


def similarity_join(
    points: DataFrame,
    queries: DataFrame,
    threshold: float,
    point_key: str = "point_id",
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Return all query-point pairs with a ``score`` of at least ``threshold``."""
    return _search_points(points, queries, _Scorer(dim, point_key, threshold=threshold))


def vector_top_k(
    points: DataFrame,
    queries: DataFrame,
    k: int = 5,
    point_key: str = "point_id",
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Return the top ``k`` points per query with their ``rank``; ties by smaller ``point_key``."""
    candidates = _search_points(points, queries, _Scorer(dim, point_key, count=k))
    return top_per_key(candidates, ["query_id"], hit_sort_order(point_key), k)


def hit_sort_order(point_key: str = "point_id") -> list[Column]:
    """Return the sort order for a query's hits: score descending, then key ascending."""
    return [F.desc("score"), F.asc(point_key)]


@dataclass(frozen=True)
class _QueryBlock:
    """A bounded set of queries held in a task's memory."""

    ids: pa.Array
    units: np.ndarray
    rows_by_list: dict[int, np.ndarray] | None

    @classmethod
    def from_arrow(cls, table: pa.Table, dim: int) -> _QueryBlock:
        valid_rows, matrix = to_matrix(table["query_vector"], dim)
        table = table.drop_columns("query_vector").take(valid_rows)
        rows_by_list = None
        if "lists" in table.column_names:
            lists = table["lists"].combine_chunks()
            probes = pa.table(
                {"list": lists.flatten(), "row": pc.list_parent_indices(lists)}
            )
            grouped = probes.group_by("list").aggregate([("row", "list")]).to_pydict()
            rows_by_list = dict(
                zip(grouped["list"], map(np.array, grouped["row_list"]))
            )
        return cls(table["query_id"].combine_chunks(), unit_rows(matrix), rows_by_list)

    def meetings(
        self, points: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of query row indices, each with the ``points`` rows to score against."""
        if self.rows_by_list is None:
            groups = [(np.arange(len(self.ids)), np.arange(len(points)))]
        else:
            list_ids = points["list_no"].to_numpy()
            probed = self.rows_by_list.keys() & set(np.unique(list_ids).tolist())
            groups = [
                (self.rows_by_list[i], np.flatnonzero(list_ids == i)) for i in probed
            ]
        for query_rows, point_rows in groups:
            for start in range(0, len(query_rows), _QUERIES_PER_BLOCK):
                yield query_rows[start : start + _QUERIES_PER_BLOCK], point_rows


@dataclass(frozen=True)
class _Scorer:
    """Scores a batch, keeping hits at or above ``threshold`` or the top ``count`` per query."""

    dim: int
    point_key: str
    threshold: float | None = None
    count: int | None = None

    def hits(self, points: pa.RecordBatch, queries: _QueryBlock) -> Batches:
        valid_rows, matrix = to_matrix(points["vector"], self.dim)
        if not len(valid_rows):
            return
        unit_vectors = unit_rows(matrix)
        points = points.drop_columns("vector").take(valid_rows)
        key_ranks = (
            pc.rank(points[self.point_key], tiebreaker="first")
            .to_numpy()
            .astype(np.int64)
        )
        for query_rows, point_rows in queries.meetings(points):
            point_vectors = (
                unit_vectors
                if len(point_rows) == len(unit_vectors)
                else unit_vectors[point_rows]
            )
            cosines = queries.units[query_rows] @ point_vectors.T
            query_idx, point_idx = self._select(cosines, key_ranks[point_rows])
            hit_cosines = cosines[query_idx, point_idx]
            yield (
                points.take(point_rows[point_idx])
                .append_column("query_id", queries.ids.take(query_rows[query_idx]))
                .append_column("cosine", pa.array(hit_cosines))
                .append_column(
                    "score",
                    pa.array(quantize_similarity(hit_cosines) / SIMILARITY_SCALE),
                )
            )

    def _select(
        self, cosines: np.ndarray, key_ranks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        if self.count is None:
            return np.nonzero(cosines >= min_cosine_for(self.threshold))
        # Pack the key rank into the low bits so ties break the same way as in the final ranking.
        top_k = top_k_indices(
            (quantize_similarity(cosines) << 32) - key_ranks, self.count
        )
        return np.repeat(np.arange(len(top_k)), top_k.shape[1]), top_k.ravel()


def _search_points(points: DataFrame, queries: DataFrame, scorer: _Scorer) -> DataFrame:
    routing_cols = ["lists"] if "lists" in queries.columns else []
    queries = queries.select("query_id", "query_vector", *routing_cols).filter(
        F.array_size("query_vector") == scorer.dim
    )
    hit_fields = [
        queries.schema["query_id"],
        StructField("cosine", DoubleType()),
        StructField("score", DoubleType()),
    ]
    schema = StructType([*points.drop("vector").schema, *hit_fields]).toNullable()

    collected_queries = queries.limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    if len(collected_queries) > MAX_BROADCAST_QUERIES:
        return _search_in_tiles(points, queries, scorer, schema)
    broadcast_queries = points.sparkSession.sparkContext.broadcast(collected_queries)

    def search_partition(batches: Batches) -> Batches:
        all_queries = _QueryBlock.from_arrow(broadcast_queries.value, scorer.dim)
        for batch in batches:
            yield from scorer.hits(batch, all_queries)

    return map_batches(points, search_partition, schema)


def _search_in_tiles(
    points: DataFrame, queries: DataFrame, scorer: _Scorer, schema: StructType
) -> DataFrame:
    """Score every point block against every query block of the same inverted list."""
    point_columns = points.columns
    has_lists = "lists" in queries.columns
    points = points.withColumn("tile_list", F.col("list_no") if has_lists else F.lit(0))
    queries = queries.select(
        "query_id",
        "query_vector",
        (F.explode("lists") if has_lists else F.lit(0)).alias("tile_list"),
    )

    def count_blocks(df: DataFrame, block_size: int, count_col: str) -> DataFrame:
        return df.groupBy("tile_list").agg(
            F.ceil(F.count("*") / block_size).alias(count_col)
        )

    def hash_to_block(key: str, count_col: str) -> Column:
        return F.pmod(F.xxhash64(key), count_col)

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def search_tile(batches: Batches) -> Batches:
        # Rows from one side are null in the other side's vector column, so that side skips them.
        tile = pa.Table.from_batches(list(batches))
        tile_queries = _QueryBlock.from_arrow(
            tile.select(["query_id", "query_vector"]), scorer.dim
        )
        for batch in tile.select(point_columns).to_batches():
            yield from scorer.hits(batch, tile_queries)

    # One row per list: a single row for an exact search, a few thousand for the largest index.
    block_counts = F.broadcast(
        count_blocks(points, POINTS_PER_TILE, "point_blocks").join(
            count_blocks(queries, QUERIES_PER_TILE, "query_blocks"), "tile_list"
        )
    )
    tiled_points = points.join(block_counts, "tile_list").withColumns(
        {
            "point_block": hash_to_block(scorer.point_key, "point_blocks"),
            "query_block": explode_blocks("query_blocks"),
        }
    )
    tiled_queries = queries.join(block_counts, "tile_list").withColumns(
        {
            "point_block": explode_blocks("point_blocks"),
            "query_block": hash_to_block("query_id", "query_blocks"),
        }
    )
    tiled = tiled_points.unionByName(tiled_queries, allowMissingColumns=True)
    return map_groups(
        tiled, ["tile_list", "point_block", "query_block"], search_tile, schema
    )
