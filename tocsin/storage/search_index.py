"""Persistent vector indexes that are reused across searches."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.batches import batch_udf
from tocsin.functions.vectors import (
    is_valid_nonzero_vector,
    top_k_indices,
    pack_vector,
    to_packed,
    to_unit_matrix,
    unpack_vector,
    vector_validation_error,
)
from tocsin.models.inference import Encoder, embed_titles
from tocsin.operators import kmeans
from tocsin.operators.directions import with_direction_keys
from tocsin.operators.ranking import top_per_key
from tocsin.operators.similarity import vector_top_k
from tocsin.schemas import VECTOR_DIM
from tocsin.session import materialize_with_count, run_concurrently
from tocsin.storage.collection import WRITE_ORDER, judge_writes, rejected_writes
from tocsin.storage.files import Folder
from tocsin.storage.table import Table

_SETTINGS_FILE = "_settings.json"
_DISPLAY_SCHEMA = "title string, crisis_type string, url string"
_ENTRY_SCHEMA = f"""
    list_no int, point_id string, vector binary, {_DISPLAY_SCHEMA}, sent_at timestamp, upsert_id bigint"""


class TitleIndex:
    """Title embeddings of the stored posts, with the columns displayed in search results.

    Ties are broken by the smaller id, so only the first ``hits`` posts with the same title can be
    returned, and only those are embedded. Reopening an index with a different encoder or ``hits``
    raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoder: Encoder,
        hits: int = 5,
        dim: int = VECTOR_DIM,
    ):
        self.encoder = encoder
        self.hits = hits
        self.dim = dim
        self.table = Table(
            spark, path, f"record_id bigint, {_DISPLAY_SCHEMA}, vector binary"
        )
        settings = {"encoder": encoder.name, "hits": hits}
        if not (self.table.folder / _SETTINGS_FILE).exists():
            self.table.folder.write_json(_SETTINGS_FILE, settings)
        for name, stored_value in self.table.folder.read_json(_SETTINGS_FILE).items():
            if stored_value != settings[name]:
                raise ValueError(
                    f"The index's {name} is {stored_value!r}, not {settings[name]!r}"
                )

    def add(self, posts: DataFrame) -> None:
        """Embed and store the first ``hits`` posts per title, skipping those already indexed."""
        candidates = top_per_key(posts, ["title"], ["record_id"], self.hits)
        new_posts = candidates.join(
            self.table.read().select("record_id"), "record_id", "left_anti"
        )
        embedded_posts = embed_titles(new_posts, self.encoder)
        self.table.write(
            embedded_posts.withColumn("vector", pack_vector("vector", self.dim))
        )

    def read(self) -> DataFrame:
        """Return the indexed posts with packed vectors, for top-k searches with ``k <= hits``."""
        return self.table.read()


class ClusteredIndex:
    """An inverted file (IVF) index with one list of points per centroid.

    There are ``8 * cbrt(points)`` lists, of which a query probes ``2 * sqrt(lists)``. The fraction
    of the collection scanned per query therefore shrinks as the collection grows, while the
    broadcast centroids take only 100 MB for 64 billion points.
    """

    def __init__(self, spark: SparkSession, path: str, dim: int = VECTOR_DIM):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.dim = dim
        self.rejected = rejected_writes(spark, f"{path}/rejected")
        self._built = self.folder / "index"
        self.entries = self._entries(self._built)

    def is_built(self) -> bool:
        return self._built.exists()

    def build(self, points: DataFrame) -> None:
        """Fit centroids on the valid, nonzero vectors and store those points by inverted list.

        An index can be built only once.
        """
        if self.is_built():
            raise FileExistsError(f"There is an index in {self.folder.path} already")
        points = points.select("point_id", "vector", "title", "crisis_type", "url")
        points = with_direction_keys(points, self.dim)
        num_points = points.count()
        seeds = kmeans.sample_directions(
            points, num_points, math.ceil(8 * math.cbrt(num_points)), self.dim
        )
        initial_clustering, _ = kmeans.update_clusters(points, seeds)
        # Points keep their assignments from the last k-means iteration, so no list is empty.
        clustering, _ = kmeans.update_clusters(points, initial_clustering.centres)

        assigned_points = kmeans.assign(points, clustering).withColumns(
            {
                "list_no": F.col("cluster_no"),
                **{name: F.lit(None) for name in WRITE_ORDER},
            }
        )
        packed_centroids = to_packed(
            clustering.centres if num_points else np.ones((1, self.dim))
        )
        centroid_data = {
            "list_no": np.arange(len(packed_centroids)),
            "centre": packed_centroids,
        }
        centroids = self.spark.createDataFrame(pa.table(centroid_data)).coalesce(1)
        staging_dir = self.folder.draft()
        run_concurrently(
            self.spark,
            lambda: self._entries(staging_dir).write(
                _partition_by_list(assigned_points)
            ),
            lambda: centroids.write.parquet(f"{staging_dir.path}/centres"),
        )
        staging_dir.publish_as(self._built)

    def apply_log(self, writes: DataFrame, token: str | None = None) -> None:
        """Upsert logged writes into their nearest lists, following ``Collection.apply_log`` rules.

        Centroids and other entries are unchanged. A point upserted with a zero vector belongs to
        no list, so searches no longer return it.
        """
        latest_writes, invalid_writes = judge_writes(writes, self.dim)
        run_concurrently(
            self.spark,
            lambda: self.rejected.write(invalid_writes, token),
            lambda: self._write(latest_writes, token),
        )

    def catch_up(self, points: DataFrame) -> None:
        """Upsert the valid ``points`` that are new or changed, versioned with the current time."""
        content_hash = F.xxhash64("vector", "title", "crisis_type", "url").alias(
            "content"
        )
        valid_points = points.filter(
            vector_validation_error("vector", self.dim).isNull()
        ).select("*", content_hash)
        changed_points = valid_points.join(
            self.read().select("point_id", content_hash),
            ["point_id", "content"],
            "anti",
        )
        changed_points, num_changed = materialize_with_count(
            changed_points, "changed-points"
        )
        if num_changed:
            version_cols = {"sent_at": F.current_timestamp(), "upsert_id": F.lit(None)}
            self._write(changed_points.withColumns(version_cols))

    def read(self) -> DataFrame:
        """Return the latest version of each indexed point."""
        return self.entries.read().withColumn(
            "vector", unpack_vector("vector", self.dim)
        )

    def search(
        self, queries: DataFrame, k: int = 5, probes: int | None = None
    ) -> DataFrame:
        """Return the top ``k`` points from each query's ``probes`` nearest lists.

        Scores are exact. A query with a zero vector has no nearest list and returns no rows.
        """
        points = self.entries.read().drop(*WRITE_ORDER)
        centroids = self._centres()
        if self.entries.next_commit() > 1:
            # Upserts may have emptied a list; exclude empty lists so they do not waste a probe.
            centroids = centroids.join(points.select("list_no").distinct(), "list_no")
        valid_queries = queries.filter(
            is_valid_nonzero_vector("query_vector", self.dim)
        )
        routed_queries = valid_queries.withColumn(
            "lists", self._nearest_lists("query_vector", centroids, probes, k)
        )
        # Collects at most one id per list. Filtering on the ids lets the scan skip unprobed lists.
        probed_list_ids = (
            routed_queries.select(F.explode("lists"))
            .distinct()
            .toArrow()
            .column(0)
            .to_pylist()
        )
        points = points.filter(
            f"list_no IN ({', '.join(map(str, probed_list_ids)) or 'NULL'})"
        )
        return vector_top_k(points, routed_queries, k, dim=self.dim).drop("list_no")

    def _write(self, points: DataFrame, token: str | None = None) -> None:
        nearest_list = self._nearest_lists("vector", self._centres(), 1)[0]
        assigned_points = points.withColumn(
            "list_no", F.when(is_valid_nonzero_vector("vector", self.dim), nearest_list)
        )
        packed_points = assigned_points.withColumn(
            "vector", pack_vector("vector", self.dim)
        )
        self.entries.write(_partition_by_list(packed_points), token)

    def _entries(self, folder: Folder) -> Table:
        path = f"{folder.path}/lists"
        return Table(
            self.spark,
            path,
            _ENTRY_SCHEMA,
            key=["point_id"],
            version=WRITE_ORDER,
            wide_rows=True,
        )

    def _centres(self) -> DataFrame:
        reader = self.spark.read.schema("list_no bigint, centre binary")
        return reader.parquet(f"{self._built.path}/centres")

    def _nearest_lists(
        self,
        vector_col: str,
        centroids: DataFrame,
        num_lists: int | None,
        min_lists: int = 1,
    ) -> Column:
        centroid_table = centroids.toArrow().sort_by("list_no")
        if not len(centroid_table):
            return F.array().cast("array<int>")
        centroid_data = centroid_table["list_no"].to_numpy(), to_unit_matrix(
            centroid_table["centre"], self.dim
        )
        broadcast_centroids = self.spark.sparkContext.broadcast(centroid_data)
        num_lists = max(
            min_lists, num_lists or math.ceil(2 * math.sqrt(len(centroid_table)))
        )

        @batch_udf("array<int>")
        def nearest_lists(vectors: pa.Array) -> pa.Array:
            list_ids, unit_centroids = broadcast_centroids.value
            similarities = (
                to_unit_matrix(vectors, unit_centroids.shape[1]) @ unit_centroids.T
            )
            return pa.array(
                list_ids[top_k_indices(similarities, num_lists)].tolist(),
                pa.list_(pa.int32()),
            )

        return nearest_lists(vector_col)


def _partition_by_list(entries: DataFrame) -> DataFrame:
    return entries.hint("rebalance", "list_no").sortWithinPartitions("list_no")
