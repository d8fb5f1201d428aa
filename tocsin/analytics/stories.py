"""Cluster posts into stories and topics by title or by vector similarity.

Only points with a valid, non-zero vector are included. Points with equal vectors are deduplicated
on a ``direction`` key, so a headline with a billion copies costs no more to compare than one.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.hashing import digest
from tocsin.functions.labels import is_valid_label
from tocsin.functions.text import title_key
from tocsin.operators import kmeans
from tocsin.operators.components import connected_components
from tocsin.operators.directions import with_direction_keys
from tocsin.operators.joins import salted_lookup
from tocsin.operators.neighbours import (
    PartitioningConfig,
    partition_into_cells,
    nearest_neighbours,
    spanning_forest_edges,
)
from tocsin.operators.ranking import first_per_key, top_per_key
from tocsin.schemas import VECTOR_DIM
from tocsin.session import materialize, new_scratch_path

# Titles about the same event usually have at least this cosine similarity.
SAME_STORY_THRESHOLD = 0.8

_PROPAGATION_SCHEMA = (
    "direction binary, crisis_type string, from_point string, round_no int"
)


def cluster_reposts(posts: DataFrame) -> DataFrame:
    """Cluster posts connected by reposts and edits, and map each to its cluster's earliest post.

    Reposts share a title key; edits share a source and id.
    """
    title_hash = digest(F.concat(F.lit("title "), title_key()))
    has_post_key = F.col("source").isNotNull() & F.col("id").isNotNull()
    keyed_posts = posts.select(
        "record_id",
        "processing_time",
        title_hash.alias("title"),
        F.when(has_post_key, digest(F.to_json(F.array("source", "id")))).alias("post"),
    )
    # All reposts of a title map to one node, so only edits that change the title create edges.
    node_key = F.coalesce(
        "title", "post", F.col("record_id").cast("string").cast("binary")
    )
    keyed_posts = materialize(keyed_posts.withColumn("node", node_key), "family-keys")

    edited_posts = (
        keyed_posts.groupBy("post")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last_node"))
        .filter(F.col("hub") != F.col("last_node"))
    )
    edges = salted_lookup(keyed_posts, edited_posts, ["post"], "record_id").select(
        "node", "hub"
    )

    nodes = keyed_posts.groupBy("node").agg(
        F.min(F.struct("processing_time", "record_id")).alias("first"),
        F.count("*").alias("posts"),
        F.bool_or(F.col("title").isNotNull()).alias("titled"),
    )
    clusters = _with_component_totals(
        nodes,
        edges,
        origin_id=F.min("first")["record_id"],
        family_size=F.sum("posts"),
        family_titles=F.count_if("titled"),
    )
    members = keyed_posts.select("record_id", "node")
    return salted_lookup(members, clusters, ["node"], "record_id").drop("node")


def story_clusters(
    points: DataFrame,
    threshold: float = SAME_STORY_THRESHOLD,
    carving: PartitioningConfig = PartitioningConfig(),
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Assign each point a ``story_id`` and ``story_size`` by single-linkage clustering.

    Stories are never merged incorrectly, but a missed edge can split one into several clusters.
    """
    points = with_direction_keys(points.select("point_id", "vector"), dim)
    directions = _distinct_unit_vectors(
        points, first=F.min("point_id"), size=F.count("*")
    )
    cells = partition_into_cells(
        directions.select("direction", "vector"), carving, dim, threshold
    )
    stories = _with_component_totals(
        directions.select(F.col("direction").alias("node"), "first", "size"),
        spanning_forest_edges(cells, threshold, dim),
        story_id=F.min("first"),
        story_size=F.sum("size"),
    )
    members = points.select("point_id", F.col("direction").alias("node"))
    return salted_lookup(members, stories, ["node"], "point_id").drop("node")


def related_points(
    points: DataFrame,
    k: int = 5,
    threshold: float = SAME_STORY_THRESHOLD,
    carving: PartitioningConfig = PartitioningConfig(),
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Return up to ``k`` ranked neighbours per point with a ``score`` of at least ``threshold``."""
    points = with_direction_keys(points.select("point_id", "vector"), dim)
    # Ties are broken by smallest id, so only the first k + 1 points per direction can be returned.
    top_points = top_per_key(points, ["direction"], ["point_id"], k + 1)
    directions = _distinct_unit_vectors(top_points, ids=F.collect_list("point_id"))
    cells = partition_into_cells(
        directions.select("direction", "vector"), carving, dim, threshold
    )

    ids = directions.select(F.col("direction").alias("neighbour"), "ids")
    neighbours = nearest_neighbours(cells, k, threshold, dim=dim).join(ids, "neighbour")
    duplicates = directions.filter(F.array_size("ids") > 1).withColumn(
        "score", F.lit(1.0)
    )
    candidates = (
        neighbours.select("direction", "score", "ids")
        .unionByName(duplicates.select("direction", "score", "ids"))
        .select("direction", "score", F.explode("ids").alias("related_id"))
    )
    top_candidates = (
        top_per_key(candidates, ["direction"], [F.desc("score"), "related_id"], k + 1)
        .groupBy("direction")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "related_id", "score"))).alias(
                "best"
            )
        )
    )
    matched = salted_lookup(
        points.drop("vector"), top_candidates, ["direction"], "point_id"
    )
    without_self = F.filter(
        "best", lambda entry: entry["related_id"] != F.col("point_id")
    )
    return matched.select("point_id", F.posexplode(F.slice(without_self, 1, k))).select(
        "point_id", (F.col("pos") + 1).alias("rank"), "col.related_id", "col.score"
    )


def spread_labels(
    points: DataFrame,
    threshold: float = SAME_STORY_THRESHOLD,
    carving: PartitioningConfig = PartitioningConfig(),
    dim: int = VECTOR_DIM,
) -> DataFrame:
    """Propagate labels over the similarity graph to points that have no valid label.

    In the first round, a point takes the label of its most similar labelled point. In each later
    round, the remaining points take it from the most similar point labelled in the previous round,
    until no new points are reached. ``from_point`` is the source point and ``round_no`` the minimum
    number of hops from an original label. Both, and the label, are null for unreached points.
    """
    points = with_direction_keys(
        points.select("point_id", "crisis_type", "vector"), dim
    )
    # Represent each direction by its first labelled point, falling back to its first point.
    label = F.when(is_valid_label(), F.col("crisis_type")).alias("crisis_type")
    representative = F.min_by(
        F.struct("point_id", label), F.struct(~is_valid_label(), "point_id")
    )
    directions = _distinct_unit_vectors(
        points, speaker=representative, labelled=F.bool_or(is_valid_label())
    )
    representatives = directions.select("direction", "labelled", "vector", "speaker.*")
    cells = partition_into_cells(representatives, carving, dim, threshold)
    pending = materialize(cells.filter("NOT labelled"), "spread-cells")
    spark = points.sparkSession
    path = new_scratch_path(points.sparkSession, "spread-labels")

    def propagate(sources: DataFrame, members: DataFrame) -> DataFrame:
        """Assign each non-source member the label of its most similar source (``giving``)."""
        candidates = nearest_neighbours(members, 1, threshold, "giving", dim).join(
            sources.toDF("neighbour", "crisis_type", "from_point"), "neighbour"
        )
        best = first_per_key(candidates, ["direction"], [F.desc("score"), "from_point"])
        return best.select("direction", "crisis_type", "from_point")

    seed_labels = representatives.filter("labelled").select(
        "direction", "crisis_type", "point_id"
    )
    members = cells.select(
        "cell", "direction", "vector", F.col("labelled").alias("giving")
    )
    new_labels = propagate(seed_labels, members).union(seed_labels)
    for round_no in itertools.count(1):
        new_labels.write.parquet(f"{path}/round_no={round_no}")
        all_labels = spark.read.schema(_PROPAGATION_SCHEMA).parquet(path)
        frontier = all_labels.filter(F.col("round_no") == round_no)
        if frontier.isEmpty():
            break
        # Only cells reached in the previous round can propagate labels further.
        active_cells = pending.select("cell", "direction").join(
            frontier, "direction", "semi"
        )
        members = pending.join(active_cells, "cell", "semi").select(
            "cell", "direction", "vector"
        )
        members = members.join(
            all_labels.select("direction", "round_no"), "direction", "left"
        )
        members = members.filter(F.coalesce("round_no", F.lit(round_no)) == round_no)
        sources = frontier.join(
            representatives.select("direction", "point_id"), "direction"
        )
        new_labels = propagate(
            sources.select("direction", "crisis_type", "point_id"),
            members.withColumn("giving", F.col("round_no").isNotNull()),
        )

    unlabelled = points.filter(~is_valid_label()).select("point_id", "direction")
    return salted_lookup(
        unlabelled, all_labels, ["direction"], "point_id", "left"
    ).select("point_id", "crisis_type", "from_point", "round_no")


def topic_clusters(points: DataFrame, k: int = 20, dim: int = VECTOR_DIM) -> DataFrame:
    """Cluster points into ``k`` broad topics by running k-means on their vectors."""
    points = with_direction_keys(points.select("point_id", "vector"), dim)
    model = kmeans.fit_kmeans(points, k, dim)
    sizes = F.lit(model.sizes.tolist()).cast("array<bigint>")
    return kmeans.assign(points, model).select(
        "point_id",
        "cluster_no",
        "similarity",
        F.get(sizes, "cluster_no").alias("cluster_size"),
    )


def _distinct_unit_vectors(points: DataFrame, **aggregations: Column) -> DataFrame:
    agg_columns = (agg.alias(name) for name, agg in aggregations.items())
    directions = points.groupBy("direction").agg(
        F.first("vector").alias("vector"), *agg_columns
    )
    return materialize(directions, "distinct-directions")


def _with_component_totals(
    nodes: DataFrame, edges: DataFrame, **aggregations: Column
) -> DataFrame:
    """Compute ``aggregations`` per connected component and join them back to each ``node``."""
    assignments = nodes.join(connected_components(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    assignments = materialize(assignments, "component-members")
    totals = assignments.groupBy("component").agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    members = assignments.select("node", "component")
    return salted_lookup(members, totals, ["component"], "node").drop("component")
