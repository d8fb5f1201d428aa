"""Exact connected components for graphs with arbitrarily long paths and high-degree nodes.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): each node is relabelled as the node with the lowest hash among itself
and its neighbours. Each iteration removes a constant fraction of the nodes, so the number of
iterations is logarithmic. On alternate iterations a node may not keep its own label, which merges
all the leaves of a hub at once. Contraction continues until no edges remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.operators.joins import lookup
from tocsin.session import materialize_with_count

_NODE_ID_BYTES = 64
_ROWS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another in two-column ``edges``.

    Node IDs are numbers or digests. A component's ID is the ID of one of its nodes, so a node
    missing from the result can use its own ID as its component.
    """
    edges, edge_count = materialize_with_count(
        _normalize_edges(edges), "component-links"
    )
    components = edges.toDF("node", "component").limit(0)
    component_count = 0
    label_history = []
    while edge_count:
        labels = _limit_partitions(
            _min_neighbour_labels(edges, len(label_history)), edge_count
        )
        labels, label_count = materialize_with_count(labels, "component-names")
        label_history.append((labels, label_count))
        for _ in ("one end", "the other end"):
            edges = lookup(
                edges, labels, ["node"], "other", label_count * _NODE_ID_BYTES
            )
            edges = edges.select("other", "component").toDF("node", "other")
        edges, edge_count = materialize_with_count(
            _limit_partitions(_normalize_edges(edges), edge_count), "component-links"
        )

    if label_history:
        components, component_count = label_history.pop()
    for labels, _ in reversed(label_history):
        final_labels = components.toDF("component", "final")
        resolved = lookup(
            labels,
            final_labels,
            ["component"],
            "node",
            component_count * _NODE_ID_BYTES,
            "left",
        )
        resolved = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
        components, component_count = materialize_with_count(resolved, "components")
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return (
        edges.toDF("node", "other")
        .filter("node != other")
        .select(*endpoints)
        .distinct()
    )


def _limit_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce so that the small final iterations do not launch a task per shuffle partition."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, max_rows // _ROWS_PER_TASK))


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(iteration)).alias("lot"),
            F.col(node_col).alias("name"),
        )

    def build_candidate(node_col: str, neighbour_col: str) -> Column:
        min_key = (
            F.least(build_sort_key(node_col), build_sort_key(neighbour_col))
            if iteration % 2
            else build_sort_key(neighbour_col)
        )
        return F.struct(F.col(node_col).alias("node"), min_key.alias("lowest"))

    candidates = edges.select(
        F.inline(
            F.array(build_candidate("node", "other"), build_candidate("other", "node"))
        )
    )
    return candidates.groupBy("node").agg(F.min("lowest")["name"].alias("component"))
