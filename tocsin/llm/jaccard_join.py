"""Near-duplicate clustering with an exact, size-aware Jaccard similarity join on word shingles.

The join uses prefix filtering: with each set's shingles sorted from rare to common, two sets that
meet the threshold share at least ``c`` shingles in their prefixes. Candidate generation follows
Deng, Tao and Li ("Overlap set similarity joins with theoretical guarantees", 2018):

- A small set (below the size boundary) enumerates the ``c``-subsets of its prefix. Two small sets
  are candidates if they share a subset.
- A large set scans the posting list of each shingle in its prefix and counts co-occurring sets.
- The size boundary is chosen to minimize the combined estimated cost of both strategies.

Identical sets are deduplicated first, and candidates are verified on their full sets. A posting
list too long for pairwise expansion is handled as a hot list ("crowd" in column names). Its members
are compared with a leader, the member with the most common prefix shingles. Only those that do not
match the leader are compared with all the others, in bounded-size tiles that emit no more edges
than they have members. The components are therefore exact without materializing all pairs of a
cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, map_groups
from tocsin.llm.arrays import (
    to_list_array,
    list_view,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tocsin.llm.documents import KEY_FIELD, filter_kept_rows
from tocsin.llm.shingle_ranks import RANKS_PER_DOUBLING, map_ranked_sets
from tocsin.operators.components import connected_components
from tocsin.operators.joins import broadcast_if_small, lookup, salted_lookup
from tocsin.session import materialize, materialize_with_count

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Longer posting lists are handled as hot lists instead of being expanded into all pairs.
MAX_PAIRED_LIST = 16

# Approximate number of shingles on each side of a tile, including a fixed overhead per set.
TILE_SHINGLES = 250_000
_SET_OVERHEAD = 200
_TILE_COLUMNS = 2_048
_ROW_BYTES = 64

_SETS_SCHEMA = f"""{KEY_FIELD}, size bigint, digest binary, shingles array<bigint>, prefix array<bigint>,
            shared bigint, typicality float, scan_cost float"""

# DuckDB reference query for ``jaccard_components(docs, 4, 0.85)``. Assumes unique ids.
SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT doc_id, unnest(list_distinct(list_transform(
        range(greatest(len(words) - 3, least(len(words), 1))),
        lambda place: array_to_string(words[place + 1 : place + 4], ' ')))) AS shingle
    FROM words),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


@dataclass(frozen=True)
class _JoinCriterion:
    """The similarity threshold (a fraction, to avoid rounding errors) and the subset size."""

    threshold: Fraction
    subset_size: int

    def reached(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Check whether the Jaccard similarity meets the threshold, for columns or arrays."""
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def describe(
        self,
        keys: pa.Array,
        shingles: np.ndarray,
        ranks: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.RecordBatch:
        """Build one row per set. A set with too few shared shingles to match keeps only counts."""
        sizes = np.diff(offsets)
        shared_counts = np.diff(lengths_to_offsets(ranks > 0)[offsets])
        min_overlaps = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        is_matchable = (shared_counts >= min_overlaps) & (sizes > 0)
        digests = [None] * len(sizes)
        prefixes = [shingles[:0]] * len(sizes)
        mean_prefix_rank, scan_cost = np.zeros((2, len(sizes)), np.float32)
        for row in np.flatnonzero(is_matchable):
            row_slice = slice(offsets[row], offsets[row + 1])
            prefix_idx = np.argsort(ranks[row_slice], kind="stable")
            prefix_idx = (
                offsets[row]
                + prefix_idx[: sizes[row] - min_overlaps[row] + self.subset_size]
            )
            mean_prefix_rank[row] = ranks[prefix_idx].mean()
            prefix_idx = prefix_idx[ranks[prefix_idx] > 0]
            list_lengths = np.exp2(ranks[prefix_idx] / RANKS_PER_DOUBLING)
            scan_cost[row] = np.where(
                list_lengths > MAX_PAIRED_LIST, 1, list_lengths
            ).sum()
            digests[row] = hashlib.sha256(shingles[row_slice]).digest()[:16]
            prefixes[row] = shingles[prefix_idx]
        shingle_values = shingles[np.repeat(is_matchable, sizes)].view(np.int64)
        prefix_values = np.concatenate(prefixes).view(np.int64)
        return pa.record_batch(
            {
                "key": keys,
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": to_list_array(
                    shingle_values, lengths_to_offsets(sizes * is_matchable)
                ),
                "prefix": to_list_array(
                    prefix_values, lengths_to_offsets(list(map(len, prefixes)))
                ),
                "shared": shared_counts,
                "typicality": mean_prefix_rank,
                "scan_cost": scan_cost,
            }
        )

    def span_tile(self, batches: Batches) -> Batches:
        """Yield a spanning forest of the matches between a tile's probe and target sides."""
        tile = pa.concat_batches(list(batches))
        is_probe = tile["asking"].to_numpy(zero_copy_only=False)
        sizes = np.diff(list_view(tile["shingles"])[1])
        overlaps = _intersection_sizes(
            tile["shingles"].filter(is_probe), tile["shingles"].filter(~is_probe)
        )
        is_match = self.reached(overlaps, sizes[is_probe, None], sizes[~is_probe])

        nodes, labels = np.unique(tile["stands_for"].to_numpy(), return_inverse=True)
        target_rows, edges = np.flatnonzero(~is_probe), []
        for row, match_mask in zip(np.flatnonzero(is_probe), is_match):
            merged_labels = np.setdiff1d(labels[target_rows[match_mask]], labels[row])
            edges += ((nodes[labels[row]], nodes[label]) for label in merged_labels)
            labels[np.isin(labels, merged_labels)] = labels[row]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"node": src, "other": dst})


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    subset_size: int = 2,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, key)`` for every row.

    Each document is represented by its set of ``width``-word shingles, compared by 64-bit hash.
    Words are split on ASCII whitespace, and only A-Z is lowercased. A shorter document forms a
    single shingle; one with no words or null text has an empty set and matches nothing. Two
    documents match if their Jaccard similarity is at least ``threshold``.

    ``component_id`` is the smallest id in the connected component, or null if it has no ids.
    Exactly one row with that id is marked ``kept``. Sets with at least ``boundary`` shingles are
    treated as large; by default the boundary is chosen by estimated cost. Neither ``boundary`` nor
    ``subset_size`` affects the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    min_overlap = (
        math.ceil(exact_threshold / (1 - exact_threshold))
        if exact_threshold < 1
        else subset_size
    )
    criterion = _JoinCriterion(exact_threshold, min(subset_size, min_overlap))

    sets = map_ranked_sets(docs, width, criterion.describe, _SETS_SCHEMA)
    sets = materialize(
        sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )
    matchable_sets = sets.filter("digest IS NOT NULL")
    sort_key = F.struct(F.isnull("key.doc_id").alias("nameless"), "key.doc_id", "node")
    digest_groups = matchable_sets.groupBy("digest").agg(
        F.min("node").alias("node"), F.min(sort_key).alias("first")
    )
    digest_groups, count = materialize_with_count(digest_groups, "equal-sets")
    distinct_sets = matchable_sets.join(
        broadcast_if_small(digest_groups, count * _ROW_BYTES), "node", "semi"
    )
    if boundary is None:
        boundary = choose_size_boundary(distinct_sets, criterion.subset_size)
    edges = _find_edges(
        matchable_sets, _build_postings(distinct_sets, criterion, boundary), criterion
    )

    assignments = digest_groups.join(connected_components(edges), "node", "left")
    assignments = assignments.withColumn("component", F.coalesce("component", "node"))
    representatives = assignments.groupBy("component").agg(
        F.min("first").alias("first")
    )
    digest_lookup = lookup(
        assignments.drop("first"),
        representatives,
        ["component"],
        "node",
        count * _ROW_BYTES,
    )
    digest_lookup = digest_lookup.select("digest", "first")
    result = lookup(
        matchable_sets, digest_lookup, ["digest"], "node", 2 * count * _ROW_BYTES
    )
    result = result.unionByName(
        sets.filter("digest IS NULL").withColumn("first", sort_key)
    )
    return result.select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("node") == F.col("first.node")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``jaccard_components`` component, preserving all columns."""
    keep_flags = jaccard_components(docs, width, threshold).select("key", "kept")
    return filter_kept_rows(docs, materialize(keep_flags, "near-copy-verdicts"))


def choose_size_boundary(sets: DataFrame, subset_size: int) -> int:
    """Return the lowest-cost boundary between small and large sets, in log2 steps of 0.25.

    A small set's cost is its number of prefix subsets; a large set's is the postings it scans.
    """
    n_subsets = math.prod((F.size("prefix") - i) / (i + 1) for i in range(subset_size))
    size_buckets = sets.groupBy(F.floor(4 * F.log2("size"))).agg(
        F.max("size").alias("top"), F.sum(n_subsets - F.col("scan_cost")).alias("extra")
    )
    sorted_buckets = sorted(size_buckets.select("top", "extra").collect())
    extra_costs = np.cumsum([0, *(extra_cost for _, extra_cost in sorted_buckets)])
    return [0, *(max_size + 1 for max_size, _ in sorted_buckets)][extra_costs.argmin()]


def _build_postings(
    sets: DataFrame, criterion: _JoinCriterion, boundary: int
) -> DataFrame:
    """Build the inverted index: one posting per subset of a small set and per scanned shingle.

    ``room`` is an upper bound on the overlap with a set first encountered in this posting list.
    ``votes`` is the number of shared shingles that a co-occurrence in the list guarantees.
    """
    subset_size = criterion.subset_size
    sets = sets.select("node", "size", "shared", "typicality", "prefix")

    def select_postings(
        df: DataFrame, list_key: Column, max_overlap: Column, votes: Column
    ) -> DataFrame:
        posting_cols = (
            list_key.alias("list"),
            F.least(max_overlap, "shared").alias("room"),
            votes.alias("votes"),
        )
        return df.select("node", "size", "typicality", *posting_cols)

    small_sets = sets.filter(F.col("size") < boundary)
    small_sets = small_sets.select("*", F.posexplode("prefix").alias("place", "subset"))
    small_sets = small_sets.withColumn("last", F.col("place"))
    for _ in range(subset_size - 1):
        remaining = F.slice("prefix", F.col("last") + 2, F.size("prefix"))
        small_sets = small_sets.select(
            "*", F.posexplode(remaining).alias("step", "shingle")
        )
        small_sets = small_sets.withColumns(
            {
                "subset": F.xxhash64("subset", "shingle"),
                "last": F.expr("last + step + 1"),
            }
        ).drop("step", "shingle")

    # Small sets that could match a large set are indexed by shingle too, but do not scan the lists.
    indexed_sets = sets.filter(
        F.col("size") >= math.ceil(boundary * criterion.threshold)
    )
    indexed_sets = indexed_sets.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    )
    max_overlap = F.expr("shared - place")
    is_large = (F.col("size") >= boundary).cast("int")
    subset_postings = select_postings(
        small_sets, F.xxhash64("subset"), max_overlap, F.lit(subset_size)
    )
    return subset_postings.union(
        select_postings(
            indexed_sets, F.col("shingle"), max_overlap + subset_size - 1, is_large
        )
    )


def _find_edges(
    sets: DataFrame, postings: DataFrame, criterion: _JoinCriterion
) -> DataFrame:
    """Return enough edges to connect each component, without listing every matching pair."""
    hot_lists = postings.groupBy("list").agg(
        F.count("*").alias("length"),
        F.min("size").alias("smallest"),
        F.max_by("node", F.struct("typicality", "node")).alias("other"),
    )
    hot_lists = hot_lists.filter(F.col("length") > MAX_PAIRED_LIST)
    hot_lists, count = materialize_with_count(hot_lists, "long-lists")
    leader_pairs = lookup(postings, hot_lists, ["list"], "node", count * _ROW_BYTES)
    leader_pairs = leader_pairs.filter(
        criterion.reached(F.col("room"), F.col("size"), F.col("smallest"))
    )
    leader_pairs = leader_pairs.filter("node != other").select(
        "node", "other", F.lit(True).alias("in_crowd")
    )

    short_lists = postings.join(
        broadcast_if_small(hot_lists, count * _ROW_BYTES), "list", "anti"
    )
    pairs = (
        _find_candidate_pairs(short_lists, criterion)
        .withColumn("in_crowd", F.lit(False))
        .union(leader_pairs)
    )
    pairs = pairs.groupBy("node", "other").agg(F.max("in_crowd").alias("in_crowd"))
    pairs, count = materialize_with_count(pairs, "candidate-pairs")

    candidate_nodes = pairs.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    sets = sets.select("node", "shingles")
    sets = sets.join(
        broadcast_if_small(candidate_nodes, 2 * count * _ROW_BYTES), "node", "semi"
    )
    joined = salted_lookup(
        pairs.join(sets, "node"), sets.toDF("other", "theirs"), ["other"], "node"
    )
    joined = joined.withColumn(
        "overlap", F.size(F.array_intersect("shingles", "theirs")).cast("long")
    )
    is_match = criterion.reached(
        F.col("overlap"), F.size("shingles").cast("long"), F.size("theirs")
    )
    checked_pairs = materialize(
        joined.select(*pairs.columns, is_match.alias("linked")), "judged-pairs"
    )

    edges = checked_pairs.filter("linked").select("node", "other")
    if checked_pairs.filter("in_crowd AND NOT linked").isEmpty():
        return edges
    return edges.union(
        _find_unmatched_member_edges(sets, checked_pairs.filter("in_crowd"), criterion)
    )


def _find_candidate_pairs(
    short_lists: DataFrame, criterion: _JoinCriterion
) -> DataFrame:
    """Return the pairs that share a subset or co-occur in enough scanned posting lists."""
    entries = F.collect_list(F.struct("node", "size", "room", "votes")).alias("entries")
    posting_lists = short_lists.groupBy("list").agg(entries).filter("size(entries) > 1")
    remaining = F.slice("entries", F.col("place") + 2, MAX_PAIRED_LIST)
    pairs = posting_lists.select("entries", F.posexplode("entries").alias("place", "a"))
    pairs = pairs.select("a", F.explode(remaining).alias("b"))
    can_match = criterion.reached(
        F.least("a.room", "b.room"), F.col("a.size"), F.col("b.size")
    )
    pair_key = F.least("a.node", "b.node").alias("node"), F.greatest(
        "a.node", "b.node"
    ).alias("other")
    votes = F.sum(F.greatest("a.votes", "b.votes")).alias("votes")
    pair_votes = pairs.filter(can_match).groupBy(*pair_key).agg(votes)
    return pair_votes.filter(F.col("votes") >= criterion.subset_size).drop("votes")


def _find_unmatched_member_edges(
    sets: DataFrame, members: DataFrame, criterion: _JoinCriterion
) -> DataFrame:
    """Compare hot-list members that do not match their leader with the leader's other members."""
    members = members.withColumnRenamed("other", "leader").join(sets, "node")
    tile_fraction = (F.size("shingles") + _SET_OVERHEAD) / TILE_SHINGLES
    grids = members.groupBy("leader").agg(
        F.ceil(F.sum(F.when(~F.col("linked"), tile_fraction))).alias("rows"),
        F.ceil(F.sum(tile_fraction)).alias("columns"),
    )
    grids, count = materialize_with_count(grids.filter("rows > 0"), "crowd-grids")
    members = lookup(members, grids, ["leader"], "node", count * _ROW_BYTES)

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return df.select(
            "leader",
            F.pmod(F.xxhash64("node"), hash_axis).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)).alias(
                replicate_axis
            ),
            F.lit(hash_axis == "rows").alias("asking"),
            F.expr("if(linked, leader, node)").alias("stands_for"),
            "shingles",
        )

    probe_side = assign_tiles(members.filter("NOT linked"), "rows", "columns")
    tiles = probe_side.unionByName(assign_tiles(members, "columns", "rows"))
    tile_keys = ["leader", "rows", "columns"]
    return map_groups(
        tiles, tile_keys, criterion.span_tile, "node bigint, other bigint"
    )


def _intersection_sizes(left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between ``left_sets`` and ``right_sets``."""
    views = [list_view(sets) for sets in (left_sets, right_sets)]
    common = np.intersect1d(views[0][0], views[1][0])

    def iter_indicator_blocks(
        shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        common_idx = np.flatnonzero(np.isin(shingles, common))
        common_idx = common_idx[np.argsort(shingles[common_idx])]
        rows = offsets_to_row_indices(offsets)[common_idx]
        columns = np.searchsorted(common, shingles[common_idx])
        bounds = np.searchsorted(
            columns, np.arange(0, len(common) + _TILE_COLUMNS, _TILE_COLUMNS)
        )
        for start, end in pairwise(bounds):
            block = np.zeros(
                (len(offsets) - 1, min(len(common), _TILE_COLUMNS)), np.float32
            )
            block[rows[start:end], columns[start:end] % _TILE_COLUMNS] = 1
            yield block

    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for left_block, right_block in zip(
        iter_indicator_blocks(*views[0]), iter_indicator_blocks(*views[1])
    ):
        overlaps += (left_block @ right_block.T).astype(np.int64)
    return overlaps
