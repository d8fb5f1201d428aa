"""Tests for exact and approximate vector search."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import (
    assert_same_rows,
    normalize_valid_vectors,
    create_df,
    padded_vector,
    get_executed_plan,
    records,
    run_reference_sql,
    stored_posts,
    read_table_records,
    values,
    write_tables,
)
from tocsin.analytics import search
from tocsin.models.lexical import DEFAULT_ENCODER, HashingEncoder
from tocsin.operators import similarity
from tocsin.plans.search import jobs
from tocsin.plans.statements import render_sql
from tocsin.sources.tables import read_table
from tocsin.storage.search_index import ClusteredIndex, TitleIndex


@pytest.fixture
def small_tiles(monkeypatch):
    """Return a helper that lowers the broadcast threshold and tile sizes to force tiled search."""

    def lower_limits():
        monkeypatch.setattr(similarity, "MAX_BROADCAST_QUERIES", 3)
        monkeypatch.setattr(similarity, "QUERIES_PER_TILE", 4)
        monkeypatch.setattr(similarity, "POINTS_PER_TILE", 20)

    return lower_limits


def test_point_with_custom_dimension_matches_itself(spark):
    vector = [0.1, 0.2, 0.3, 0.4, 0.5]
    points = create_df(spark, [{"point_id": "1", "vector": vector}], "post_vectors")
    hits = similarity.vector_top_k(
        points, create_df(spark, [(7, None, vector)], "search_requests"), 1, dim=5
    )
    assert values(hits, "query_id", "point_id", "score", "rank") == [(7, "1", 1.0, 1)]


def test_only_dashboard_search_deduplicates_titles(spark):
    titles = [("same", padded_vector(1))] * 20 + [("other", padded_vector(1, 1))]
    rows = [
        {"point_id": f"{n:02d}", "title": title, "vector": vector}
        for n, (title, vector) in enumerate(titles)
    ]
    points = create_df(spark, rows, "post_vectors")
    requests = create_df(
        spark,
        [(1, " ", padded_vector(2)), (2, "", padded_vector(2))],
        "search_requests",
    )
    assert values(search.search_distinct(points, requests), "query_id", "point_id") == [
        (1, "00")
    ]
    assert similarity.vector_top_k(points, requests).count() == 10


@pytest.mark.parametrize("name", ["vector_search", "similarity_join", "text_search"])
def test_uses_tiled_search_above_broadcast_threshold(
    spark, awkward_dir, small_tiles, name
):
    small_tiles()
    hits = getattr(jobs, name)(spark, awkward_dir)
    assert re.search(
        r"hashpartitioning\(tile_list\S+ point_block\S+ query_block",
        get_executed_plan(hits),
    )
    assert_same_rows(records(hits), run_reference_sql(awkward_dir, render_sql(name)))


def test_tie_breaking_is_independent_of_arrow_batch_size(spark, awkward_dir, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    expected = run_reference_sql(awkward_dir, render_sql("dashboard_search"))
    assert_same_rows(records(jobs.dashboard_search(spark, awkward_dir)), expected)


def test_approximate_search_recall_against_brute_force(spark, data_dir):
    points, unit_vectors = normalize_valid_vectors(
        read_table_records(data_dir, "post_vectors")
    )
    requests, queries = normalize_valid_vectors(
        read_table_records(data_dir, "search_requests"), "query_vector"
    )
    index_by_id = {point["point_id"]: index for index, point in enumerate(points)}
    hits_by_query = plain.group_by(
        records(jobs.approximate_search(spark, data_dir)), lambda row: row["query_id"]
    )
    is_relevant = []
    for request, scores in zip(requests, (queries @ unit_vectors.T).round(6)):
        hits = sorted(
            hits_by_query.pop(request["query_id"]),
            key=lambda row: (-row["score"], row["point_id"]),
        )
        assert [hit["rank"] for hit in hits] == [1, 2, 3, 4, 5]
        assert len({hit["point_id"] for hit in hits}) == 5
        for hit in hits:
            assert hit["score"] == pytest.approx(
                scores[index_by_id[hit["point_id"]]], abs=1e-9
            )
            is_relevant.append(hit["score"] >= np.sort(scores)[-5] - 0.01)
    assert not hits_by_query and np.mean(is_relevant) >= 0.9


def test_stored_index_hits_are_independent_of_partitioning_and_search_strategy(
    spark, awkward_dir, tmp_path, small_tiles
):
    points, requests = (
        read_table(spark, awkward_dir, name)
        for name in ("post_vectors", "search_requests")
    )
    ClusteredIndex(spark, tmp_path / "one").build(points)
    ClusteredIndex(spark, tmp_path / "many").build(points.repartition(5))
    broadcast_hits = values(
        ClusteredIndex(spark, tmp_path / "one").search(requests).drop("cosine")
    )
    small_tiles()
    assert (
        values(ClusteredIndex(spark, tmp_path / "many").search(requests).drop("cosine"))
        == broadcast_hits
    )


def test_search_finds_points_added_or_updated_after_index_build(spark, tmp_path):
    def search_points(*points):
        data_dir = write_tables(
            tmp_path, post_vectors=points, search_requests=[(1, "", padded_vector(1))]
        )
        hits = jobs.approximate_search(spark, data_dir, f"{tmp_path}/index")
        return values(hits, "rank", "point_id", "score")

    assert search_points() == []
    assert search_points(("a", padded_vector(3, 4))) == [(1, "a", 0.6)]
    assert search_points(("a", padded_vector(4, 3)), ("b", padded_vector(1))) == [
        (1, "b", 1.0),
        (2, "a", 0.8),
    ]
    assert search_points(("a", padded_vector(4, 3)), ("b", padded_vector(0))) == [
        (1, "a", 0.8)
    ]


def test_switch_encoder_returns_hits_from_both_encoders(spark, data_dir):
    requests = search.filter_non_empty_requests(
        read_table(spark, data_dir, "search_requests")
    )
    points = read_table(spark, data_dir, "post_vectors")
    encoder = HashingEncoder(normalize=False)
    reencoded_df = encoder.annotate(points, F.coalesce("title", F.lit("")), "vector")
    comparison_df = jobs.switch_encoder(spark, data_dir)
    for side, hits in {
        "old": similarity.vector_top_k(points, requests),
        "new": search.semantic_search(reencoded_df, requests, encoder),
    }.items():
        side_df = comparison_df.select(
            "query_id", "point_id", "title", f"{side}_rank", f"{side}_score"
        )
        expected = values(hits, "query_id", "point_id", "title", "rank", "score")
        assert values(side_df.dropna(subset=f"{side}_rank")) == expected != []


def test_title_index_caps_duplicate_titles_at_hit_limit(spark, tmp_path):
    index = TitleIndex(spark, tmp_path, DEFAULT_ENCODER, hits=2)
    index.add(stored_posts(spark, [{"title": "flood"}] * 50 + [{"title": "riot"}]))
    assert values(index.read(), "record_id") == [0, 1, 50]


def test_title_index_encodes_each_post_once(spark, tmp_path):
    posts = stored_posts(
        spark, [{"title": "🔥"}, {"title": "big flood"}, {"title": "Flood, big"}]
    )
    TitleIndex(spark, tmp_path, DEFAULT_ENCODER).add(posts.filter("record_id < 2"))
    index = TitleIndex(spark, tmp_path, DEFAULT_ENCODER)
    index.add(posts)
    assert values(index.read(), "record_id") == [0, 1, 2]
    with pytest.raises(ValueError, match="encoder is"):
        TitleIndex(spark, tmp_path, HashingEncoder())

    requests = create_df(spark, [(1, "🔥"), (2, "Flood, big")], "search_requests")
    hits = search.semantic_search(
        index.read(), requests, DEFAULT_ENCODER, 1, "record_id"
    )
    assert values(hits, "query_id", "record_id", "score") == [(1, 0, 1.0), (2, 2, 1.0)]
