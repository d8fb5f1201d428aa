"""Tests for repost, story and topic clustering and label propagation against brute force."""

from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import (
    assert_same_rows,
    normalize_valid_vectors,
    create_df,
    padded_vector,
    records,
    read_table_records,
    values,
)
from tocsin.analytics import stories
from tocsin.functions.batches import map_groups
from tocsin.functions.vectors import to_packed, unit_rows
from tocsin.operators.directions import with_direction_keys
from tocsin.operators.neighbours import (
    PartitioningConfig,
    partition_into_cells,
    nearest_neighbours,
)
from tocsin.plans.stories import jobs
from tocsin.schemas import VECTOR_DIM
from tocsin.session import materialize
from tocsin.taxonomy import LABELS

# Use small cells so that a few thousand test points need several levels of splits.
SMALL_CELL_CONFIG = PartitioningConfig(
    max_size=250, target_size=60, min_leaders=24, max_leaders=64
)


class GroundTruth:
    """Points with valid vectors and their exact pairwise cosine similarities."""

    def __init__(self, rows):
        self.points, self.units = normalize_valid_vectors(rows)
        self.ids = [point["point_id"] for point in self.points]
        self.row_of = {point_id: index for index, point_id in enumerate(self.ids)}
        self.similarity = (self.units @ self.units.T).round(6)
        np.fill_diagonal(self.similarity, -2)
        edges = np.argwhere(self.similarity >= 0.8).tolist()
        self.group = plain.components(range(len(self.ids)), edges)

    def in_order(self, rows):
        assert sorted(row["point_id"] for row in rows) == sorted(self.ids)
        return sorted(rows, key=lambda row: self.row_of[row["point_id"]])

    def assert_equal_vectors_share(self, rows, column):
        pairs = {
            (tuple(point["vector"]), row[column])
            for point, row in zip(self.points, rows)
        }
        assert len(pairs) == len(dict(pairs))


def check_related(truth, rows):
    top_scores = -np.sort(-truth.similarity, axis=1)[:, :5]
    expected_scores = [scores[scores >= 0.8] for scores in top_scores]
    relevant_count = 0
    for index, neighbours in plain.group_by(
        rows, lambda row: truth.row_of[row["point_id"]]
    ).items():
        neighbours.sort(key=lambda row: (-row["score"], row["related_id"]))
        assert [row["rank"] for row in neighbours] == [1, 2, 3, 4, 5][: len(neighbours)]
        assert len({row["related_id"] for row in neighbours}) == len(neighbours)
        for row in neighbours:
            true_score = truth.similarity[index, truth.row_of[row["related_id"]]]
            assert (
                row["score"] == pytest.approx(true_score, abs=1e-9)
                and row["score"] >= 0.8
            )
            relevant_count += row["score"] >= expected_scores[index].min() - 0.01
    assert relevant_count >= 0.9 * sum(map(len, expected_scores))


def check_stories(truth, rows):
    rows = truth.in_order(rows)
    truth.assert_equal_vectors_share(rows, "story_id")
    max_story_sizes = Counter()
    for story_id, members in plain.group_by(rows, itemgetter("story_id")).items():
        assert story_id == min(row["point_id"] for row in members)
        assert {row["story_size"] for row in members} == {len(members)}
        (component,) = {truth.group[truth.row_of[row["point_id"]]] for row in members}
        max_story_sizes[component] = max(max_story_sizes[component], len(members))
    assert max_story_sizes.total() >= 0.97 * len(rows)


def check_spread(truth, rows):
    is_seed = np.array([point["crisis_type"] in LABELS for point in truth.points])
    assignments = {
        p["point_id"]: (p["crisis_type"], 0)
        for p in truth.points
        if p["crisis_type"] in LABELS
    }
    assert sorted([*assignments, *(row["point_id"] for row in rows)]) == sorted(
        truth.ids
    )
    assignments |= {
        row["point_id"]: (row["crisis_type"], row["round_no"]) for row in rows
    }
    seeded_components = {truth.group[index] for index in np.flatnonzero(is_seed)}
    reached, from_nearest_seed = [], []
    for row in rows:
        target = truth.row_of[row["point_id"]]
        source = truth.row_of.get(row["from_point"])
        if source is None:
            assert row["crisis_type"] is None and row["round_no"] is None
        else:
            assert truth.similarity[target, source] >= 0.8
            assert assignments[row["from_point"]] == (
                row["crisis_type"],
                row["round_no"] - 1,
            )
        if truth.group[target] in seeded_components:
            reached.append(source is not None)
        if (best_score := truth.similarity[target, is_seed].max()) >= 0.8:
            from_nearest_seed.append(
                row["round_no"] == 1
                and truth.similarity[target, source] >= best_score - 0.01
            )
    rounds = np.array([assignments[point_id][1] for point_id in truth.ids], float)
    min_neighbour_round = np.where(
        truth.similarity >= 0.8, np.nan_to_num(rounds, nan=np.inf), np.inf
    ).min(1)
    labelled_on_time = (rounds <= min_neighbour_round + 1)[
        ~is_seed & np.isfinite(min_neighbour_round)
    ]
    assert labelled_on_time.sum() >= 0.95 * len(labelled_on_time)
    assert sum(reached) >= 0.95 * len(reached)
    assert sum(from_nearest_seed) >= 0.9 * len(from_nearest_seed)


def check_topics(truth, rows, clusters=20):
    rows = truth.in_order(rows)
    truth.assert_equal_vectors_share(rows, "cluster_no")
    cluster_ids = np.array([row["cluster_no"] for row in rows])
    assert set(cluster_ids) == set(range(clusters))
    assert [row["cluster_size"] for row in rows] == list(
        np.bincount(cluster_ids)[cluster_ids]
    )
    centroids = np.array(
        [truth.units[cluster_ids == i].mean(axis=0) for i in range(clusters)]
    )
    cosines = truth.units @ centroids.T / np.linalg.norm(centroids, axis=1)
    assigned_cosines = cosines[np.arange(len(rows)), cluster_ids]
    assert np.allclose(
        [row["similarity"] for row in rows], assigned_cosines, rtol=0, atol=1e-7
    )
    assert np.mean(cosines.max(axis=1) - assigned_cosines <= 0.001) >= 0.97


CHECKS = {
    "related_points": check_related,
    "story_clusters": check_stories,
    "spread_labels": check_spread,
    "topic_clusters": check_topics,
}


def make_points(vectors, labels=(None,)):
    return [
        {
            "point_id": f"p{n:04d}",
            "vector": np.float32(vector).tolist(),
            "crisis_type": labels[n % len(labels)],
        }
        for n, vector in enumerate(vectors)
    ]


def make_chain_vectors(length):
    """Return vectors forming a path graph: only consecutive ones meet the similarity threshold."""
    return [padded_vector(*[0] * offset, *[1] * 6) for offset in range(length)]


@pytest.fixture(scope="module")
def crowd():
    """Skewed points: one story with a third of them, duplicates, small stories and singletons."""
    sample_normal = np.random.default_rng(1).normal
    centroids = sample_normal(size=(500, VECTOR_DIM))[
        [0] * 800 + [*range(1, 200)] * 5 + [*range(200, 500)]
    ]
    vectors = centroids + sample_normal(size=centroids.shape) * 0.36
    return make_points(
        [*vectors, *[vectors[900]] * 300],
        ["war", None, "crime", "War", "none", None, ""],
    )


@pytest.mark.parametrize("name", CHECKS)
def test_job_against_brute_force(spark, data_dir, name):
    truth = GroundTruth(read_table_records(data_dir, "post_vectors"))
    CHECKS[name](truth, records(getattr(jobs, name)(spark, data_dir)))


@pytest.mark.parametrize("name", ["related_points", "story_clusters", "spread_labels"])
def test_quality_holds_with_recursive_cell_splits(spark, crowd, name):
    result = getattr(stories, name)(
        create_df(spark, crowd, "post_vectors"), carving=SMALL_CELL_CONFIG
    )
    CHECKS[name](GroundTruth(crowd), records(result))


@pytest.mark.parametrize(
    "varying", [VECTOR_DIM, 1], ids=["tiny differences", "lengths only"]
)
def test_cell_size_limit_holds_for_near_duplicate_vectors(spark, varying):
    noise_scale = 1e-5 if varying > 1 else 1e3
    noise = (
        np.random.default_rng(2).permutation(3000 * varying).reshape(3000, -1)
        / varying
        / 3000
    )
    vectors = np.ones(VECTOR_DIM) + noise * noise_scale
    points = with_direction_keys(create_df(spark, make_points(vectors), "post_vectors"))
    cells = partition_into_cells(
        points.select("direction", "vector"), SMALL_CELL_CONFIG
    )
    assert (
        max(values(cells.groupBy("cell").count(), "count"))
        <= SMALL_CELL_CONFIG.max_size
    )
    assert values(cells.agg(F.count_distinct("direction"))) == [3000]


@pytest.mark.parametrize("name", ["spread_labels", "related_points", "story_clusters"])
def test_full_vector_replication_across_cells_is_bounded(
    spark, crowd, monkeypatch, name
):
    shuffled_counts = []

    def map_groups_spy(rows, *args):
        shuffled_counts.append(rows.count() if "vector" in rows.columns else 0)
        return map_groups(rows, *args)

    monkeypatch.setattr("tocsin.operators.neighbours.map_groups", map_groups_spy)
    points = crowd[600:2000]
    result = getattr(stories, name)(create_df(spark, points, "post_vectors"))
    CHECKS[name](GroundTruth(points), records(result))
    assert 0 < sum(shuffled_counts) <= 2 * len(points)


@pytest.mark.parametrize("job", [stories.topic_clusters, stories.story_clusters])
def test_clusters_do_not_depend_on_partitioning_or_order(spark, crowd, job):
    options = {"carving": SMALL_CELL_CONFIG} if job is stories.story_clusters else {}
    coalesced_df = create_df(spark, crowd, "post_vectors").coalesce(1)
    repartitioned_df = create_df(spark, crowd[::-1], "post_vectors").repartition(7)
    assert_same_rows(
        records(job(coalesced_df, **options)), records(job(repartitioned_df, **options))
    )


def test_each_direction_gets_own_topic_when_fewer_directions_than_clusters(spark):
    rare_vectors = [
        padded_vector(1, 1),
        padded_vector(3, 3),
        padded_vector(-1),
        padded_vector(1, 0.001),
    ]
    points = make_points([padded_vector(1)] * 9000 + rare_vectors)
    rows = records(stories.topic_clusters(create_df(spark, points, "post_vectors")))
    assert sorted(Counter(row["cluster_no"] for row in rows).values()) == [
        1,
        1,
        2,
        9000,
    ]


def test_threshold_applies_to_cosine_rounded_to_six_decimals(spark):
    match_angle, miss_angle = np.arccos([0.7999996, 0.7999994]) * [1, -1]
    points = make_points(
        padded_vector(np.cos(angle), np.sin(angle))
        for angle in (0, match_angle, miss_angle)
    )
    points_df = create_df(spark, points, "post_vectors")
    assert values(stories.story_clusters(points_df), "story_id") == [
        "p0000",
        "p0000",
        "p0002",
    ]
    assert values(stories.related_points(points_df), "score") == [0.8, 0.8]


def test_long_chain_forms_single_story(spark):
    clusters_df = stories.story_clusters(
        create_df(spark, make_points(make_chain_vectors(300)), "post_vectors")
    )
    assert set(values(clusters_df, "story_id", "story_size")) == {("p0000", 300)}


def test_label_propagates_one_hop_per_round(spark):
    points = make_points(
        [*make_chain_vectors(6), padded_vector(-1)], ["crime"] + [None] * 6
    )
    assert values(stories.spread_labels(create_df(spark, points, "post_vectors"))) == [
        *((f"p000{hop}", "crime", f"p000{hop - 1}", hop) for hop in range(1, 6)),
        ("p0006", None, None, None),
    ]


def test_all_neighbours_of_frontier_are_labelled_in_next_round(spark):
    clique = [
        padded_vector(0, 0, *[1] * 6, *[0] * offset, 0.01) for offset in range(12)
    ]
    points = make_points([*make_chain_vectors(2), *clique], ["crime"] + [None] * 13)
    propagated_df = stories.spread_labels(create_df(spark, points, "post_vectors"))
    assert (
        values(propagated_df, "from_point", "round_no")
        == [("p0000", 1)] + [("p0001", 2)] * 12
    )


def test_finds_neighbours_just_above_threshold_in_large_dataset(spark):
    base, noise = map(
        unit_rows, np.random.default_rng(3).normal(size=(2, 20_000, VECTOR_DIM))
    )
    orthogonal = unit_rows(noise - base * (noise * base).sum(axis=1, keepdims=True))
    vectors = np.vstack([base, 0.805 * base + np.sqrt(1 - 0.805**2) * orthogonal])
    table = pa.table(
        {"direction": [b"%d" % n for n in range(40_000)], "vector": to_packed(vectors)}
    )
    cells = partition_into_cells(materialize(spark.createDataFrame(table), "pairs"))
    assert nearest_neighbours(cells, 1, 0.8).count() >= 0.99 * 40_000


def test_repost_families(spark, data_dir):
    posts = read_table_records(data_dir, "stored_posts")
    posts.sort(key=itemgetter("processing_time", "record_id"))
    edges = [
        (n, key)
        for n, post in enumerate(posts)
        if (key := plain.title_key(post["title"]))
    ]
    edges += [
        (n, key)
        for n, post in enumerate(posts)
        if None not in (key := (post["source"], post["id"]))
    ]
    components = plain.components(range(len(posts)), edges)
    expected = []
    for origin_index, members in plain.group_by(
        range(len(posts)), components.get
    ).items():
        cluster_fields = {
            "origin_id": posts[origin_index]["record_id"],
            "family_size": len(members),
            "family_titles": len(
                {plain.title_key(posts[n]["title"]) for n in members} - {""}
            ),
        }
        expected += [
            {"record_id": posts[n]["record_id"], **cluster_fields} for n in members
        ]
    assert_same_rows(records(jobs.repost_families(spark, data_dir)), expected)
