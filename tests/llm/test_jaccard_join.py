"""Tests for shingling and the connected components of the size-aware Jaccard similarity join."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import sorted_rows, documents, replace_random_words, random_text
from tests.support import assert_same_rows, create_df, records, run_reference_sql
from tocsin.llm import jaccard_join, jobs, shingle_ranks
from tocsin.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_components,
)
from tocsin.llm.shingles import shingle_sets


def make_near_duplicate_texts():
    """Return rows of varying length with variants above and below each similarity threshold."""
    rng, texts = random.Random(0), []
    for group_id in range(40):
        base_text = random_text(group_id, rng.choice([2, 5, 9, 14, 25, 40, 70, 150]))
        for variant in range(5):
            words = replace_random_words(
                base_text, f"{group_id}/{variant}", rng.randint(0, 2)
            ).split()
            texts.append(" ".join(words[: len(words) - rng.randint(0, 2)]))
    return list(enumerate(texts))


@given(
    st.lists(st.text("abAB é\n\0\x1c", max_size=40), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts), width)
    hashed_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    exact_sets = [brute_force.shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, exact_sets))
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


@pytest.mark.parametrize("most_owners", [shingle_ranks.MAX_OWNERS_WITHOUT_RELAYS, 1])
def test_ranks_use_global_frequencies_with_and_without_relays(
    spark, monkeypatch, most_owners
):
    monkeypatch.setattr(shingle_ranks, "MAX_OWNERS_WITHOUT_RELAYS", most_owners)
    monkeypatch.setattr(shingle_ranks, "TEXT_BYTES_PER_OWNER", 2_000)

    def to_record_batch(keys, shingles, ranks, offsets):
        return pa.record_batch(
            {"shingle": shingles.view(np.int64), "rank": ranks.astype(np.int32)}
        )

    docs = documents(
        spark,
        [*make_near_duplicate_texts(), *[(None, "one hot shingle")] * 100, (-1, None)],
    )
    schema = "shingle bigint, rank int"
    actual = sorted_rows(
        shingle_ranks.map_ranked_sets(docs.repartition(12), 3, to_record_batch, schema)
    )
    counts = Counter(shingle for shingle, _ in actual)
    assert len(actual) == 100 + sum(
        len(brute_force.shingles(text, 3)) for _, text in make_near_duplicate_texts()
    )
    assert actual == [
        (shingle, round(4 * math.log2(counts[shingle]))) for shingle, _ in actual
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    actual = records(jobs.near_duplicates(spark, sample_dir))
    assert any(row["component_id"] != row["doc_id"] for row in actual)
    assert_same_rows(
        actual, run_reference_sql(sample_dir, jaccard_join.SHINGLE_COMPONENTS_SQL)
    )


def test_edge_case_rows_match_brute_force(spark, odd_rows):
    docs = documents(spark, odd_rows)
    result_df = jaccard_components(docs).drop("kept", "key")
    assert sorted_rows(result_df) == sorted_rows(
        brute_force.jaccard_components(odd_rows, 5, 0.8)
    )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = random_text(0, 30).split()
    word_lists = [
        words[:20],
        words[:23],
        words[:26],
        words[4:23],
        words[10:26],
        ["x"],
        ["X"],
        [],
        [],
    ]
    result_df = jaccard_components(documents(spark, map(" ".join, word_lists)), 4, 0.85)
    assert sorted_rows(result_df.select("doc_id", "n_shingles", "component_id")) == [
        *[(0, 17, 0), (1, 20, 0), (2, 23, 0), (3, 16, 3), (4, 13, 4)],
        *[(5, 1, 5), (6, 1, 5), (7, 0, 7), (8, 0, 8)],
    ]


@pytest.mark.parametrize(
    "threshold, subset_size, boundary",
    [(0.8, 2, 0), (0.8, 3, 1_000), (0.7, 2, 22), (0.5, 2, 11)],
)
def test_components_are_exact_for_any_size_boundary(
    spark, threshold, subset_size, boundary
):
    rows = make_near_duplicate_texts()
    result_df = jaccard_components(
        documents(spark, rows), 3, threshold, subset_size, boundary
    )
    expected = brute_force.jaccard_components(rows, 3, threshold)
    assert sorted_rows(result_df.drop("kept", "key")) == sorted_rows(expected)


def test_large_candidate_group_keeps_edges_between_non_leaders(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 5_000)
    monkeypatch.setattr(jaccard_join, "MAX_PAIRED_LIST", 2)
    monkeypatch.setattr(shingle_ranks, "TEXT_BYTES_PER_OWNER", 5_000)
    words = random_text(1, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 60]) for start in range(300) if start % 100 < 90
    ]
    variants = [replace_random_words(random_text(2, 100), i, i % 4) for i in range(120)]
    rows = list(enumerate(sliding_windows + variants))
    result_df = jaccard_components(documents(spark, rows)).drop("kept", "key")
    assert sorted_rows(result_df) == sorted_rows(
        brute_force.jaccard_components(rows, 5, 0.8)
    )


def test_size_boundary_is_where_subset_cost_exceeds_scan_cost(spark):
    def compute_boundary(*set_stats):
        rows = [
            (size, [0] * prefix_length, scan_cost)
            for size, prefix_length, scan_cost in set_stats
        ]
        return choose_size_boundary(
            create_df(spark, rows, "size long, prefix array<long>, scan_cost float"), 2
        )

    assert (
        compute_boundary((5, 2, 4), (30, 6, 20), (100, 17, 40), (900, 137, 300)) == 31
    )
    assert (
        compute_boundary((5, 2, 4), (30, 6, 12), (100, 17, 200), (900, 137, 300)) == 101
    )
    assert compute_boundary((100, 17, 40)) == compute_boundary() == 0


def test_drop_near_duplicates_keeps_smallest_id_per_component(spark):
    base_text = random_text(0, 200)
    rows = [
        (None, base_text),
        (5, base_text),
        (3, replace_random_words(base_text, 0, 1)),
        (7, "x"),
        (7, "x"),
        (8, ""),
        (9, ""),
    ]
    docs = documents(spark, rows)
    assert sorted_rows(drop_near_duplicates(docs)) == sorted_rows(
        {row for row in sorted_rows(docs) if row[0] in (3, 7, 8, 9)}
    )
