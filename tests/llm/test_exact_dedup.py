"""Tests for Golomb coding and fingerprint-based exact deduplication."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import ascii_lower
from tests.llm.corpora import sorted_rows, documents
from tests.support import assert_same_rows, records, run_reference_sql
from tocsin.llm import golomb, jobs
from tocsin.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tocsin.storage.files import Folder


def check_groups(result_df, rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256(ascii_lower(text).encode()).hexdigest()].append(
            doc_id
        )
    expected = []
    for digest, ids in ids_by_digest.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        keep_index = ids.index(keep_id)
        expected += (
            (doc_id, keep_id, len(ids), i == keep_index, digest)
            for i, doc_id in enumerate(ids)
        )
    assert sorted_rows(result_df.drop("suspected", "key")) == sorted_rows(expected)


@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9)))
def test_golomb_round_trip(values):
    values = sorted(values)
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 11.7


def test_job_matches_reference_sql(spark, sample_dir):
    actual = records(jobs.exact_dedup(spark, sample_dir))
    assert not all(row["kept"] for row in actual)
    assert_same_rows(actual, run_reference_sql(sample_dir, DUPLICATE_GROUPS_SQL))


def test_groups_edge_case_rows(spark, odd_rows):
    check_groups(find_exact_duplicates(documents(spark, odd_rows)), odd_rows)


def test_handles_fingerprint_collisions_and_skewed_group(spark):
    rows = [(i, f"text {i % 2_500}" if i % 3 else "The same") for i in range(3_000)]
    check_groups(find_exact_duplicates(documents(spark, rows), precision_bits=0), rows)


def test_duplicate_candidates_include_few_false_positives(spark):
    result_df = find_exact_duplicates(
        documents(spark, [f"text {i % 9_900}" for i in range(10_000)])
    )
    assert 200 <= result_df.filter("suspected").count() <= 240


def test_all_rows_are_candidates_when_exchange_results_are_unreadable(
    spark, monkeypatch
):
    monkeypatch.setattr(Folder, "uri", lambda folder: "unknown://to/arrow")
    rows = list(enumerate(["a", "b", "A"]))
    result_df = find_exact_duplicates(documents(spark, rows))
    check_groups(result_df, rows)
    assert result_df.filter("NOT suspected").isEmpty()


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark, odd_rows):
    docs = documents(spark, odd_rows)
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    deduped = sorted_rows(deduped)
    assert set(deduped) <= set(sorted_rows(docs))
    assert Counter(ascii_lower(row[1]) for row in deduped) == {
        ascii_lower(text): 1 for _, text in odd_rows
    }
    assert {1, 4}.isdisjoint(row[0] for row in deduped)
