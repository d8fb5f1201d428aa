"""Tests for suffix sorting, Burrows-Wheeler transform merging and substring deduplication."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import sorted_rows, documents, replace_random_words, random_text
from tocsin.llm import bwt, jobs, repeats
from tocsin.llm.arrays import byte_view
from tocsin.llm.suffixes import sort_suffixes
from tocsin.operators.joins import lookup

BYTE_STRINGS = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=25).map(bytes)


def check_removal(spark, rows, min_length):
    actual = repeats.remove_repeats(documents(spark, rows), min_length).collect()
    actual = [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept)) for row in actual
    ]
    assert sorted_rows(actual) == sorted_rows(
        brute_force.remove_repeats(rows, min_length)
    )


def check_words(spark, rows, min_words):
    actual = repeats.remove_repeats(documents(spark, rows), 400, min_words).collect()
    actual = [
        (
            *row[:2],
            list(map(tuple, row.removed)),
            bytes(row.kept),
            *map(tuple, row.repeated_words),
        )
        for row in actual
    ]
    expected = zip(
        brute_force.remove_repeats(rows, 400),
        brute_force.repeated_words(rows, min_words),
    )
    assert sorted_rows(actual) == sorted_rows(
        (*removal, *word_spans) for removal, word_spans in expected
    )


@given(st.lists(st.integers(1, 3) | st.just(2**30), max_size=60), st.integers(1, 70))
def test_sorts_suffixes_up_to_given_depth(symbols, depth):
    symbols = [*symbols, 0]
    prefixes = [symbols[start : start + depth] for start in range(len(symbols))]
    order, intervals = sort_suffixes(np.array(symbols), depth)
    assert order.tolist() == sorted(range(len(symbols)), key=prefixes.__getitem__)
    assert brute_force.runs(intervals) == brute_force.runs(sorted(prefixes))


@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=3), min_size=1, max_size=4),
    st.integers(1, 30),
)
def test_bwt_merge_sorts_suffixes_across_shards(shards, depth):
    transforms = [
        bwt.Bwt.of(*byte_view(pa.array(strings, pa.binary()))) for strings in shards
    ]
    suffixes = []
    for shard, (strings, transform) in enumerate(zip(shards, transforms)):
        for index, suffix_length in zip(*transform.locate()):
            sentinel = -1_000 + 10 * shard + index
            suffixes.append(
                [*strings[index][len(strings[index]) - suffix_length :], sentinel][
                    :depth
                ]
            )

    interleave, lcp_array = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    for *adjacent_suffixes, reported_lcp in zip(merged, merged[1:], lcp_array[1:]):
        exact_lcp = len(os.path.commonprefix(adjacent_suffixes))
        assert exact_lcp / 2 <= reported_lcp <= exact_lcp
        assert (reported_lcp == depth) == (exact_lcp == depth)


def test_job_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(removed),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, removed, retained in brute_force.remove_repeats(
            sample_rows, 400
        )
    ]
    expected = [
        (*row, sum(end - start for start, end in word_spans))
        for row, word_spans in zip(
            expected, brute_force.repeated_words(sample_rows, 51), strict=True
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert sorted_rows(jobs.repeated_passages(spark, sample_dir)) == sorted_rows(
        expected
    )


def test_job_reports_repeated_word_spans_below_removal_length(spark, tmp_path):
    over_50, exactly_50 = (
        " ".join(f"{letter}{n}" for n in range(num_words))
        for letter, num_words in (("a", 51), ("b", 50))
    )
    passages = [
        over_50,
        over_50.upper().replace(" ", "\r\n"),
        exactly_50,
        exactly_50,
        "alone",
    ]
    texts = [
        f"{random_text(n, 80)} {passage} {random_text(n + 0.5, 80)}"
        for n, passage in enumerate(passages)
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.repeated_passages(spark, str(tmp_path))
    result_df = result_df.select("doc_id", "n_removed", "n_repeated_words")
    assert sorted_rows(result_df) == [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_reports_repeated_words_in_edge_case_rows(spark, odd_rows):
    check_words(spark, odd_rows, 51)


def test_does_not_report_unique_word_in_templated_documents(spark, no_broadcasts):
    before = random_text("before", 60)
    after = random_text("after", 60)
    check_words(spark, [(n, f"{before} name{n} {after}") for n in range(3_000)], 51)


def test_removes_repeats_from_edge_case_rows(spark, odd_rows):
    check_removal(spark, odd_rows, 400)


def test_min_length_is_exact_and_matches_do_not_span_documents(spark, losing_executors):
    first, second, third, fourth = (
        random_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(4)
    )
    texts = [
        f"1{first[:400]}2",
        f"3{first[:400]}4",
        f"5{second[:399]}6",
        f"7{second[:399]}8",
    ]
    texts += [
        third[:300],
        third[300:600],
        third[:600],
        f"{fourth[:450]}|{fourth[:450]}",
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "é" * 199 + "x!",
        "©" + "é" * 199 + "x?",
        "©" + "é" * 199 + "x.",
    ]
    check_removal(
        spark,
        [*enumerate(texts), (99, random_text(9, 90)), (99, random_text(9, 90))],
        400,
    )


@pytest.mark.parametrize("length", [1, 13])
def test_removes_repeats_from_short_strings_with_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    check_removal(spark, list(enumerate([*texts, "c"])), length)


def test_repartitions_passage_repeated_in_many_contexts(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(repeats, "MAX_HOME_BYTES", 2_000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 5_000)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1_000)
    passage = random_text("passage", 60)
    texts = [
        f"{random_text(n, 30)} {replace_random_words(passage, n, n % 2)} {random_text(-n - 0.5, 30)}"
        for n in range(150)
    ]
    check_removal(
        spark, list(enumerate([*texts, *texts[:5], random_text("alone", 99)])), 100
    )


def test_common_passage_avoids_per_byte_anchor_lookups(spark, monkeypatch):
    join_row_counts = []

    def lookup_spy(df, lookup_df, on, *args):
        joined_df = lookup(df, lookup_df, on, *args)
        join_row_counts.append(joined_df.count() if on == ["anchor"] else 0)
        return joined_df

    monkeypatch.setattr(repeats, "MAX_HOME_BYTES", 10_000)
    monkeypatch.setattr(repeats, "lookup", lookup_spy)
    passage = random_text("passage", 150)
    texts = [
        f"{random_text(n, 30)} {passage} {random_text(-n - 0.5, 30)}"
        for n in range(100)
    ]
    check_removal(spark, list(enumerate(texts)), 400)
    assert sum(join_row_counts) < len(texts) * (len(passage.encode()) - 399) / 4


def test_common_passage_needs_few_segment_lookups_per_document(spark, monkeypatch):
    join_row_counts = []

    def lookup_spy(df, lookup_df, on, *args):
        joined_df = lookup(df, lookup_df, on, *args)
        join_row_counts.append(joined_df.count() if on == ["piece"] else 0)
        return joined_df

    monkeypatch.setattr(repeats, "lookup", lookup_spy)
    passage = random_text("passage", 90)
    texts = [
        f"{random_text(n, 30)} {passage} {random_text(-n - 0.5, 30)}"
        for n in range(3_000)
    ]
    check_removal(spark, list(enumerate(texts)), 400)
    assert sum(join_row_counts) < 3 * len(texts)


def test_matches_windows_across_buckets_of_split_partition(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_HOME_BYTES", 1_000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 1_000)
    passage = random_text("passage", 20)
    # Each pair of texts extends the common passage with a shared prefix and suffix of varying length.
    shared_texts = [
        f"{random_text(n, 30)[:n]}{passage}{random_text(-n - 0.5, 30)[: 60 - n]}"
        for n in range(60)
    ]
    texts = [
        f"{random_text(n + 0.1, 9)}{shared}{random_text(n + 0.2, 9)}"
        for n, shared in enumerate(shared_texts * 2)
    ]
    check_removal(spark, [*enumerate(texts), (None, texts[0]), (1, texts[1])], 100)


@given(st.lists(BYTE_STRINGS, min_size=1, max_size=6), st.integers(1, 5), st.booleans())
def test_split_partition_forwards_each_distinct_window_once(strings, length, is_split):
    def sliding_windows(texts):
        return [
            text[start : start + length]
            for text in texts
            for start in range(len(text) - length + 1)
        ]

    segments = {
        "key": range(len(strings)),
        "data": strings,
        "split": [is_split] * len(strings),
    }
    (result_batch,) = repeats._find_bucket_repeats(
        length, iter(pa.table(segments).to_batches(2))
    )
    forwarded = [
        row["data"][span["start"] : span["end"]]
        for row in result_batch.to_pylist()
        for span in row["passed_on"]
    ]
    assert sorted(sliding_windows(forwarded)) == sorted(
        set(sliding_windows(strings)) if is_split else []
    )
