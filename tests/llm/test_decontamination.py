"""Tests for detecting and dropping documents that contain benchmark items."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import sorted_rows, documents, replace_random_words, random_text
from tests.support import create_df, read_table_records
from tocsin.llm import decontamination, jobs
from tocsin.llm.decontamination import drop_contaminated, find_contamination

ITEMS_SCHEMA = "item_id bigint, text string"


def check_matches(spark, rows, items):
    actual = sorted_rows(
        find_contamination(
            documents(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
        )
    )
    assert actual == sorted_rows(brute_force.find_contained_items(rows, items))
    return [row[0] for row in actual if row[1]]


def test_job_matches_brute_force(spark, sample_dir, sample_rows):
    items = [tuple(row.values()) for row in read_table_records(sample_dir, "benchmark")]
    expected = [
        (
            doc_id,
            is_contaminated,
            len(item_ids),
            containment,
            ",".join(map(str, item_ids)),
        )
        for doc_id, is_contaminated, item_ids, containment in brute_force.find_contained_items(
            sample_rows, items
        )
    ]
    assert any(row[1] for row in expected)
    assert sorted_rows(jobs.contamination(spark, sample_dir)) == sorted_rows(expected)


def test_handles_edge_case_rows_and_items(spark, odd_rows):
    suffix = " ".join(random_text("long", 120_000).split()[-6:])
    items = [
        (0, None),
        (1, ""),
        (2, "?!"),
        (3, "One id."),
        (4, "two"),
        (5, suffix),
        (5, suffix),
    ]
    assert set(check_matches(spark, odd_rows, items)) == (
        {8, 11, 12} if odd_rows else set()
    )


def test_detects_short_items_and_items_in_unspaced_scripts(spark):
    # The benchmark items and documents are synthetic test data.
    item_texts = [
        "Zugzwang",
        "blue whale",
        "name three primes",
        "Who wrote this play?",
        "太阳系中最大的行星是哪一颗",
        "コーヒーを飲みますか",
        "แมวชอบกินปลา",
    ]
    texts = [
        f"{random_text(i, 200)} “{item_text}” {random_text(-i - 1, 200)}"
        for i, item_text in enumerate(item_texts)
    ]
    texts += [
        f"请问{item_texts[4]}呢？",
        f"朝は{item_texts[5]}と聞いた。",
        "a whale is blue",
        "太阳系中有行星",
    ]
    rows = list(enumerate(texts))
    items = list(enumerate(item_texts))
    assert check_matches(spark, rows, items) == list(range(9))
    clean_df = drop_contaminated(
        documents(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [9, 10]


def test_empty_benchmark_matches_nothing(spark):
    assert check_matches(spark, [(0, random_text(0, 20))], []) == []


def test_threshold_is_inclusive_and_matching_ignores_case_and_punctuation(spark):
    words = [f"wörd{i}" for i in range(14)]
    words_with_gap = [*words[:9], random_text(0, 500), *words[5:]]
    texts = [
        " ".join(words[:12]),
        " ".join(words[:11]),
        "!! ".join(words).upper(),
        " ".join(words_with_gap),
    ]
    assert check_matches(spark, list(enumerate(texts)), [(0, " ".join(words))]) == [
        0,
        2,
        3,
    ]


def test_detects_items_of_varying_size_across_blocks(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", 30_000)
    items = [
        (item_id, random_text(item_id, 5 + item_id**2 // 4)) for item_id in range(40)
    ]
    texts = [
        f"{random_text(-i - 0.5, 300)} {replace_random_words(items[i % 40][1], i, i % 7)} {items[i % 3][1]} {i}"
        for i in range(200)
    ]
    assert (
        len(
            check_matches(
                spark, list(enumerate([*texts, random_text("clean", 300)])), items
            )
        )
        == 200
    )


@pytest.mark.parametrize("block_bytes", [decontamination.MAX_BLOCK_BYTES, 200])
def test_drop_contaminated_keeps_clean_rows_with_the_same_id(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BLOCK_BYTES", block_bytes)
    item_text = random_text(0, 20)
    docs = documents(
        spark, [(1, f"so {item_text}"), (1, "clean"), (None, item_text), (None, None)]
    )
    clean_df = drop_contaminated(
        docs, create_df(spark, [(None, item_text)], ITEMS_SCHEMA)
    )
    assert sorted_rows(clean_df) == [
        row for row in sorted_rows(docs) if row[1] in ("clean", None)
    ]
