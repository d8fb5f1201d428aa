"""Tests for column expressions: fixed examples and property-based comparisons with Python."""

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain
from tests.support import at, create_df, records
from tocsin.functions import labels, posts, text, times, vectors
from tocsin.schemas import POST_SCHEMA, POST_FIELDS
from tocsin.sources import bluesky
from tocsin.sources.messages import decode_posts, encode_posts

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def many(strategy):
    return st.lists(strategy, min_size=30, max_size=60)


def evaluate(spark, function, inputs, data_type="string"):
    df = create_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [
        row["result"]
        for row in records(df.select(function(F.col("value")).alias("result")))
    ]


TEXT_CASES = {
    text.title_key: {
        "\t Flood  Ahead! ": "flood  ahead!",
        "ΟΔΟΣ": "οδος",
        "\x1c\u3000": None,
        None: None,
    },
    text.words: {
        "It's 24_h—大雨 🔥": ["it", "s", "24", "h", "大雨"],
        "İzmir": ["i̇zmir"],
        "…": [],
    },
    text.is_blank: {None: True, "\n": True, "\u200b": False},
    times.iso_to_utc: {
        "2024-01-20T12:00:00": at("12:00"),
        "2024-01-20T12:00:00.1234569999Z": at("12:00:00.123456"),
        "2024-01-20T17:30:00+05:30": at("12:00"),
        "2024-03-10T02:30:00": at("2024-03-10 02:30"),
        "2023-02-29T12:00:00Z": None,
        "0000-01-20T12:00:00Z": None,
        " 2024-01-20T12:00:00Z": None,
        "12:30:00": None,
    },
    times.rfc822_to_utc: {
        "Sat, 20 Jan 2024 07:00:00 -0500": at("12:00"),
        "20 Jan 2024 12:00:00": at("12:00"),
        "Mon, 2 Sep 2024 12:00:00 GMT": at("2024-09-02 12:00"),
        "31 Apr 2024 12:00:00 GMT": None,
        "20 Jan 2024 24:00:00 GMT": None,
        "20 Jan 2024 12:00:00 +9999": None,
    },
    labels.extract_label: {
        "Flood WARNING": "war",
        "natural disaster": "none",
        "none, war": "none",
        "war crime": "war",
        None: "none",
    },
    labels.allowed_or_none: {
        "war": "war",
        "War": "none",
        "crime ": "none",
        None: "none",
    },
    labels.card_style: {
        "pandemic": {"icon": "🦠", "color": "info"},
        None: {"icon": "⚠️", "color": "secondary"},
    },
    bluesky.at_uri_to_url: {
        "at://did:x/c/k/z": "https://bsky.app/profile/did:x/post/k/z",
        "at://did:x/c": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_cases(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_invalid_published_date_does_not_fall_back_to_updated(spark):
    def parse_entry_time(published):
        return times.parse_feed_date(published, F.lit("2024-01-20T12:00:00Z"))

    assert evaluate(spark, parse_entry_time, ["soon", "", None]) == [
        None,
        at("12:00"),
        at("12:00"),
    ]


def test_time_bins_and_dates_use_utc_before_epoch(spark):
    def extract_time_parts(time):
        half_hour = times.floor_time(time, times.HALF_HOUR)
        return F.struct(
            times.format_utc_timestamp(half_hour),
            times.utc_date(time),
            times.utc_hour(time),
        )

    (actual,) = evaluate(
        spark, extract_time_parts, [at("1969-12-31 23:59:59.5")], "timestamp"
    )
    assert list(actual.values()) == ["1969-12-31 23:30:00", date(1969, 12, 31), 23]


def test_lookback_bounds_floors_end_only_when_requested():
    assert times.lookback_bounds("2024-01-20T13:30:45+01:00", times.HOUR) == (
        times.to_utc("2024-01-20 11:30:45"),
        times.to_utc("2024-01-20 12:30:45"),
    )
    assert times.lookback_bounds(at("12:30:45"), times.HOUR, floor=True)[
        1
    ] == times.to_utc(at("12:30"))


def test_vector_validation_errors(spark):
    cases = [[0, 0], None, [1], [1, None], [math.nan, 1], [1, math.inf], [-math.inf, 1]]
    errors = evaluate(
        spark,
        lambda vector: vectors.vector_validation_error(vector, 2),
        cases,
        "array<float>",
    )
    assert errors == [
        None,
        "missing_vector",
        "wrong_size",
        "null_value",
        *["not_finite"] * 3,
    ]


def test_point_id_avoids_field_concatenation_collisions(spark):
    rows = [
        {"source": "a", "id": "b"},
        {"source": "ab"},
        {"source": "ab", "id": "", "author": "x"},
    ]
    first, second, third = records(
        create_df(spark, rows, POST_SCHEMA).select(posts.point_id().alias("id"))
    )
    assert first != second == third


@few_large_examples
@given(many(st.text(st.sampled_from(f"{text.WHITESPACE}aÉßΣ大\u200b_-1²"))))
def test_text_normalization_and_tokenization_match_python(spark, titles):
    assert evaluate(spark, text.strip, titles) == [title.strip() for title in titles]
    assert evaluate(spark, text.words, titles) == [
        plain.words(title) for title in titles
    ]
    assert evaluate(spark, text.title_key, titles) == [
        plain.title_key(t) or None for t in titles
    ]


@few_large_examples
@given(many(st.datetimes()))
def test_iso_timestamps_match_python_and_round_trip(spark, timestamps):
    iso_strings = evaluate(spark, times.utc_to_iso, timestamps, "timestamp")
    assert iso_strings == [plain.format_utc_iso(timestamp) for timestamp in timestamps]
    assert evaluate(spark, times.iso_to_utc, iso_strings) == timestamps


@few_large_examples
@given(many(st.floats(-6e10, 2e11)))
def test_epoch_to_iso_matches_python(spark, seconds):
    expected = [datetime.fromtimestamp(value, UTC).isoformat() for value in seconds]
    assert evaluate(spark, times.epoch_to_iso, seconds, "double") == expected


@few_large_examples
@given(many(st.none() | st.text()))
def test_encode_decode_round_trip(spark, texts):
    input_posts = [
        {**dict.fromkeys(POST_FIELDS, value), "source": "r/🔥🚀"} for value in texts
    ]
    assert (
        records(
            decode_posts(
                encode_posts(create_df(spark, input_posts, POST_SCHEMA))
            ).select(*POST_FIELDS)
        )
        == input_posts
    )
