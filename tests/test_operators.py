"""Tests for generic DataFrame operators, including brute-force comparisons on skewed data."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import at, create_df, get_executed_plan, values
from tocsin.functions.times import MINUTE
from tocsin.operators import components
from tocsin.operators.filters import (
    exclude_none,
    filter_crisis_posts,
    with_processing_time,
)
from tocsin.operators.joins import join_next_event, salted_lookup
from tocsin.operators.ranking import dedupe_titles
from tocsin.operators.timeseries import (
    resample_counts,
    throttle_events,
    with_session_start,
)


def test_charts_and_feeds_filter_labels_differently(spark):
    labels = create_df(
        spark, [(None,), ("",), ("none",), ("None",), ("war",)], "crisis_type string"
    )
    assert values(filter_crisis_posts(labels)) == ["None", "war"]
    assert values(exclude_none(labels)) == [None, "", "None", "war"]


def test_processing_time_can_be_overridden(spark):
    assert values(with_processing_time(spark.range(1), at("12:00"))) == [
        (0, at("12:00"))
    ]


def test_dedupe_titles_keeps_first_occurrence_and_is_idempotent(spark):
    df = create_df(
        spark,
        list(enumerate([" Flood", "flood", "\t", None, "flood!"])),
        "n int, title string",
    )
    deduped_df = dedupe_titles(df, ["n"])
    assert (
        values(deduped_df)
        == values(dedupe_titles(deduped_df, ["n"]))
        == [(0, " Flood"), (4, "flood!")]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_join_and_spreads_hot_key_across_partitions(
    spark, set_conf, how
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(9_000).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, nullif(id % 501, 7))")
    )
    lookup_df = spark.range(400).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    joined_df = salted_lookup(skewed_df, lookup_df, ["key"], "id", how)
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", how))
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 2_000
    )


def test_join_next_event_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_rows(count):
        step = timedelta(seconds=10)
        return [
            (rng.choice("aaabc"), at("12:00") + rng.randrange(200) * step, n)
            for n in range(count)
        ]

    rows = generate_rows(400)
    events = [event for event in generate_rows(120) if event[0] != "c"]
    dfs = (
        create_df(spark, data, "key string, time timestamp, n int")
        for data in (rows, events)
    )
    actual = values(
        join_next_event(*dfs, "key", "time", "n"),
        "n",
        F.col("next_event.n").alias("next"),
    )
    candidates_per_row = (
        [e for e in events if e[0] == key and e[1] >= time] for key, time, _ in rows
    )
    assert actual == [
        (n, min(candidates)[2] if candidates else None)
        for n, candidates in enumerate(candidates_per_row)
    ]


def test_resampling_fills_gaps_within_each_group_only(spark):
    counts = [
        ("a", at("10:05"), 1),
        ("a", at("10:29"), 2),
        ("a", at("11:10"), 1),
        ("b", at("09:00"), 5),
    ]
    df = create_df(
        spark, [*counts, ("b", None, 9)], "key string, date timestamp, count long"
    )
    assert values(resample_counts(df, by=["key"])) == [
        ("a", at("10:00"), 3),
        ("a", at("10:30"), 0),
        ("a", at("11:00"), 1),
        ("b", at("09:00"), 5),
    ]


def test_resampling_long_gap_emits_each_bin_once(spark):
    df = create_df(
        spark,
        [(at("2023-12-01 00:00"), 1), (at("00:00"), 2)],
        "date timestamp, count long",
    )
    resampled_df = resample_counts(df, MINUTE)
    expected_bins = 50 * 24 * 60 + 1
    assert values(
        resampled_df.agg(F.count("*"), F.count_distinct("date"), F.sum("count"))
    ) == [(expected_bins, expected_bins, 3)]


def test_long_interval_keeps_session_open_across_nested_intervals(spark):
    intervals = [
        ("10:00", "10:50"),
        ("10:05", "10:06"),
        ("10:51", "10:51"),
        ("10:52:01", "10:53"),
    ]
    rows = [("k", at(start), at(end)) for start, end in intervals]
    sessions = with_session_start(
        create_df(spark, rows, "k string, first_at timestamp, last_at timestamp"),
        "k",
        MINUTE,
    )
    assert values(sessions, "session_start") == [*[at("10:00")] * 3, at("10:52:01")]


def test_throttles_hot_key_without_collecting_arrays(spark):
    step_micros, count = 73_331, 200_000
    events = spark.range(count).selectExpr(
        "'hot' AS k", f"timestamp_micros(id * {step_micros}) AS at"
    )
    throttled_df = throttle_events(events, events.limit(0), "k", "at", 60 * MINUTE)
    assert "collect_" not in get_executed_plan(throttled_df)
    stride_micros = -(-3_600_000_000 // step_micros) * step_micros
    assert values(throttled_df.selectExpr("unix_micros(at)")) == list(
        range(0, count * step_micros, stride_micros)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(1_000)] + [
        (2_000, n) for n in range(2_001, 3_000)
    ]
    edges += [tuple(rng.sample(range(5_000, 6_000), 2)) for _ in range(500)]
    edges_df = create_df(
        spark, [*edges, (9_000, 9_000), (9_001, None)], "a long, b long"
    )
    actual = dict(values(components.connected_components(edges_df)))

    expected = plain.components({node for edge in edges for node in edge}, edges)
    assert {
        node: expected[component_id] for node, component_id in actual.items()
    } == expected
    assert len(set(actual.values())) == len(set(expected.values()))
