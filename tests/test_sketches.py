"""Tests for sketch-based estimates against exact counts."""

from collections import Counter
from operator import itemgetter

import numpy as np
from pyspark.sql import functions as F

from tests import plain
from tests.support import records, run_reference_sql, values
from tocsin.analytics import sketches
from tocsin.plans.signals import jobs
from tocsin.plans.statements import render_sql


def typed_posts(data_dir):
    return run_reference_sql(data_dir, render_sql("posts"))


def generate_posts(spark, count, title):
    return spark.range(count).select(
        F.col("id").cast("string").alias("author"),
        title.cast("string").alias("title"),
        F.lit("2024-01-20T12:00:00").alias("timestamp"),
        F.lit("war").alias("crisis_type"),
    )


def test_approximate_reach(spark, data_dir):
    posts = [
        post
        for post in typed_posts(data_dir)
        if post["is_crisis"] and post["event_time"]
    ]
    groups = plain.group_by(
        posts, lambda post: (post["crisis_type"], str(post["event_time"].date()))
    )
    groups |= plain.group_by(posts, lambda post: (post["crisis_type"], "all"))
    for row in records(jobs.approximate_reach(spark, data_dir)):
        group = groups.pop((row["crisis_type"], row["period"]))
        author_count = len({post["author"] for post in group if post["has_author"]})
        title_count = len({post["title_key"] for post in group} - {None})
        assert row["posts"] == len(group)
        assert abs(row["authors"] - author_count) <= max(2, 0.05 * author_count)
        assert abs(row["titles"] - title_count) <= max(2, 0.05 * title_count)
    assert not groups


def test_reach_of_large_group_ignores_duplicates_and_row_order(spark):
    posts = generate_posts(spark, 200_000, F.col("id") % 3_000)
    baseline = values(
        sketches.approximate_reach(posts.coalesce(1)), "authors", "titles"
    )
    with_duplicates = values(
        sketches.approximate_reach(posts.union(posts).repartition(5)),
        "authors",
        "titles",
    )
    assert baseline == with_duplicates
    assert np.allclose(baseline, (200_000, 3_000), rtol=0.03)


def test_lag_percentiles(spark, data_dir):
    posts = [post for post in typed_posts(data_dir) if post["event_time"]]
    groups = plain.group_by(
        posts, lambda post: (post["platform"], post["processing_time"].date())
    )
    for row in records(jobs.lag_percentiles(spark, data_dir)):
        group = groups.pop((row["platform"], row["day"]))
        lags = np.array(
            [(p["processing_time"] - p["event_time"]).total_seconds() for p in group]
        )
        assert (row["posts"], row["max_lag"]) == (len(lags), lags.max())
        assert row["p50"] <= row["p90"] <= row["p99"]
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), itemgetter("p50", "p90", "p99")(row)
        ):
            assert estimate in lags
            assert np.mean(lags <= estimate) >= quantile - 0.005
            assert np.mean(lags < estimate) <= quantile + 0.005
    assert not groups


def check_frequent(rows, counts):
    total = counts.total()
    assert {row["total"] for row in rows} == {total}
    estimates = {row["title_key"]: row["estimate"] for row in rows}
    assert {key for key, count in counts.items() if count >= 0.002 * total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.001 * total >= abs(estimate - counts[key])


def test_frequent_titles(spark, data_dir):
    keys = (post["title_key"] for post in typed_posts(data_dir) if post["is_crisis"])
    check_frequent(
        records(jobs.frequent_titles(spark, data_dir)), Counter(filter(None, keys))
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title = F.expr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 = 0 THEN int(sqrt(id % 9973)) ELSE id END"
    )
    posts = generate_posts(spark, 600_000, title)
    counts = Counter(dict(values(posts.groupBy("title").count())))
    check_frequent(records(sketches.frequent_titles(posts)), counts)
