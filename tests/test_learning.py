"""Tests for trained models, evaluated on held-out data."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import (
    assert_same_rows,
    at,
    normalize_valid_vectors,
    create_df,
    records,
    stored_posts,
    read_table_records,
    values,
    write_tables,
)
from tocsin.analytics.forecast import forecast_volume
from tocsin.models.inference import classify_posts, detect_language, embed_titles
from tocsin.models.learned import LearnedClassifier
from tocsin.plans.learning import jobs
from tocsin.schemas import MESSAGE_KEY_FIELDS
from tocsin.taxonomy import CRISIS_TYPES, LABELS


def check_predictions(rows, key, test_items, get_feature):
    """Assert one prediction per test item, determined only by its feature, and return accuracy."""
    features = {item[key]: get_feature(item) for item in test_items}
    stored_labels = sorted((item[key], item["crisis_type"]) for item in test_items)
    assert sorted((row[key], row["stored_label"]) for row in rows) == stored_labels
    assert all(
        row["predicted"] in LABELS and 0 <= row["confidence"] <= 1 for row in rows
    )
    predictions = {
        (features[row[key]], row["predicted"], row["confidence"]) for row in rows
    }
    assert len(predictions) == len(set(features.values()))
    return np.mean(
        [
            r["predicted"] == r["stored_label"]
            for r in rows
            if r["stored_label"] in LABELS
        ]
    )


def required_accuracy(train_size, thresholds):
    """Return the minimum accuracy required for the given training set size."""
    return max(
        (
            accuracy
            for min_size, accuracy in thresholds.items()
            if train_size >= min_size
        ),
        default=0,
    )


def titled_posts(data_dir):
    return [
        post
        for post in read_table_records(data_dir, "stored_posts")
        if plain.title_key(post["title"])
    ]


def test_title_classifier(spark, data_dir, tmp_path):
    rows = records(jobs.learn_title_classifier(spark, data_dir, str(tmp_path)))
    splits = plain.group_by(
        titled_posts(data_dir), lambda p: p["processing_time"] >= at(jobs.TEST_FROM)
    )
    accuracy = check_predictions(
        rows, "record_id", splits[True], lambda p: plain.title_key(p["title"])
    )
    train_size = sum(post["crisis_type"] in LABELS for post in splits[False])
    assert accuracy >= required_accuracy(train_size, {3_000: 0.72, 30_000: 0.8})

    label_pairs = [
        (r["stored_label"], r["predicted"]) for r in rows if r["stored_label"] in LABELS
    ]
    (war_metrics,) = records(
        spark.read.json(f"{tmp_path}/scores").filter("label = 'war'")
    )
    assert war_metrics["accuracy"] == pytest.approx(accuracy)
    assert war_metrics["recall"] == pytest.approx(
        np.mean(
            [predicted == "war" for actual, predicted in label_pairs if actual == "war"]
        )
    )
    assert war_metrics["precision"] == pytest.approx(
        np.mean(
            [actual == "war" for actual, predicted in label_pairs if predicted == "war"]
        )
    )


def test_holdout_labels_do_not_leak_into_title_classifier(spark, awkward_dir, tmp_path):
    posts = read_table_records(awkward_dir, "stored_posts")
    relabelled = [
        p | {"crisis_type": "crime"} if p["processing_time"] >= at("08:00") else p
        for p in posts
    ]
    before, after = (
        records(
            jobs.learn_title_classifier(spark, input_dir, test_from=at("08:00")).drop(
                "stored_label"
            )
        )
        for input_dir in (
            awkward_dir,
            write_tables(tmp_path, stored_posts=relabelled[::-1]),
        )
    )
    assert_same_rows(before, after)


def test_classifier_is_robust_to_duplicates_with_label_noise(spark, tmp_path):
    labels = F.lit(list(LABELS))
    true_label, random_label = (
        labels[F.pmod(n, F.lit(11)).cast("int")] for n in ("id", F.hash("id"))
    )
    posts = spark.range(110 * 300).select(
        F.concat_ws(" ", F.lit("news of"), true_label, F.col("id") % 110).alias(
            "title"
        ),
        F.when(F.xxhash64("id") % 10 == 0, random_label)
        .otherwise(true_label)
        .alias("label"),
        true_label.alias("true_label"),
    )
    classifier = LearnedClassifier.train(
        "title", posts, F.col("title"), "label", str(tmp_path)
    )
    predictions = classifier.predict(
        posts.select("title", "true_label").distinct(), F.col("title")
    )
    assert predictions.filter("predicted != true_label").isEmpty()


def test_stream_learned_labels(spark, data_dir):
    rows = records(jobs.stream_learned_labels(spark, data_dir))
    predictions = [
        (plain.title_key(row["title"]), row.pop("crisis_type")) for row in rows
    ]
    columns = (*MESSAGE_KEY_FIELDS, "title")
    assert_same_rows(
        rows, [{c: m[c] for c in columns} for m in plain.labelled_messages(data_dir)]
    )
    assert (
        len(set(predictions)) == len(dict(predictions))
        and dict(predictions)[""] == "none"
    )
    assert {label for _, label in predictions} <= set(LABELS)

    train_posts = [
        post for post in titled_posts(data_dir) if post["crisis_type"] in LABELS
    ]
    train_pairs = {
        (plain.title_key(post["title"]), post["crisis_type"]) for post in train_posts
    }
    train_titles = dict(train_pairs)
    agreement = np.mean(
        [pair in train_pairs for pair in predictions if pair[0] in train_titles]
    )
    assert agreement >= required_accuracy(len(train_posts), {3_000: 0.75})


def test_vector_classifier(spark, data_dir):
    points, _ = normalize_valid_vectors(read_table_records(data_dir, "post_vectors"))
    splits = plain.group_by(points, lambda point: point["source"] == "Google News RSS")
    rows = records(jobs.learn_vector_classifier(spark, data_dir))
    accuracy = check_predictions(
        rows, "point_id", splits[True], lambda point: tuple(point["vector"])
    )
    train_size = sum(point["crisis_type"] in LABELS for point in splits[False])
    assert accuracy >= required_accuracy(train_size, {400: 0.7, 4_000: 0.78})


def test_language_detector(spark, data_dir):
    documents = {
        row["doc_id"]: (prefix, row["lang"])
        for row in read_table_records(data_dir, "documents")
        if (prefix := (row["text"] or "")[:100].strip()) and row["lang"] is not None
    }
    rows = records(jobs.learn_language_detector(spark, data_dir))
    assert sorted((r["doc_id"], r["lang"]) for r in rows) == [
        (doc_id, documents[doc_id][1]) for doc_id in sorted(documents)
    ]
    prefix_results = {
        (documents[row["doc_id"]][0], row["held_out"], row["predicted"]) for row in rows
    }
    assert len(prefix_results) == len({prefix for prefix, _ in documents.values()})
    assert 0.1 <= np.mean([held_out for _, held_out, _ in prefix_results]) <= 0.3

    train_labels = [row["lang"] for row in rows if not row["held_out"]]
    assert {row["predicted"] for row in rows} <= set(train_labels)
    assert all(row["is_english"] == (row["predicted"] == "en") for row in rows)
    accuracy = np.mean(
        [row["predicted"] == row["lang"] for row in rows if row["held_out"]]
    )
    assert accuracy >= required_accuracy(len(train_labels), {500: 0.9})


def test_forecast(spark, data_dir):
    counts = Counter(
        (post["crisis_type"], time.replace(minute=0, second=0, microsecond=0))
        for post in read_table_records(data_dir, "stored_posts")
        if post["crisis_type"] in CRISIS_TYPES
        and (time := plain.parse_iso_time(post["timestamp"]))
    )
    keys = sorted(
        (label, at(f"{hour:02d}:00")) for label in CRISIS_TYPES for hour in range(24)
    )
    rows = values(jobs.forecast_crisis_volume(spark, data_dir))
    assert [row[:3] for row in rows] == [(*key, counts[key]) for key in keys]

    actual, forecast = np.array([row[2:] for row in rows]).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    if counts.total() >= 2_000:
        history = [
            [counts[label, hour - timedelta(days)] for days in range(1, 7)]
            for label, hour in keys
        ]
        same_hour_mean = np.mean(history, axis=1)
        assert (
            np.abs(forecast - actual).mean()
            <= 1.05 * np.abs(same_hour_mean - actual).mean()
        )
        assert 0.5 <= forecast.sum() / same_hour_mean.sum() <= 2


def test_spike_on_target_day_does_not_leak_into_forecast(spark):
    history = [{"timestamp": f"2024-01-{day}T09:15:00"} for day in range(14, 20)] * 2
    spike = [{"timestamp": "2024-01-20T00:00:00"}] * 50
    forecast = forecast_volume(stored_posts(spark, history + spike), "2024-01-20")
    assert values(forecast.filter("actual > 0 OR forecast > 0")) == [
        ("war", at("00:00"), 50, 0.0),
        ("war", at("09:00"), 0, 2.0),
    ]


def test_detect_language_accepts_saved_model(spark, tmp_path):
    examples = [("the river and the town", "en"), ("der Fluss und die Stadt", "de")]
    train_df = create_df(spark, examples, "text string, lang string")
    LearnedClassifier.train("language", train_df, F.col("text"), "lang", str(tmp_path))
    test_df = create_df(spark, [("DIE STADT",), ("the rivers",)], "title string")
    detected = detect_language(test_df, LearnedClassifier.load(spark, str(tmp_path)))
    assert values(detected) == [("DIE STADT", "de"), ("the rivers", "en")]


@pytest.mark.parametrize(
    ("examples", "label"), [([], "none"), ([{"title": "a"}], "war")]
)
def test_classifier_handles_empty_or_single_class_training_data(
    spark, tmp_path, examples, label
):
    posts = stored_posts(spark, examples)
    classifier = LearnedClassifier.train(
        "title", posts, F.col("title"), "crisis_type", str(tmp_path)
    )
    labelled = classify_posts(stored_posts(spark, [{"title": "new"}]), classifier)
    assert values(labelled, "crisis_type") == [label]
