"""Tests for model integration: batching, retries, fallback and the HTTP client."""

import io
import json
import urllib.error
import urllib.request
import uuid

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, values
from tocsin.models import lexical, specs
from tocsin.models.batched import BatchedModel, classify_with_fallback
from tocsin.models.inference import ExpressionModel, classify_posts, detect_language
from tocsin.models.service import service_classifier


def titled(spark, *titles):
    return create_df(spark, [(title,) for title in titles], "title string").coalesce(1)


def make_flaky_model(num_failures, error_type):
    def load():
        pending_errors = [error_type("down")] * num_failures

        def predict(texts):
            if pending_errors:
                raise pending_errors.pop()
            return ["war"] * len(texts)

        return predict

    return BatchedModel(load, backoff_seconds=0)


def test_unknown_labels_and_blank_titles_map_to_none(spark):
    labelled = classify_posts(
        titled(spark, "war", "War", None), ExpressionModel(lambda text: text)
    )
    assert values(labelled) == [(None, "none"), ("War", "none"), ("war", "war")]
    constant_model = ExpressionModel(lambda text: F.lit("war"))
    assert values(
        classify_posts(titled(spark, "\t"), constant_model), "crisis_type"
    ) == ["none"]


@pytest.mark.parametrize(
    ("classifier", "expected"),
    [
        (make_flaky_model(3, ConnectionError), ("war", None)),
        (make_flaky_model(4, TimeoutError), ("none", "TimeoutError('down')")),
        (make_flaky_model(1, KeyError), ("none", "KeyError('down')")),
        (
            BatchedModel(lambda: lambda texts: ["war"]),
            ("none", "ValueError('1 answers for 2 texts')"),
        ),
    ],
    ids=["three retries", "no fourth", "final failure", "short reply"],
)
def test_retries_and_fallback(spark, classifier, expected):
    labelled = classify_with_fallback(titled(spark, "a", "b"), classifier)
    assert values(labelled, "crisis_type", "classify_error") == [expected] * 2


def test_model_receives_deduplicated_texts_in_batches_of_configured_size(spark):
    echo_model = BatchedModel(
        lambda: lambda texts: ["".join(texts)] * len(texts), batch_size=2
    )
    annotated = echo_model.annotate(
        titled(spark, "a", "a", None, "b", "c"), F.col("title"), "batch"
    )
    assert values(annotated) == [
        (None, None),
        ("a", "ab"),
        ("a", "ab"),
        ("b", "ab"),
        ("c", "c"),
    ]


def test_model_is_loaded_per_worker_not_per_task(spark):
    def load():
        load_id = uuid.uuid4().hex
        return lambda texts: [load_id] * len(texts)

    num_tasks = 16 * spark.sparkContext.defaultParallelism
    df = spark.range(num_tasks, numPartitions=num_tasks)
    load_ids = set(
        values(
            BatchedModel(load).annotate(df, F.col("id").cast("string"), "load"), "load"
        )
    )
    assert len(load_ids) < num_tasks / 2


def test_lexical_models_handle_term_lists_above_inline_limit(spark):
    filler_terms = spark.range(lexical.MAX_INLINE_TERMS).selectExpr(
        "'w' || id AS term", "'war' crisis_type"
    )
    terms = filler_terms.union(
        create_df(spark, [("the", "crime")], "term string, crisis_type string")
    )
    posts = titled(spark, "The W19999 w1", "w0 the", "calm", None)
    labelled = classify_posts(posts, lexical.KeywordClassifier.from_table(terms))
    detector = lexical.StopWordDetector.from_table(terms.toDF("word", "lang"))
    assert values(
        detect_language(labelled, detector), "title", "crisis_type", "lang"
    ) == [
        (None, "none", None),
        ("The W19999 w1", "crime", "war"),
        ("calm", "none", None),
        ("w0 the", "war", None),
    ]


def test_loads_custom_model_by_import_path(spark):
    spec = "python:tocsin.models.lexical:DEFAULT_ENCODER"
    assert specs.load_model(spark, specs.ENCODERS, spec) is lexical.DEFAULT_ENCODER


def test_unknown_model_type_is_reported_in_error(spark):
    with pytest.raises(ValueError, match="'magic'; choose from hashing"):
        specs.load_model(spark, specs.ENCODERS, "magic:somewhere")


def test_service_client_sends_titles_and_distinguishes_transient_from_permanent_errors(
    monkeypatch,
):
    statuses = [200, 503, 422]

    def fake_urlopen(request, timeout):
        assert (json.loads(request.data), timeout) == ({"inputs": ["a"]}, 60)
        if (status := statuses.pop(0)) != 200:
            raise urllib.error.HTTPError(request.full_url, status, "", {}, io.BytesIO())
        return io.BytesIO(b'{"labels": ["war"]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    predict = service_classifier("http://classifier.example/labels").load()
    assert predict(["a"]) == ["war"]
    with pytest.raises(ConnectionError):
        predict(["a"])
    with pytest.raises(urllib.error.HTTPError):
        predict(["a"])
