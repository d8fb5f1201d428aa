"""Jobs that train models on the pipeline's own data and evaluate them on held-out data.

A job saves its model to ``model_dir``, which must be a new path, and predicts with the saved model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.analytics.forecast import forecast_volume
from tocsin.functions.labels import is_valid_label
from tocsin.functions.posts import NEWS_SOURCE
from tocsin.functions.text import is_blank
from tocsin.functions.times import TimestampLike, timestamp_literal
from tocsin.models.evaluation import mark_holdout, classification_metrics
from tocsin.models.inference import ENGLISH, opening
from tocsin.models.learned import LearnedClassifier
from tocsin.models.title_encoder import LearnedEncoder
from tocsin.models.vector_classifier import VectorClassifier
from tocsin.operators.filters import filter_has_title
from tocsin.plans import AS_OF
from tocsin.plans.common import run_to_completion
from tocsin.schemas import MESSAGE_KEY_FIELDS
from tocsin.session import materialize, new_scratch_path
from tocsin.sources.replay import TableReplay
from tocsin.sources.tables import read_table
from tocsin.storage.post_store import PostStore
from tocsin.streaming.processing import PostProcessor
from tocsin.taxonomy import NO_CRISIS

TEST_FROM = "2024-01-19 00:00:00"
HELD_OUT_SHARE = 0.2


def learn_title_classifier(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    test_from: TimestampLike = TEST_FROM,
) -> DataFrame:
    """Train a title classifier on posts before ``test_from`` and predict labels for later posts.

    Accuracy, precision and recall on the test set are written to ``model_dir/scores``.
    """
    model_dir = model_dir or new_scratch_path(spark, "title-classifier")
    posts = _read_titled_posts(spark, data_dir)
    is_test = F.col("processing_time") >= timestamp_literal(test_from)
    classifier = _train_title_classifier(posts.filter(~is_test), model_dir)
    predictions = classifier.predict(posts.filter(is_test), F.col("title"))
    results = materialize(
        _select_label_and_prediction(predictions, "record_id"), "predictions"
    )
    metrics = classification_metrics(
        results.filter(is_valid_label("stored_label")), "stored_label", "predicted"
    )
    metrics.write.json(f"{model_dir}/scores")
    return results


def stream_learned_labels(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a title classifier on all stored labels, then apply it to the message stream."""
    model_dir = model_dir or new_scratch_path(spark, "title-classifier")
    classifier = _train_title_classifier(_read_titled_posts(spark, data_dir), model_dir)
    store = PostStore(spark, new_scratch_path(spark, "store"))
    run_to_completion(
        PostProcessor(classifier, store), TableReplay(spark, data_dir, "topic_messages")
    )
    return store.scan().select(*MESSAGE_KEY_FIELDS, "title", "crisis_type")


def learn_vector_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a classifier on social post vectors and predict labels for news post vectors."""
    points = read_table(spark, data_dir, "post_vectors")
    is_news = F.col("source").eqNullSafe(NEWS_SOURCE)
    model_dir = model_dir or new_scratch_path(spark, "vector-classifier")
    classifier = VectorClassifier.train(points.filter(~is_news), model_dir)
    news_points = points.filter(is_news).select("point_id", "crisis_type", "vector")
    return _select_label_and_prediction(classifier.predict(news_points), "point_id")


def learn_language_detector(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a language detector on the text prefixes used at ingestion, with a 20% holdout."""
    documents = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "lang", opening("text").alias("opening"))
        .filter((F.col("opening") != "") & F.col("lang").isNotNull())
    )
    # Identical prefixes go to the same split, which prevents train/test leakage.
    documents = mark_holdout(
        materialize(documents, "openings"), "opening", HELD_OUT_SHARE
    )
    detector = LearnedClassifier.train(
        "language",
        documents.filter(~F.col("held_out")),
        F.col("opening"),
        "lang",
        model_dir or new_scratch_path(spark, "language-detector"),
    )
    is_english = (F.col("predicted") == ENGLISH).alias("is_english")
    predictions = detector.predict(documents, F.col("opening"))
    return predictions.select("doc_id", "lang", "held_out", "predicted", is_english)


def learn_title_encoder(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train an unsupervised encoder on the distinct titles and return each title's embedding."""
    posts = filter_has_title(read_table(spark, data_dir, "stored_posts"))
    titles = materialize(
        posts.groupBy("title_key").agg(F.count("*").alias("posts")), "titles"
    )
    encoder = LearnedEncoder.train(
        titles, model_dir or new_scratch_path(spark, "title-encoder")
    )
    return encoder.annotate(titles, F.col("title_key"), "vector")


def forecast_crisis_volume(
    spark: SparkSession, data_dir: str, day: TimestampLike = AS_OF
) -> DataFrame:
    """Forecast hourly post counts per crisis type for ``day`` from the previous six days."""
    return forecast_volume(read_table(spark, data_dir, "stored_posts"), day)


def _read_titled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_posts", spread=True).filter(
        ~is_blank("title")
    )


def _train_title_classifier(posts: DataFrame, model_dir: str) -> LearnedClassifier:
    examples = posts.filter(is_valid_label())
    return LearnedClassifier.train(
        "title", examples, F.col("title"), "crisis_type", model_dir
    )


def _select_label_and_prediction(predictions: DataFrame, key_column: str) -> DataFrame:
    stored_label = F.col("crisis_type").alias("stored_label")
    return predictions.fillna({"predicted": NO_CRISIS}).select(
        key_column, stored_label, "predicted", "confidence"
    )
