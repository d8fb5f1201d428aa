"""Jobs that build classifier prompts, parse model responses and audit stored labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.analytics import audit, labelling
from tocsin.plans.common import keyword_classifier
from tocsin.sources.tables import read_table


def classifier_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-shot prompt for every stored title."""
    return labelling.build_classifier_prompts(
        read_table(spark, data_dir, "stored_posts")
    )


def extract_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the label from each logged model response and pair it with the input title."""
    return labelling.parse_response_labels(
        read_table(spark, data_dir, "classifier_calls")
    )


def classify_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged batch's labels after retries, using ``none`` for failed batches."""
    return labelling.resolve_batch_labels(
        read_table(spark, data_dir, "classifier_calls")
    )


def keyword_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of stored labels against keyword classifier labels."""
    posts = read_table(spark, data_dir, "stored_posts", spread=True)
    return labelling.label_agreement(posts, keyword_classifier(spark, data_dir)).toDF(
        "stored_label", "keyword_label", "posts", "share_of_stored", "share_of_keyword"
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines stored with conflicting labels, and return the majority label of each."""
    return labelling.find_label_conflicts(read_table(spark, data_dir, "stored_posts"))


def classifier_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges in which every stored post was labelled ``none``."""
    return audit.find_classifier_outages(read_table(spark, data_dir, "stored_posts"))
