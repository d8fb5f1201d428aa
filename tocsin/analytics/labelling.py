"""Label extraction from the model service's call log, and quality checks on stored labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.labels import build_prompt, extract_label, is_valid_label
from tocsin.functions.text import strip
from tocsin.models.evaluation import confusion_matrix
from tocsin.models.inference import TextModel, classify_posts
from tocsin.models.service import RETRYABLE_STATUSES
from tocsin.operators.filters import filter_has_title
from tocsin.operators.ranking import first_per_key, top_per_key


def build_classifier_prompts(posts: DataFrame) -> DataFrame:
    """Build the zero-shot prompt for every post with a non-null title, including blank titles."""
    return posts.filter(F.col("title").isNotNull()).select(
        "record_id",
        strip("title").alias("input_text"),
        build_prompt("title").alias("prompt"),
    )


def parse_response_labels(calls: DataFrame) -> DataFrame:
    """Return one row per logged model output, with its input title and parsed label."""
    # Zip before exploding to avoid copying a call's full input array onto every output row.
    pairs = F.slice(F.arrays_zip("outputs", "inputs"), 1, F.array_size("outputs"))
    return calls.select(
        "call_id", F.posexplode(pairs).alias("position", "pair")
    ).select(
        "call_id",
        "position",
        F.col("pair.inputs").alias("title"),
        F.col("pair.outputs").alias("raw_output"),
        extract_label("pair.outputs").alias("crisis_type"),
    )


def resolve_batch_labels(calls: DataFrame, retries: int = 3) -> DataFrame:
    """Resolve the final labels for each batch from its logged attempts.

    Timeouts and gateway errors are retried up to ``retries`` times; any other outcome is final.
    Unless the final attempt has a complete response, the batch is marked ``failed`` and all its
    labels are ``none``.
    """
    status = F.col("http_status")
    attempts = top_per_key(calls, ["batch_id"], ["called_at", "call_id"], retries + 1)
    non_retryable_rank = F.when(~status.isin(*RETRYABLE_STATUSES), F.col("rank"))
    final_attempts = first_per_key(
        attempts.withColumns(
            {"attempts": F.col("rank"), "decisive": non_retryable_rank}
        ),
        ["batch_id"],
        [F.asc_nulls_last("decisive"), F.desc("attempts")],
    )
    is_complete = (status == 200) & (F.array_size("outputs") == F.array_size("inputs"))
    outputs = (
        F.when(is_complete, F.col("outputs")).otherwise(F.array()).alias("outputs")
    )
    return final_attempts.select(
        "batch_id",
        "attempts",
        (~is_complete.eqNullSafe(True)).alias("failed"),
        F.posexplode(F.arrays_zip("inputs", outputs)).alias("position", "pair"),
    ).select(
        "batch_id",
        "position",
        F.col("pair.inputs").alias("title"),
        extract_label("pair.outputs").alias("crisis_type"),
        "attempts",
        "failed",
    )


def label_agreement(posts: DataFrame, classifier: TextModel) -> DataFrame:
    """Return the confusion matrix of valid ``stored_label`` vs. the classifier's ``new_label``."""
    stored = posts.filter(is_valid_label()).select(
        "title", F.col("crisis_type").alias("stored_label")
    )
    reclassified = classify_posts(stored, classifier).withColumnRenamed(
        "crisis_type", "new_label"
    )
    return confusion_matrix(reclassified, "stored_label", "new_label")


def find_label_conflicts(posts: DataFrame) -> DataFrame:
    """Find titles with multiple valid labels and their most frequent one, breaking ties by name."""
    label_counts = (
        filter_has_title(posts.filter(is_valid_label()))
        .groupBy("title_key", "crisis_type")
        .count()
    )
    majority_label = F.min_by("crisis_type", F.struct(-F.col("count"), "crisis_type"))
    return (
        label_counts.groupBy("title_key")
        .agg(
            F.sum("count").alias("posts"),
            F.count("*").alias("labels"),
            majority_label.alias("majority_label"),
            F.max("count").alias("majority_posts"),
        )
        .filter(F.col("labels") > 1)
    )


def repair_invalid_labels(posts: DataFrame, classifier: TextModel) -> DataFrame:
    """Reclassify posts with a missing or invalid label and return ``(record_id, crisis_type)``."""
    invalid_posts = posts.filter(~is_valid_label()).select("record_id", "title")
    return classify_posts(invalid_posts, classifier).select("record_id", "crisis_type")
