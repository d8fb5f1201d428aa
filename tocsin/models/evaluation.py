"""Classifier evaluation: holdout splits, confusion matrices and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.hashing import uniform_hash

_HASH_BUCKETS = 1_000


def mark_holdout(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Deterministically flag about ``fraction`` of the distinct keys as ``held_out``."""
    bucket = F.floor(uniform_hash(key) * _HASH_BUCKETS)
    bucket_sizes = df.groupBy(bucket.alias("lot")).agg(
        F.count_distinct(key).alias("keys")
    )
    (threshold,) = bucket_sizes.agg(
        F.percentile("lot", fraction, F.col("keys"))
    ).first()
    return df.withColumn("held_out", bucket < (threshold or 0))


def confusion_matrix(df: DataFrame, actual_col: str, predicted_col: str) -> DataFrame:
    """Count ``posts`` per (actual, predicted) pair, with the pair's share of each label's posts.

    On the diagonal, ``share_of_actual`` is the recall and ``share_of_predicted`` the precision.
    """
    post_count = F.col("posts")
    pair_counts = df.groupBy(actual_col, predicted_col).agg(F.count("*").alias("posts"))
    return pair_counts.withColumns(
        {
            "share_of_actual": post_count
            / F.sum(post_count).over(Window.partitionBy(actual_col)),
            "share_of_predicted": post_count
            / F.sum(post_count).over(Window.partitionBy(predicted_col)),
        }
    )


def classification_metrics(
    df: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Return ``precision`` and ``recall`` per ``label``, with overall ``accuracy`` on every row."""
    post_count, label = F.col("posts"), F.col("label")
    is_actual = label == F.col(actual_col)
    is_predicted = label == F.col(predicted_col)
    per_label = (
        df.groupBy(actual_col, predicted_col)
        .agg(F.count("*").alias("posts"))
        .withColumn(
            "label", F.explode(F.array_distinct(F.array(actual_col, predicted_col)))
        )
        .groupBy(label)
        .agg(
            F.sum(post_count * is_actual.cast("long")).alias("posts"),
            F.sum(post_count * is_predicted.cast("long")).alias("predictions"),
            F.sum(post_count * (is_actual & is_predicted).cast("long")).alias(
                "correct"
            ),
        )
    )
    global_window = Window.partitionBy()
    return per_label.withColumns(
        {
            "precision": F.try_divide("correct", "predictions"),
            "recall": F.try_divide("correct", "posts"),
            "accuracy": F.sum("correct").over(global_window)
            / F.sum("posts").over(global_window),
        }
    )
