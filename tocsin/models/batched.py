"""Batch inference with any Python model on the executors, with retries and a fallback."""

from __future__ import annotations

import logging
import sys
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tocsin.functions.batches import batch_udf
from tocsin.functions.labels import INSTRUCTION, build_prompt, extract_label
from tocsin.models.inference import TextModel, classify_posts

Predict = Callable[[list[str]], Sequence[Any]]

# Retryable errors, such as those from an overloaded service. Other errors are not retried.
TRANSIENT_ERRORS = (ConnectionError, TimeoutError)


@dataclass(frozen=True)
class BatchedModel:
    """A batch inference wrapper. ``load`` returns a function that gives one prediction per text.

    ``load`` runs once per Python worker. Null texts are skipped, and texts are deduplicated within
    each Arrow batch. Transient errors are retried up to ``retries`` times with exponential backoff.
    If a call ultimately fails, its texts get null predictions and the error is recorded in
    ``error_column``, if set; with ``strict``, the job fails instead. A failure to load the model
    always fails the job. Encoders should be given a unique ``name``.
    """

    load: Callable[[], Predict]
    answer_type: str = "string"
    batch_size: int = 100
    retries: int = 3
    backoff_seconds: float = 1.0
    strict: bool = False
    error_column: str | None = None
    name: str = "unnamed model"
    cache_key: str = field(default_factory=lambda: uuid.uuid4().hex, repr=False)

    def annotate(self, df: DataFrame, text: Column, output: str) -> DataFrame:
        result_schema = f"answer {self.answer_type}, error string"
        arrow_type = to_arrow_type(StructType.fromDDL(result_schema))

        @batch_udf(result_schema)
        def predict_batch(texts: pa.Array) -> pa.Array:
            encoded = texts.dictionary_encode()
            distinct_texts = encoded.dictionary.to_pylist()
            results = []
            for start in range(0, len(distinct_texts), self.batch_size):
                results += self._replies(
                    distinct_texts[start : start + self.batch_size]
                )
            return pa.array(results, arrow_type).take(encoded.indices)

        # Mark the UDF as nondeterministic so that Spark never duplicates the call into a filter.
        result_df = df.withColumn("reply", predict_batch.asNondeterministic()(text))
        if self.error_column:
            result_df = result_df.withColumn(self.error_column, F.col("reply.error"))
        return result_df.withColumn(output, F.col("reply.answer")).drop("reply")

    def _replies(self, texts: list[str]) -> list[tuple[Any, str | None]]:
        predict = _load_once_per_worker(self.cache_key, self.load)
        try:
            predictions = self._with_retries(predict, texts)
            if len(predictions) != len(texts):
                raise ValueError(f"{len(predictions)} answers for {len(texts)} texts")
        except Exception as exc:
            if self.strict:
                raise
            logging.getLogger(__name__).warning(
                "No answer for %d texts: %r", len(texts), exc
            )
            return [(None, repr(exc))] * len(texts)
        return [(prediction, None) for prediction in predictions]

    def _with_retries(self, predict: Predict, texts: list[str]) -> Sequence[Any]:
        for attempt in range(self.retries):
            try:
                return predict(texts)
            except TRANSIENT_ERRORS:
                time.sleep(self.backoff_seconds * 2**attempt)
        return predict(texts)


@dataclass(frozen=True)
class PromptedClassifier:
    """A classifier that prompts a text generator and parses the label from its response."""

    generator: TextModel
    instruction: str = INSTRUCTION

    def annotate(self, df: DataFrame, text: Column, output: str) -> DataFrame:
        responses = self.generator.annotate(
            df, build_prompt(text, self.instruction), output
        )
        return responses.withColumn(output, extract_label(output))


def classify_with_fallback(posts: DataFrame, classifier: BatchedModel) -> DataFrame:
    """Classify posts, falling back to ``none`` on failure with the cause in ``classify_error``."""
    return classify_posts(
        posts, replace(classifier, strict=False, error_column="classify_error")
    )


def _load_once_per_worker(key: str, load: Callable[[], Predict]) -> Predict:
    # Task code is unpickled for every task, so a cache in its globals would not persist.
    cache = vars(sys.modules.setdefault("tocsin_loaded", ModuleType("tocsin_loaded")))
    if key not in cache:
        cache[key] = load()
    return cache[key]
