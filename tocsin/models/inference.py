"""Batch and streaming inference on posts with pluggable models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.labels import allowed_or_none
from tocsin.functions.text import is_blank, strip

ENGLISH = "en"

# Detect the language from a prefix only, so that a later quotation cannot change the result.
LANGUAGE_PREFIX_CHARS = 100


class TextModel(Protocol):
    """A model that predicts one value per text: a label, a language or a vector."""

    def annotate(self, rows: DataFrame, text: Column, output: str) -> DataFrame:
        """Set column ``output`` to the prediction for ``text``, row by row without a shuffle."""


class Encoder(TextModel, Protocol):
    """An embedding model. Vectors from encoders with the same ``name`` are comparable."""

    name: str


@dataclass(frozen=True)
class ExpressionModel:
    """A model defined by a column expression or UDF over the text."""

    expression: Callable[[Column], Column]
    name: str = "unnamed expression"

    def annotate(self, rows: DataFrame, text: Column, output: str) -> DataFrame:
        return rows.withColumn(output, self.expression(text))


def validate_labels(posts: DataFrame) -> DataFrame:
    """Replace every ``crisis_type`` that is not exactly an allowed label with ``none``."""
    return posts.withColumn("crisis_type", allowed_or_none(F.col("crisis_type")))


def classify_posts(posts: DataFrame, classifier: TextModel) -> DataFrame:
    """Set ``crisis_type``, using ``none`` for blank titles, model failures and invalid labels."""
    has_title = ~is_blank("title")
    classified = classifier.annotate(
        posts, F.when(has_title, F.col("title")), "crisis_type"
    )
    return validate_labels(
        classified.withColumn("crisis_type", F.when(has_title, F.col("crisis_type")))
    )


def opening(text: Column | str) -> Column:
    """Return the prefix of ``text`` used for language detection, stripped after truncation."""
    return strip(F.substring(text, 1, LANGUAGE_PREFIX_CHARS))


def detect_language(
    df: DataFrame, detector: TextModel, text: Column | str = "title"
) -> DataFrame:
    """Add ``lang``, which is null where detection fails or is inconclusive."""
    return detector.annotate(df, opening(text), "lang")


def filter_language(
    df: DataFrame,
    detector: TextModel,
    text: Column | str = "title",
    lang: str = ENGLISH,
) -> DataFrame:
    """Keep the rows whose ``text`` is detected as ``lang``."""
    return (
        detect_language(df, detector, text).filter(F.col("lang") == lang).drop("lang")
    )


def embed_titles(posts: DataFrame, encoder: TextModel) -> DataFrame:
    """Embed each full, stripped title as ``vector``. Posts with blank titles are dropped."""
    return encoder.annotate(posts.filter(~is_blank("title")), strip("title"), "vector")
