"""Model registries and loading from ``kind:location`` config strings."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from tocsin.models.inference import TextModel
from tocsin.models.learned import LearnedClassifier
from tocsin.models.lexical import DEFAULT_ENCODER, KeywordClassifier, StopWordDetector
from tocsin.models.service import service_classifier
from tocsin.models.title_encoder import LearnedEncoder

ModelRegistry = Mapping[str, Callable[[SparkSession, str], TextModel]]


def _import_model(spark: SparkSession, name: str) -> TextModel:
    """Import a user-defined model, such as a ``BatchedModel``, given as ``module:attribute``."""
    return pkgutil.resolve_name(name)


CLASSIFIERS: ModelRegistry = {
    "keywords": lambda spark, path: KeywordClassifier.from_table(
        spark.read.parquet(path)
    ),
    "learned": LearnedClassifier.load,
    "python": _import_model,
    "service": lambda spark, url: service_classifier(url),
}
DETECTORS: ModelRegistry = {
    "stop-words": lambda spark, path: StopWordDetector.from_table(
        spark.read.parquet(path)
    ),
    "learned": LearnedClassifier.load,
    "python": _import_model,
}
ENCODERS: ModelRegistry = {
    "hashing": lambda spark, _: DEFAULT_ENCODER,
    "learned": LearnedEncoder,
    "python": _import_model,
}


def load_model(spark: SparkSession, registry: ModelRegistry, spec: str) -> TextModel:
    """Load a model from ``registry`` by ``spec``, such as ``learned:hdfs:///models/titles``."""
    kind, _, location = spec.partition(":")
    if kind not in registry:
        raise ValueError(
            f"Unknown kind of model {kind!r}; choose from {', '.join(registry)}"
        )
    return registry[kind](spark, location)
