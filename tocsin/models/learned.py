"""Text classifiers trained with MLlib on the system's own labelled data.

Training saves and reloads the model, so evaluation uses the same artifact a stream will load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.text import empty_if_null, title_key, words
from tocsin.session import materialize
from tocsin.storage.files import Folder

MAX_CLASSES = 500
HASHED_FEATURES = 1 << 15

_METADATA_FILE = "classifier.json"


def _tokenize_with_bigrams(rows: DataFrame, title: Column) -> DataFrame:
    rows = rows.withColumn("tokens", words(empty_if_null(title_key(title))))
    next_tokens = F.slice("tokens", 2, F.array_size("tokens"))
    bigrams = F.zip_with(
        "tokens", next_tokens, lambda word, next_word: F.concat_ws(" ", word, next_word)
    )
    return rows.withColumn("tokens", F.concat("tokens", bigrams))


def _tokenize_with_trigrams(rows: DataFrame, text: Column) -> DataFrame:
    padded = F.concat_ws(" ", F.lit(""), F.lower(text), F.lit(""))
    trigrams = F.regexp_extract_all(padded, F.lit(r"(?s)(?=(...))"), 1)
    return rows.withColumn("tokens", F.concat(words(padded), trigrams))


_TOKENIZERS = {"title": _tokenize_with_bigrams, "language": _tokenize_with_trigrams}


@dataclass(frozen=True)
class LearnedClassifier:
    """A saved classifier of ``kind`` ``title`` or ``language``, usable in any job.

    Uses complement naive Bayes, which trains in one pass and is robust to class imbalance.
    With fewer than two classes it predicts the only class, or null if there is none.
    """

    kind: str
    classes: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(
        cls, kind: str, rows: DataFrame, text: Column, label_col: str, path: str
    ) -> LearnedClassifier:
        """Train a model to predict ``label_col`` from ``text`` and save it to a new ``path``."""
        # Deduplicate texts so one viral headline cannot dominate the weights of its common words.
        # Use the majority label: a text with enough duplicates also gets every wrong label.
        labelled = rows.select(
            title_key(text).alias("text"), F.col(label_col).alias("name")
        ).dropna()
        majority_label = F.max_by(
            "name", F.struct("count", F.xxhash64("text", "name"))
        ).alias("name")
        label_counts = labelled.groupBy("text", "name").count()
        examples = materialize(
            label_counts.groupBy("text").agg(majority_label), "training-texts"
        )
        classes = sorted(
            row[0] for row in examples.select("name").distinct().take(MAX_CLASSES + 1)
        )
        if len(classes) > MAX_CLASSES:
            raise ValueError(f"Column {label_col} has more than {MAX_CLASSES} classes")
        if len(classes) > 1:
            class_index = F.array_position(F.lit(classes), F.col("name")) - 1
            examples = _with_features(
                kind, examples.withColumn("label", class_index), F.col("text")
            )
            NaiveBayes(modelType="complement").fit(examples).save(f"{path}/model")
        Folder(rows.sparkSession, path).write_json(
            _METADATA_FILE, {"kind": kind, "classes": classes}
        )
        return cls.load(rows.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedClassifier:
        metadata = Folder(spark, path).read_json(_METADATA_FILE)
        model = (
            NaiveBayesModel.load(f"{path}/model")
            if len(metadata["classes"]) > 1
            else None
        )
        return cls(metadata["kind"], metadata["classes"], model)

    def predict(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add the ``predicted`` class and a ``confidence`` from 0 to 1."""
        classes = F.lit(self.classes).cast("array<string>")
        if self.model is None:
            scored = rows
            class_index = F.lit(0)
            confidence = F.lit(float(len(self.classes)))
        else:
            scored = self.model.transform(_with_features(self.kind, rows, text))
            class_index = F.col("prediction").cast("int")
            confidence = F.array_max(vector_to_array(F.col("probability")))
        return scored.select(
            *rows.columns,
            F.get(classes, class_index).alias("predicted"),
            confidence.alias("confidence"),
        )

    def annotate(self, rows: DataFrame, text: Column, output: str) -> DataFrame:
        passthrough_cols = (name for name in rows.columns if name != output)
        return self.predict(rows, text).select(
            *passthrough_cols, F.col("predicted").alias(output)
        )


def _with_features(kind: str, rows: DataFrame, text: Column) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(_TOKENIZERS[kind](rows, text))
