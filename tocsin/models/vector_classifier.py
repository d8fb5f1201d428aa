"""Crisis type classification from stored vectors, so search and labelling share one embedding.

The model is ridge regression on one-hot labels. Its normal equations are built in a single scan,
whereas an iterative fit would read every vector a dozen times to reach the same accuracy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tocsin.functions.batches import Batches, map_batches
from tocsin.functions.labels import is_valid_label
from tocsin.functions.vectors import to_nonzero_matrix, unit_rows
from tocsin.operators.sums import sum_over_tasks
from tocsin.schemas import VECTOR_DIM
from tocsin.storage.files import Folder
from tocsin.taxonomy import LABELS, NO_CRISIS

_WEIGHTS_FILE = "weights.json"
_RIDGE_PENALTY = 1.0

# Features are quantized to this many steps per unit, so that sums of their products are exact.
_QUANTIZATION_STEPS = 1 << 12


class VectorClassifier:
    """A linear classifier loaded from ``path``. Invalid and all-zero vectors are skipped."""

    def __init__(self, spark: SparkSession, path: str):
        weights_by_label = Folder(spark, path).read_json(_WEIGHTS_FILE)
        self.labels = pa.array(list(weights_by_label))
        self.weights = np.array(list(weights_by_label.values())).T

    @classmethod
    def train(
        cls, points: DataFrame, path: str, dim: int = VECTOR_DIM
    ) -> VectorClassifier:
        """Train on points with a valid label, save the model to a new ``path`` and reload it."""
        num_features = dim + 1
        shape = (num_features, num_features + len(LABELS))

        def sum_cross_products(batches: Batches) -> np.ndarray:
            totals = np.zeros(shape, np.int64)
            for batch in batches:
                valid_indices, features = _build_features(batch, dim)
                label_indices = pc.index_in(
                    batch["crisis_type"], pa.array(LABELS)
                ).to_numpy()[valid_indices]
                quantized = np.rint(
                    np.hstack([features, np.eye(len(LABELS))[label_indices]])
                    * _QUANTIZATION_STEPS
                )
                totals += (quantized[:, :num_features].T @ quantized).astype(np.int64)
            return totals

        examples = points.filter(is_valid_label()).select("vector", "crisis_type")
        gram, moments = np.hsplit(
            sum_over_tasks(examples, sum_cross_products, shape)
            / _QUANTIZATION_STEPS**2,
            [num_features],
        )
        weights = np.linalg.solve(gram + _RIDGE_PENALTY * np.eye(num_features), moments)
        # Ties resolve to the first label, so a model trained on no examples predicts "none".
        weights_by_label = {NO_CRISIS: None} | dict(zip(LABELS, weights.T.tolist()))
        Folder(points.sparkSession, path).write_json(_WEIGHTS_FILE, weights_by_label)
        return cls(points.sparkSession, path)

    def predict(self, points: DataFrame) -> DataFrame:
        """Replace ``vector`` with the ``predicted`` label and a ``confidence`` from 0 to 1."""
        labels, weights = self.labels, self.weights

        def predict_batches(batches: Batches) -> Batches:
            for batch in batches:
                valid_indices, features = _build_features(batch, len(weights) - 1)
                scores = (features @ weights).round(9)
                yield (
                    batch.drop_columns("vector")
                    .take(valid_indices)
                    .append_column("predicted", labels.take(scores.argmax(axis=1)))
                    .append_column(
                        "confidence", pa.array(scores.max(axis=1).clip(0, 1))
                    )
                )

        prediction_schema = StructType.fromDDL("predicted string, confidence double")
        schema = StructType([*points.drop("vector").schema, *prediction_schema])
        return map_batches(points, predict_batches, schema)


def _build_features(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    valid_indices, matrix = to_nonzero_matrix(batch["vector"], dim)
    return valid_indices, np.column_stack(
        [unit_rows(matrix), np.ones(len(valid_indices))]
    )
