"""PII detection and redaction using gradient boosting over candidate spans.

Strict rules detect plain emails, IPv4 addresses, card numbers and international phone numbers.
Looser patterns generate many more, overlapping, candidate spans. Boosted trees score each candidate
on its format and context, and the top-scoring candidates that meet the calibrated threshold for
their kind are redacted as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, map_batches
from tocsin.llm.boosting import BoostedTrees, fit_trees
from tocsin.llm.documents import sanitized_text
from tocsin.llm.pii_spans import KINDS, features, find_spans
from tocsin.llm.spans import Span, scan_texts
from tocsin.session import share

_CANDIDATE_BATCH_SIZE = 10_000
_CALIBRATION_SHARE = 4
_THRESHOLDS = sorted(
    np.linspace(0.1, 0.9, 17), key=lambda threshold: abs(threshold - 0.5)
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees and the redaction probability threshold for each learned PII kind."""

    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def scan(self, texts: list[str]) -> list[list[Span]]:
        rule_spans_by_row, candidates_by_row = zip(*map(find_spans, texts))
        accepted = [[] for _ in texts]
        candidates = (
            (row, span)
            for row, spans in enumerate(candidates_by_row)
            for span in spans
            if span.kind in self.thresholds
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            feature_matrix = np.array(
                [features(texts[row], span) for row, span in batch], np.float32
            )
            for (row, span), score in zip(
                batch, self.trees.probabilities(feature_matrix).tolist()
            ):
                if score >= self.thresholds[span.kind]:
                    accepted[row].append(span._replace(score=score))
        return [
            [*rule_spans, *_resolve_overlaps(spans)]
            for rule_spans, spans in zip(rule_spans_by_row, accepted)
        ]


def train_pii_model(
    labelled: DataFrame, max_candidates: int = 30_000, recall_weight: float = 2.0
) -> PiiModel:
    """Train a model on ``text`` and its ground-truth ``spans`` (structs of kind, start and end).

    A candidate is positive if it exactly matches a ground-truth span; null ``spans`` are treated
    as empty. At most ``max_candidates`` candidates are sampled by hash. Candidates from a quarter
    of the texts are held out to calibrate probabilities and to select the threshold with the best
    F-score for each kind, weighting recall ``recall_weight`` times as much as precision. The model
    never predicts a kind that has no positive candidate in the holdout set.
    """
    df = labelled.select(sanitized_text(), "spans", F.xxhash64("text").alias("lot"))
    schema = (
        "lot bigint, number int, kind string, features array<float>, is_right boolean"
    )
    candidates = map_batches(df, _label_candidates, schema)
    sample = (
        candidates.orderBy(F.xxhash64("lot", "number")).limit(max_candidates).toArrow()
    )
    if not sample.num_rows:
        return PiiModel(None, {})

    feature_matrix = np.array(sample["features"].to_pylist(), np.float32)
    kinds = sample["kind"].to_numpy()
    labels = sample["is_right"].to_numpy()
    is_holdout = sample["lot"].to_numpy() % _CALIBRATION_SHARE == 0
    trees = fit_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    trees = trees.calibrated(feature_matrix[is_holdout], labels[is_holdout])
    scores = trees.probabilities(feature_matrix)

    def select_threshold(mask: np.ndarray) -> float:
        def f_score(threshold: float) -> float:
            predicted = scores[mask] >= threshold
            actual = labels[mask]
            return (predicted & actual).sum() / (
                recall_weight**2 * actual.sum() + predicted.sum()
            )

        return float(max(_THRESHOLDS, key=f_score))

    learned_kinds = sorted(set(kinds[is_holdout & labels]))
    return PiiModel(
        trees,
        {
            kind: select_threshold(is_holdout & (kinds == kind))
            for kind in learned_kinds
        },
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``(doc_id, spans, redacted)`` for each document. Null or empty text has no spans.

    Rule-based spans are the leftmost non-overlapping matches of each kind's pattern that pass
    validation, and are always kept. Spans predicted by the model do not overlap each other.
    """
    broadcast_model = share(docs.sparkSession, model)
    return scan_texts(docs, lambda texts: broadcast_model.value.scan(texts), KINDS)


def _resolve_overlaps(spans: list[Span]) -> Iterator[Span]:
    """Greedily select non-overlapping spans by highest score, then leftmost, then longest."""
    covered = set()
    for span in sorted(spans, key=lambda span: (-span.score, span.start, -span.end)):
        if covered.isdisjoint(positions := range(span.start, span.end)):
            covered.update(positions)
            yield span


def _label_candidates(batches: Batches) -> Batches:
    types = pa.int64(), pa.int32(), pa.string(), pa.list_(pa.float32()), pa.bool_()
    candidate_type = pa.struct(
        zip(("lot", "number", "kind", "features", "is_right"), types)
    )
    for batch in batches:
        candidates = []
        for row in batch.to_pylist():
            text, spans = row["text"], filter(None, row["spans"] or ())
            ground_truth = {
                (span["kind"], span["start"], span["end"]) for span in spans
            }
            for idx, span in enumerate(find_spans(text)[1]):
                feature_vector = list(map(float, features(text, span)))
                candidates.append(
                    (
                        row["lot"],
                        idx,
                        span.kind,
                        feature_vector,
                        span[:3] in ground_truth,
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(candidates, candidate_type))
