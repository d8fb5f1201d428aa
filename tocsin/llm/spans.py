"""Utilities for detecting, redacting and summarizing text spans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, map_batches
from tocsin.llm.arrays import split_batches
from tocsin.llm.documents import select_texts


class Span(NamedTuple):
    """A ``[start, end)`` range of code points. ``by_rule`` spans use no model and score 1."""

    kind: str
    start: int
    end: int
    by_rule: bool = True
    score: float = 1.0


Scanner = Callable[[list[str]], list[list[Span]]]

_SCAN_RESULT_SCHEMA = """doc_id bigint,
    spans array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean, score: double>>,
    redacted string"""
_SPAN_TYPES = pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.float64()
_BATCH_BYTES = 1 << 20


def scan_texts(docs: DataFrame, scanner: Scanner, kinds: Sequence[str]) -> DataFrame:
    """Return ``(doc_id, spans, redacted)`` for every row, in a single pass with no shuffle.

    Spans are sorted by start, then by the order of ``kinds``. ``redacted`` is the text with each
    span replaced by a placeholder.
    """

    def scan(batches: Batches) -> Batches:
        spans_type = pa.list_(pa.struct(zip(Span._fields, _SPAN_TYPES)))
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            texts = batch["text"].to_pylist()
            spans_by_text = [
                sorted(
                    spans,
                    key=lambda span: (span.start, kinds.index(span.kind), span.end),
                )
                for spans in scanner(texts)
            ]
            redacted = list(map(redact, texts, spans_by_text))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans_by_text, spans_type),
                    "redacted": pa.array(redacted, pa.string()),
                }
            )

    return map_batches(select_texts(docs), scan, _SCAN_RESULT_SCHEMA)


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder.

    ``spans`` must be sorted by start. Overlapping spans share the first span's placeholder.
    """
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def summarize_spans(scanned: DataFrame, counted_kinds: Sequence[str]) -> DataFrame:
    """Return one audit row per document, with span locations but not the matched text.

    ``n_<kind>`` and ``base_sha256`` cover only rule-based spans, so they are stable when a model is
    retrained. ``spans`` lists all spans as ``kind:start:end``.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    return scanned.select(
        "doc_id",
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in counted_kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
