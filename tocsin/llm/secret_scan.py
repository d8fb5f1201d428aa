"""Secret detection for keys, tokens and passwords.

Three regular expressions match well-known formats. All other long tokens are scored by two
character-level Markov models, one trained on random strings and one on ordinary identifiers. A
token is flagged as a secret if its per-character log-likelihood ratio favours the random model.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tocsin.functions.batches import Batches
from tocsin.llm.arrays import byte_view, concat_ranges, offsets_to_row_indices
from tocsin.llm.spans import Span, scan_texts
from tocsin.operators.sums import sum_over_tasks
from tocsin.session import share

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 8
_KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{12,}"),
    "hex": re.compile("[0-9a-f]{32,}"),
}

# A token is a run of these characters. Every key pattern match falls within a single token.
_TOKEN_CHARS = string.ascii_letters + string.digits + "+/_-"
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")

# Reserved model symbols: 0 for start-of-string padding, 1 for any non-token character.
_NUM_SYMBOLS = len(_TOKEN_CHARS) + 2
_BYTE_TO_SYMBOL = np.array([_TOKEN_CHARS.find(chr(byte)) + 2 for byte in range(256)])


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) of each symbol given the previous two."""

    log_ratios: np.ndarray

    def log_ratio_per_char(self, tokens: list[str]) -> np.ndarray:
        trigrams, row_indices = _encode_trigrams(pa.array(tokens, pa.string()))
        totals = np.bincount(row_indices, self.log_ratios[trigrams], len(tokens))
        return totals / np.bincount(row_indices, minlength=len(tokens)).clip(1)


def train_randomness_model(
    samples: DataFrame, backoff: float = 0.25
) -> RandomnessModel:
    """Fit both second-order Markov models on ``(token, is_random)`` rows, skipping any with nulls.

    Each context is interpolated with the next shorter one, which gets ``backoff`` times its weight
    regardless of its frequency, so that unseen words are not scored as random. If either class has
    no samples, the model classifies nothing as random.
    """
    num_trigrams = _NUM_SYMBOLS**3

    def count_trigrams(batches: Batches) -> np.ndarray:
        totals = np.zeros(2 * num_trigrams, np.int64)
        for batch in batches:
            trigrams, row_indices = _encode_trigrams(batch["token"])
            is_random = batch["is_random"].to_numpy(zero_copy_only=False)
            np.add.at(totals, trigrams + num_trigrams * is_random[row_indices], 1)
        return totals

    counts = sum_over_tasks(
        samples.select("token", "is_random").dropna(), count_trigrams, (2, num_trigrams)
    )
    if not counts.any(axis=1).all():
        return RandomnessModel(np.zeros(num_trigrams, np.float16))
    ordinary_probs, random_probs = (
        _smooth_probabilities(class_counts.reshape([_NUM_SYMBOLS] * 3), backoff)
        for class_counts in counts
    )
    return RandomnessModel(
        np.log(random_probs / ordinary_probs).astype(np.float16).ravel()
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_chars: int = 20,
    min_log_ratio: float = 0.5,
) -> DataFrame:
    """Scan for secrets, returning ``(doc_id, spans, redacted)`` for every row.

    ``RULE_KINDS`` spans are the leftmost non-overlapping matches of each pattern and are always
    reported; an assignment span includes the variable name. ``random`` spans are tokens of at least
    ``min_chars`` characters that are not fully covered by rule spans and score at least
    ``min_log_ratio``. Null and empty texts have no spans.
    """
    shared_model = share(docs.sparkSession, model)

    def scan(texts: list[str]) -> list[list[Span]]:
        spans_by_text, candidates = [], []
        for text in texts:
            tokens = list(_TOKEN.finditer(text))
            spans_by_text.append(spans := list(_find_rule_spans(text, tokens)))
            covered = bytearray(len(text))
            for span in spans:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
            candidates += (
                (spans, token)
                for token in tokens
                if len(token[0]) >= min_chars and covered.find(0, *token.span()) >= 0
            )
        ratios = shared_model.value.log_ratio_per_char(
            [token[0].rstrip("=") for _, token in candidates]
        )
        for (spans, token), ratio in zip(candidates, ratios):
            if ratio >= min_log_ratio:
                spans.append(
                    Span(
                        "random", *token.span(), False, float(1 / (1 + np.exp(-ratio)))
                    )
                )
        return spans_by_text

    return scan_texts(docs, scan, KINDS)


def _find_rule_spans(text: str, tokens: list[re.Match]) -> Iterator[Span]:
    if ":" in text or "=" in text:
        for match in _ASSIGNMENT.finditer(text):
            if len(match[1]) >= _MIN_ASSIGNED_CHARS:
                yield Span("assign", *match.span())
    for token in tokens:
        for kind, pattern in _KEY_PATTERNS.items():
            for match in pattern.finditer(text, *token.span()):
                yield Span(kind, *match.span())


def _encode_trigrams(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded trigram ending at each symbol, and the index of its token."""
    data, offsets = byte_view(tokens)
    symbols = _BYTE_TO_SYMBOL[data]
    positions = concat_ranges(0, np.diff(offsets))
    trigrams = sum(
        np.roll(symbols, lag) * (positions >= lag) * _NUM_SYMBOLS**lag
        for lag in range(3)
    )
    return trigrams, offsets_to_row_indices(offsets)


def _smooth_probabilities(counts: np.ndarray, backoff: float) -> np.ndarray:
    """Return P(last axis | other axes), interpolated with lower-order estimates."""
    lower_order = (
        _smooth_probabilities(counts.sum(axis=0), backoff)
        if counts.ndim > 1
        else 1 / _NUM_SYMBOLS
    )
    context_counts = counts.sum(axis=-1, keepdims=True)
    prior_weight = _NUM_SYMBOLS + backoff * context_counts * (counts.ndim > 1)
    return (counts + prior_weight * lower_order) / (context_counts + prior_weight)
