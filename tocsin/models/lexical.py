"""Models that need no weights: a keyword classifier, a stop-word detector and a hashing encoder.

They let every job run in any environment. They are purely lexical, so their output differs from
a pretrained model's, and search with this encoder matches on word overlap rather than semantics.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tocsin.functions.batches import batch_udf
from tocsin.functions.text import words
from tocsin.functions.vectors import to_lists
from tocsin.operators.columns import compute_once
from tocsin.schemas import VECTOR_DIM
from tocsin.session import share

# Word lists up to this size are inlined in the query plan. Larger ones are shipped to the
# executors like any other model.
MAX_INLINE_TERMS = 20_000


@dataclass(frozen=True)
class KeywordClassifier:
    """Predicts the label of the first keyword in the text, or null if no keyword matches."""

    labels: Mapping[str, str]

    @classmethod
    def from_table(cls, crisis_terms: DataFrame) -> KeywordClassifier:
        return cls(dict(_collect_word_list(crisis_terms.select("term", "crisis_type"))))

    def annotate(self, rows: DataFrame, text: Column, output: str) -> DataFrame:
        if len(self.labels) > MAX_INLINE_TERMS:
            return _annotate_with_udf(rows, text, output, self._answer)
        matches = F.filter(words(text), lambda word: word.isin(list(self.labels)))
        label_map = F.from_json(
            F.lit(json.dumps(dict(self.labels))), "map<string, string>"
        )
        return compute_once(
            rows, **{output: F.try_element_at(label_map, F.get(matches, 0))}
        )

    def _answer(self, text_words: list[str]) -> str | None:
        return next(
            (self.labels[word] for word in text_words if word in self.labels), None
        )


@dataclass(frozen=True)
class StopWordDetector:
    """Predicts the language with the most stop-word matches, or null on a tie or no match."""

    common_words: Mapping[str, Collection[str]]

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> StopWordDetector:
        words_by_lang = defaultdict(set)
        for word, lang in _collect_word_list(stop_words.select("word", "lang")):
            words_by_lang[lang].add(word)
        return cls(dict(words_by_lang))

    def annotate(self, rows: DataFrame, text: Column, output: str) -> DataFrame:
        if sum(map(len, self.common_words.values())) > MAX_INLINE_TERMS:
            return _annotate_with_udf(rows, text, output, self._answer)

        def score_language(lang: str | None, stop_words: Collection[str]) -> Column:
            hits = F.array_size(
                F.filter("text_words", lambda word: word.isin(sorted(stop_words)))
            )
            return F.struct(
                hits.alias("hits"), F.lit(lang).cast("string").alias("lang")
            )

        # Add a sentinel language that scores 0, so that a prediction requires at least one match.
        scores = (
            score_language(lang, stop_words)
            for lang, stop_words in [(None, ()), *self.common_words.items()]
        )
        ranked = rows.withColumn("text_words", words(text)).withColumn(
            "scores", F.sort_array(F.array(*scores), asc=False)
        )
        best = F.get("scores", 0)
        second = F.get("scores", 1)
        detected_lang = F.when(best["hits"] > second["hits"], best["lang"])
        return compute_once(ranked, **{output: detected_lang}).drop(
            "text_words", "scores"
        )

    def _answer(self, text_words: list[str]) -> str | None:
        hits = Counter({None: 0})
        for lang, stop_words in self.common_words.items():
            hits[lang] = sum(word in stop_words for word in text_words)
        (best_lang, best_hits), (_, second_hits) = hits.most_common(2)
        return best_lang if best_hits > second_hits else None


@dataclass(frozen=True)
class HashingEncoder:
    """Encodes word counts by feature hashing, using the first 32 bits of each word's MD5 hash.

    ``normalize`` scales the vector to unit length. ``exact_weight`` adds a feature for the full
    text with that weight, so exact matches rank first and titles without words are searchable.
    """

    dim: int = VECTOR_DIM
    normalize: bool = True
    exact_weight: float = 0.0

    @property
    def name(self) -> str:
        return f"hashing into {self.dim} with exact weight {self.exact_weight:g}"

    def annotate(self, rows: DataFrame, text: Column, output: str) -> DataFrame:
        @batch_udf("array<float>")
        def encode_batch(word_lists: pa.Array, text_buckets: pa.Array) -> pa.Array:
            return to_lists(self._count(word_lists, text_buckets.to_numpy()))

        text_bucket = (
            F.pmod(F.xxhash64(text), F.lit(self.dim)) if self.exact_weight else F.lit(0)
        )
        return rows.withColumn(output, encode_batch(words(text), text_bucket))

    def _count(self, word_lists: pa.Array, text_buckets: np.ndarray) -> np.ndarray:
        encoded = word_lists.flatten().dictionary_encode()
        word_buckets = np.array(
            [self._slot(word) for word in encoded.dictionary.to_pylist()], np.int64
        )
        row_indices = pc.list_parent_indices(word_lists).to_numpy()
        counts = np.zeros((len(word_lists), self.dim), np.float32)
        np.add.at(
            counts,
            (row_indices, word_buckets[encoded.indices.to_numpy()]),
            np.float32(1),
        )
        counts[np.arange(len(counts)), text_buckets] += self.exact_weight
        if self.normalize:
            norms = np.sqrt(np.einsum("ij,ij->i", counts, counts, dtype=np.float64))
            counts /= np.where(norms > 0, norms, 1.0)[:, None]
        return counts

    def _slot(self, word: str) -> int:
        word_hash = hashlib.md5(word.encode(), usedforsecurity=False)
        return int.from_bytes(word_hash.digest()[:4], "big") % self.dim


# The default encoder for vector collections. Jobs can override it.
DEFAULT_ENCODER = HashingEncoder(exact_weight=0.125)


def _collect_word_list(df: DataFrame) -> list[Row]:
    """Collect a word list to the driver. This is safe because it does not grow with the posts."""
    return df.dropna().collect()


def _annotate_with_udf(
    df: DataFrame,
    text: Column,
    output: str,
    predict_fn: Callable[[list[str]], str | None],
) -> DataFrame:
    shared_fn = share(df.sparkSession, predict_fn)

    @batch_udf("string")
    def look_up_words(word_lists: pa.Array) -> pa.Array:
        return pa.array(
            [shared_fn.value(tokens or []) for tokens in word_lists.tolist()],
            pa.string(),
        )

    return compute_once(df, **{output: look_up_words(words(text))})
