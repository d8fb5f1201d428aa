"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training aggregates n-gram counts over all labelled texts in one scan. The log-probability matrix,
whose size is independent of the corpus size, is then broadcast, and each batch of texts is scored
by multiplying its sparse count matrix by that matrix.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, batch_udf, map_batches
from tocsin.llm.arrays import lengths_to_offsets, run_offsets, chunk_slices
from tocsin.llm.documents import select_texts, sanitized_text
from tocsin.operators.sums import sum_over_tasks
from tocsin.session import share

UNDETERMINED = "und"

# With many languages, the number of hash buckets is reduced to keep the matrix within this size.
MAX_MODEL_CELLS = 1 << 23

_CHARS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Counts lowercased n-grams of 1 to ``longest`` characters in ``2 ** bits`` hash buckets."""

    longest: int
    bits: int

    def counts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield partial counts as sparse ``(row, bucket, count)`` matrices, each sorted by row.

        Texts are padded with spaces so that the first and last words also have word boundaries.
        """
        padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
        separator = "\0" * (self.longest - 1)
        for row_slice in chunk_slices(len(padded), 1 << (32 - self.bits)):
            offsets = lengths_to_offsets(
                [len(text) + len(separator) for text in padded[row_slice]]
            )
            joined = separator.join([*padded[row_slice], ""])
            for chunk in chunk_slices(len(joined), _CHARS_PER_CHUNK, len(separator)):
                code_points = np.frombuffer(
                    joined[chunk].encode("utf-32-le"), np.uint32
                )
                chars_per_row = np.diff(
                    offsets.clip(
                        chunk.start, chunk.start + len(code_points) - len(separator)
                    )
                )
                row_bits = np.repeat(
                    np.arange(len(chars_per_row), dtype=np.uint32) << self.bits,
                    chars_per_row,
                )
                cell_ids = np.sort(
                    np.concatenate(list(self._cells(code_points, row_bits)))
                )
                run_bounds = run_offsets(cell_ids)
                row, bucket = np.divmod(
                    cell_ids[run_bounds[:-1]].astype(np.int64), 1 << self.bits
                )
                yield row + row_slice.start, bucket, np.diff(run_bounds)

    def _cells(self, points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        hashes = np.zeros(len(rows), np.uint32)
        within_text = np.ones(len(rows), bool)
        for offset in range(self.longest):
            next_points = points[offset : offset + len(rows)]
            hashes = ((hashes ^ (hashes >> 15)) + next_points) * _HASH_MULTIPLIER
            within_text &= next_points != 0
            yield (rows | hashes >> (32 - self.bits))[within_text]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    hasher: NgramHasher
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language of each text and its score.

        The score is the posterior probability. The posterior only compares the trained languages,
        so a text in an unseen script would score highly on its spaces alone. The score is therefore
        scaled down when a text has fewer known n-grams than characters.
        """
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if self.languages and has_letter.any():
            log_joint, coverage = self._evidence(texts.filter(has_letter))
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[has_letter] = coverage.clip(max=1) / np.exp(
                log_joint - log_joint.max(axis=0)
            ).sum(axis=0)
        columns = pa.array(labels, pa.string()), pa.array(scores)
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    @cached_property
    def _is_familiar(self) -> np.ndarray:
        """Mask of known buckets: those with above-uniform probability in at least one language."""
        return np.exp(self.log_likelihoods.max(axis=0)) > 2.0**-self.hasher.bits

    def _evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's joint log probabilities and its known n-grams per character."""
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        known_counts = np.zeros(len(texts))
        for row, bucket, count in self.hasher.counts(texts):
            starts = run_offsets(row)[:-1]
            for sums, weights in [
                *zip(log_joint, self.log_likelihoods),
                (known_counts, self._is_familiar),
            ]:
                sums[row[starts]] += np.add.reduceat(weights[bucket] * count, starts)
        return log_joint, known_counts / pc.add(pc.utf8_length(texts), 2).to_numpy()


def train_language_model(
    labelled: DataFrame,
    max_ngram_length: int = 3,
    hash_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of every row that contains a letter and has a non-null ``lang``.

    Rows are not deduplicated. If no rows qualify, the model has no languages.
    """
    labelled = labelled.select("lang", sanitized_text()).filter(
        F.col("lang").isNotNull()
    )
    labels = sorted(label for (label,) in labelled.select("lang").distinct().collect())
    max_bits = (MAX_MODEL_CELLS // max(len(labels), 1)).bit_length() - 1
    hasher = NgramHasher(max_ngram_length, max(min(hash_bits, max_bits), 1))
    # One row per label: the bucket counts, followed by the document count.
    shape = len(labels), (1 << hasher.bits) + 1

    def count_ngrams(batches: Batches) -> np.ndarray:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            valid_rows = batch.filter(_has_letter(batch["text"]))
            label_ids = (
                pc.index_in(valid_rows["lang"], pa.array(labels))
                .to_numpy()
                .astype(np.int64)
            )
            totals[:, -1] += np.bincount(label_ids, minlength=len(labels))
            for row, bucket, count in hasher.counts(valid_rows["text"]):
                np.add.at(totals.reshape(-1), label_ids[row] * shape[1] + bucket, count)
        return totals

    totals = (
        sum_over_tasks(labelled, count_ngrams, shape) if labels else np.zeros(shape)
    )
    has_docs = totals[:, -1] > 0
    counts = totals[has_docs, :-1] + smoothing
    doc_counts = totals[has_docs, -1]
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    # Give unseen n-grams equal likelihoods so they do not favor the language with the least text.
    log_likelihoods[:, (counts == smoothing).all(axis=0)] = log_likelihoods.min(
        initial=0
    )
    log_priors = np.log(doc_counts / max(doc_counts.sum(), 1))
    return LanguageModel(
        tuple(compress(labels, has_docs)), hasher, log_priors, log_likelihoods
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, based only on its text.

    A text that is null or has no letters gets ``und`` and score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            predictions = pa.RecordBatch.from_struct_array(
                broadcast_model.value.predict(batch["text"])
            )
            yield predictions.add_column(0, "doc_id", batch["doc_id"])

    return map_batches(
        select_texts(docs), predict, "doc_id bigint, lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with at least ``min_score``, with all columns.

    ``languages`` defaults to all of the model's languages; requesting any other raises
    ``ValueError``. Texts without letters are always dropped. If the model has no languages, all
    other rows are kept.
    """
    allowed = set(model.languages if languages is None else languages)
    if unknown := allowed.difference(model.languages):
        raise ValueError(
            f"The model has learned {model.languages}, but not {sorted(unknown)}"
        )
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    broadcast_model = share(docs.sparkSession, model)

    @batch_udf("struct<lang_pred: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    prediction = predict_language(sanitized_text())
    return docs.filter(
        (prediction["score"] >= min_score) & prediction["lang_pred"].isin(allowed)
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
