"""Detect benchmark items in documents with size-partitioned MinHash containment search.

A short item has a very low Jaccard similarity to a long document that contains it, so plain MinHash
would miss it. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), items are partitioned by
size. For each partition, a document's shingles are split into chunks no larger than the partition's
items, and each chunk is sketched separately. An item's min-hash then occurs in the document with
probability equal to its containment, and is also the min-hash of its chunk with probability at
least 1/2, regardless of document length. Each candidate item with a matching min-hash is verified
by counting shared shingles.

Items shorter than one shingle get separate partitions, searched with shingles of the item's length.

The corpus is scanned in place, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import batch_udf
from tocsin.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_slices,
    run_offsets,
)
from tocsin.llm.documents import join_by_key, row_key, sanitized_text
from tocsin.llm.shingles import PUNCTUATION_TRANSLATION, shingle_sets, word_hashes
from tocsin.session import materialize, share

# Items are indexed and broadcast in blocks of about this size. Each additional block costs another
# corpus scan, and its matches are joined back to the documents.
MAX_BLOCK_BYTES = 32 << 20
_SKETCH_BYTES = 512

# Non-ASCII punctuation and spaces, and characters from scripts written without word spacing.
_SEPARATOR = r"[^\P{P}\x00-\x7f]|[^\P{Z} ]"
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


class _SizePartition:
    """MinHash sketches of the items with between ``part_size`` and ``2 * part_size`` shingles."""

    def __init__(self, part_size: int, items: np.ndarray, sketches: np.ndarray):
        self.part_size = part_size
        order = np.argsort(sketches, axis=None)
        self.minima = sketches.ravel()[order]
        self.items = items[order % len(items)].astype(np.int32)
        # Most document min-hashes match no item; this prefilter rejects them with a single lookup.
        self.mask = np.uint32((1 << min(len(order).bit_length() + 6, 24)) - 1)
        self.occupied = np.zeros(self.mask + 1, bool)
        self.occupied[self.minima & self.mask] = True

    def candidates(
        self, values: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, items)`` for each row that shares a min-hash with at least one item."""
        counts = -(-np.diff(offsets) // self.part_size)
        rows = np.repeat(np.arange(len(counts)), counts)
        indices = offsets[rows] + concat_ranges(0, counts) * self.part_size
        indices = np.minimum(
            indices + np.arange(self.part_size)[:, None], offsets[rows + 1] - 1
        )
        chunks = values[indices]
        sketches = np.concatenate(
            [(chunks * multiplier).min(axis=0) for multiplier in multipliers]
        )

        prefilter_hits = np.flatnonzero(self.occupied.take(sketches & self.mask))
        probes = np.unique(
            rows[prefilter_hits % len(rows)] << 32 | sketches[prefilter_hits]
        )
        rows = probes >> 32
        min_hashes = probes.astype(np.uint32)
        starts = np.searchsorted(self.minima, min_hashes)
        counts = np.searchsorted(self.minima, min_hashes, "right") - starts
        rows = rows[counts > 0]
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        for start, end in pairwise(run_offsets(rows)):
            yield rows[start], np.unique(
                self.items[concat_ranges(starts[start:end], counts[start:end])]
            )


class ContainmentIndex:
    """A reusable containment search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, width: int, threshold: float, miss_rate: float):
        self.threshold = threshold
        texts = _normalize_separators(items["text"].combine_chunks())
        widths = np.clip(
            np.diff(word_hashes(texts, PUNCTUATION_TRANSLATION)[1]), 1, width
        )
        order = np.argsort(widths, kind="stable")
        texts, widths = texts.take(order), widths[order]
        self.item_ids = items["item_id"].combine_chunks().take(order)
        sets_by_width = [
            _build_shingle_sets(texts.filter(widths == w), w)
            for w in range(1, width + 1)
        ]
        self.shingles = np.concatenate([shingles for shingles, _ in sets_by_width])
        self.sizes = np.concatenate([np.diff(offsets) for _, offsets in sets_by_width])
        self.offsets = lengths_to_offsets(self.sizes)
        num_hashes = math.ceil(math.log(miss_rate) / math.log(1 - threshold / 2))
        self.multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

        non_empty = np.flatnonzero(self.sizes)
        values = self.shingles.astype(np.uint32)
        starts = self.offsets[non_empty]
        sketches = np.array(
            [np.minimum.reduceat(values * m, starts) for m in self.multipliers]
        )
        size_classes = np.log2(self.sizes[non_empty]).astype(int)
        self.partitions: dict[int, list[_SizePartition]] = {}
        for item_width, size_class in sorted(
            set(zip(widths[non_empty].tolist(), size_classes.tolist()))
        ):
            in_partition = (widths[non_empty] == item_width) & (
                size_classes == size_class
            )
            partition = _SizePartition(
                1 << size_class, non_empty[in_partition], sketches[:, in_partition]
            )
            self.partitions.setdefault(item_width, []).append(partition)

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the IDs of the items each text contains, and their maximum containment."""
        matched_ids = [[] for _ in range(len(texts))]
        max_scores = np.zeros(len(texts))
        for row, items, scores in self._verified_candidates(
            _normalize_separators(texts)
        ):
            if scores.max() >= self.threshold:
                matched_ids[row] += self.item_ids.take(
                    items[scores >= self.threshold]
                ).tolist()
                max_scores[row] = max(max_scores[row], scores.max())
        columns = pa.array(matched_ids, pa.list_(pa.int64())), pa.array(max_scores)
        return pa.StructArray.from_arrays(columns, ["item_ids", "containment"])

    def _verified_candidates(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield rows with their candidate items and each candidate's exact containment."""
        for width, partitions in self.partitions.items():
            shingles, offsets = _build_shingle_sets(texts, width)
            values = shingles.astype(np.uint32)
            for partition in partitions if len(shingles) else ():
                for row, items in partition.candidates(
                    values, offsets, self.multipliers
                ):
                    document = shingles[offsets[row] : offsets[row + 1]]
                    yield row, items, self._containment(items, document)

    def _containment(self, items: np.ndarray, document: np.ndarray) -> np.ndarray:
        sizes = self.sizes[items]
        item_shingles = self.shingles[concat_ranges(self.offsets[items], sizes)]
        in_document = (
            document.take(np.searchsorted(document, item_shingles), mode="clip")
            == item_shingles
        )
        return (
            np.add.reduceat(in_document, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
            / sizes
        )


def _normalize_separators(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and ensure all words are delimited by ASCII separators."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _SEPARATOR, " ")
    return pc.replace_substring_regex(texts, _UNSPACED, r" \0 ")


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(texts, width, PUNCTUATION_TRANSLATION)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, containment)`` for every row.

    A document is contaminated if it contains at least a ``threshold`` fraction of the distinct
    ``width``-word shingles of an item in ``benchmark`` (``item_id``, ``text``), ignoring case and
    punctuation. ``containment`` is the highest such fraction, or 0 for a clean document. The false
    negative probability for an item at the threshold is at most ``miss_rate``.

    An item with fewer than ``width`` words matches a document that contains them consecutively. In
    scripts without spaces, such as Chinese, Japanese and Thai, each character counts as a word.
    Texts without words match nothing. Item IDs are deduplicated, and a null ID sorts last.
    """
    match, earlier_matches = _find_benchmark_matches(
        docs, benchmark, width, threshold, miss_rate
    )
    scored_df = docs.select(row_key(docs), match.alias("match")).select(
        "key", "match.*"
    )
    if earlier_matches is not None:
        matches_by_doc = earlier_matches.groupBy("key").agg(
            F.flatten(F.collect_set("match.item_ids")).alias("more_ids"),
            F.max("match.containment").alias("highest"),
        )
        scored_df = scored_df.join(matches_by_doc, "key", "left").select(
            "key",
            F.concat("item_ids", F.coalesce("more_ids", F.array())).alias("item_ids"),
            F.greatest("containment", "highest").alias("containment"),
        )
    return scored_df.select(
        "key.doc_id",
        (F.col("containment") > 0).alias("contaminated"),
        F.array_sort(F.array_distinct("item_ids")).alias("item_ids"),
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-9,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    match, earlier_matches = _find_benchmark_matches(
        docs, benchmark, width, threshold, miss_rate
    )
    clean_df = docs.filter(match["containment"] == 0)
    return (
        clean_df
        if earlier_matches is None
        else join_by_key(clean_df, earlier_matches, earlier_matches.count(), "anti")
    )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    miss_rate: float,
) -> tuple[Column, DataFrame | None]:
    """Return a match column for the last item block, and the matches for any earlier blocks."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text()
    ).distinct()
    size_bytes = (
        items.agg(F.sum(F.octet_length("text") + _SKETCH_BYTES)).first()[0] or 0
    )
    num_blocks = size_bytes // MAX_BLOCK_BYTES + 1

    def match_block(block_id: int) -> Column:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        index = share(
            docs.sparkSession,
            ContainmentIndex(block_items.toArrow(), width, threshold, miss_rate),
        )

        @batch_udf("struct<item_ids: array<bigint>, containment: double>")
        def contained_items(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [index.value.search(texts[chunk]) for chunk in row_slices(texts)]
            )

        # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter.
        return contained_items.asNondeterministic()(sanitized_text())

    scans = (
        docs.select(row_key(docs), match_block(i).alias("match"))
        for i in range(num_blocks - 1)
    )
    earlier_matches = [
        materialize(scan.filter("match.containment > 0"), "matches") for scan in scans
    ]
    return match_block(num_blocks - 1), (
        reduce(DataFrame.union, earlier_matches) if earlier_matches else None
    )
