"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a shuffle on every pass. Instead, windows are first
partitioned so that all occurrences of a window land in the same small bucket:

1. Each window is assigned an anchor. Windows with a unique anchor cannot be duplicates and are
   filtered out.
2. The rest are routed to their anchor's home shard, a segment of one of the texts containing that
   anchor. A copied passage has the same home shard throughout, so it is shuffled as whole chunks.
   Identical chunks are marked as duplicates directly, and only one copy is searched.
3. Each bucket of home shards is split into BWT shards, whose transforms are merged by refining
   their interleave. Rows with a common prefix of at least the window length form the repeated
   intervals.

A passage that occurs in many different contexts would skew its home shard, so skewed shards are
split across several buckets. Each bucket resolves its local duplicates, which cover the interior of
the passage, and forwards one occurrence of every distinct window. These are repartitioned by longer
anchors, and finally by whole windows. Hashes are only used to partition windows and to identify
identical chunks; windows are compared byte by byte.

Word-level matching uses the same steps, with each word replaced by a fixed-width hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, batch_udf, map_batches, map_groups
from tocsin.llm import bwt
from tocsin.llm.anchors import AnchorSampler
from tocsin.llm.arrays import (
    to_binary_array,
    to_list_array,
    byte_view,
    coalesce_batches,
    lengths_to_offsets,
    row_slices,
    split_batches,
    find_true_runs,
)
from tocsin.llm.documents import KEY_BYTES, row_key, sanitized_text
from tocsin.llm.shingles import word_hashes
from tocsin.operators.joins import broadcast_if_small, lookup
from tocsin.session import materialize, materialize_with_count

SHARD_BYTES = 56 << 10
BUCKET_BYTES = 192 << 10
MAX_HOME_BYTES = 1 << 20

# Upper bounds on the anchors per home shard and the windows per chunk.
_ANCHORS_PER_SHARD = 32
_WINDOWS_PER_CHUNK = 4_096
_BATCH_BYTES = 2 << 20
_ROW_BYTES = 64
_WORD_HASH_BYTES = 5
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
# A text segment is identified by its row key and start offset.
_KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint, offset: bigint>"


def remove_repeats(
    docs: DataFrame, length: int = 400, words: int | None = None
) -> DataFrame:
    """Remove repeated substrings, returning ``(doc_id, n_bytes, removed, kept)`` for every row.

    Operates on UTF-8 bytes. A byte is removed if it is covered by a substring of ``length`` bytes
    that also occurs elsewhere in the input, including in the same text. All occurrences are
    removed, and substrings never cross text boundaries. ``removed`` lists the maximal
    ``[start, end)`` ranges of removed bytes, and ``kept`` holds the remaining bytes, which may be
    cut mid-character. Null, empty and short texts have nothing removed. Duplicate rows count as
    repeats of each other.

    Byte matching can miss passages of many short words, or ones that differ in spacing or case. If
    ``words`` is set, an extra ``repeated_words`` column reports these without removing them: the
    maximal ranges of zero-based word indices covered by a sequence of ``words`` words that also
    occurs elsewhere. Words are split on ASCII whitespace and compared by 40-bit hashes that ignore
    ASCII case. This second search costs about as much as the first.
    """
    texts = docs.select(row_key(docs), sanitized_text().cast("binary").alias("data"))
    with_spans = texts.join(
        _collect_spans_by_row(texts, length, 1, "spans"), "key", "left"
    )
    schema = f"doc_id bigint, n_bytes bigint, removed {_SPANS_SCHEMA}, kept binary"
    if words is not None:
        encoded = texts.withColumn(
            "data", batch_udf("binary")(_encode_word_hashes)("data")
        )
        with_spans = with_spans.join(
            _collect_spans_by_row(encoded, words, _WORD_HASH_BYTES, "word_spans"),
            "key",
            "left",
        )
        schema += f", repeated_words {_SPANS_SCHEMA}"
    return map_batches(
        with_spans.select("key.doc_id", *with_spans.columns[1:]), _remove_spans, schema
    )


def _collect_spans_by_row(
    texts: DataFrame, length: int, unit: int, output_col: str
) -> DataFrame:
    """Collect repeated spans per ``key``, with ``length`` measured in units of ``unit`` bytes."""
    segment_key = (
        F.col("key")
        .withField("offset", F.lit(0))
        .cast(_KEY_SCHEMA.removeprefix("key "))
    )
    spans = reduce(
        DataFrame.union,
        _find_repeated_spans(texts.withColumn("key", segment_key), length * unit),
    )
    # A match may partially overlap a unit that differs, so trim to whole units before merging.
    spans = spans.select(
        F.col("key").dropFields("offset").alias("key"),
        F.ceil((F.col("key.offset") + F.col("start")) / unit).alias("start"),
        F.floor((F.col("key.offset") + F.col("end")) / unit).alias("end"),
    ).filter(F.col("end") - F.col("start") >= length)
    spans = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias(output_col)
    )
    spans = materialize(spans, "repeated-spans")
    return broadcast_if_small(spans, _estimate_table_bytes(spans, output_col))


def _encode_word_hashes(texts: pa.Array) -> pa.Array:
    """Encode each text as its concatenated word hashes, each truncated to ``_WORD_HASH_BYTES``."""
    encoded = [pa.array([], pa.binary())]
    for row_slice in row_slices(texts):
        hashes, offsets = word_hashes(texts[row_slice])
        truncated = hashes.view(np.uint8).reshape(-1, hashes.itemsize)[
            :, :_WORD_HASH_BYTES
        ]
        encoded.append(to_binary_array(truncated.ravel(), offsets * _WORD_HASH_BYTES))
    return pa.concat_arrays(encoded)


def _find_repeated_spans(segments: DataFrame, length: int) -> Iterator[DataFrame]:
    """Yield ``(key, start, end)`` DataFrames covering repeated windows in ``(key, data)`` rows."""
    for gram in sorted({max(length // 3, 1), length - length // 16, length}):
        chunks = materialize(_pieces(segments, length, gram), "pieces")
        distinct_chunks = chunks.groupBy("piece", "home", "size", "data")
        distinct_chunks = distinct_chunks.agg(
            F.min("key").alias("key"), F.count("*").alias("copies")
        )
        distinct_chunks = materialize(distinct_chunks, "distinct-pieces")
        yield _find_duplicate_chunks(chunks, distinct_chunks)

        num_buckets = (
            distinct_chunks.agg(F.sum("size")).first()[0] or 0
        ) // BUCKET_BYTES + 1
        # Once anchors are whole windows, a home shard holds too few of them to be skewed.
        skewed_shards, num_skewed = (
            _find_skewed_shards(distinct_chunks) if gram < length else (None, 0)
        )
        if num_skewed:
            distinct_chunks = lookup(
                distinct_chunks,
                skewed_shards,
                ["home"],
                "piece",
                num_skewed * _ROW_BYTES,
                "left",
            )
        else:
            distinct_chunks = distinct_chunks.withColumn(
                "parts", F.lit(None).cast("bigint")
            )
        chunk_spans = materialize(
            _search_buckets(distinct_chunks, num_buckets, length), "piece-spans"
        )
        yield chunk_spans.select("key", F.inline("spans"))
        if not num_skewed:
            return

        segment_data = F.substring(
            "data", F.col("start") + 1, F.col("end") - F.col("start")
        )
        segments = chunk_spans.select("key", "data", F.inline("passed_on"))
        segments = segments.select(_shift_key_offset(), segment_data.alias("data"))


def _shift_key_offset() -> Column:
    """Return ``key`` with its offset advanced by ``start``."""
    return (
        F.col("key")
        .withField("offset", F.col("key.offset") + F.col("start"))
        .alias("key")
    )


def _pieces(segments: DataFrame, length: int, gram: int) -> DataFrame:
    """Return the chunks of ``segments`` whose windows have duplicate anchors, with home shards."""
    schema = f"{_KEY_SCHEMA}, start bigint, end bigint, anchor bigint, copies bigint"
    runs = materialize(
        map_batches(segments, partial(_find_anchor_runs, length, gram), schema),
        "anchors",
    )

    # Order texts by hash so that all anchors of a passage pick their home shard from the same text.
    shard_index = F.floor(
        F.col("start") / (_ANCHORS_PER_SHARD * (length - gram + 2) // 2)
    )
    shard_id = F.shiftleft(F.xxhash64("key"), 26) + shard_index
    anchor_shards = runs.groupBy("anchor").agg(
        F.min(shard_id).alias("home"), F.sum("copies").alias("copies")
    )
    anchor_shards, count = materialize_with_count(
        anchor_shards.filter("copies > 1").drop("copies"), "anchor-homes"
    )

    runs = runs.withColumn("place", F.xxhash64("key", "start"))
    routed = lookup(runs, anchor_shards, ["anchor"], "place", count * _ROW_BYTES)
    sorted_routes = F.sort_array(F.collect_set(F.struct("start", "end", "home"))).alias(
        "routes"
    )
    routes, count = materialize_with_count(
        routed.groupBy("key").agg(sorted_routes), "routes"
    )

    keys = broadcast_if_small(routes.select("key"), count * KEY_BYTES)
    candidates = segments.join(keys, "key", "semi")
    schema = f"{_KEY_SCHEMA}, start bigint, home bigint, piece binary, data binary"
    chunks = map_batches(
        candidates.join(routes, "key"), partial(_split_into_chunks, length), schema
    )
    size = F.octet_length("data").alias("size")
    return chunks.select(_shift_key_offset(), "home", "piece", size, "data")


def _find_anchor_runs(length: int, gram: int, batches: Batches) -> Batches:
    sampler = AnchorSampler(length, gram)

    def generate_runs() -> Batches:
        for batch in batches:
            for run in sampler.runs(*byte_view(batch["data"])):
                row_indices = run.pop("row")
                is_repeated = run.pop("recurs")
                run["copies"] = 1 + is_repeated
                yield pa.record_batch({"key": batch["key"].take(row_indices), **run})

    return coalesce_batches(generate_runs(), _BATCH_BYTES)


def _split_into_chunks(length: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "data"):
        texts = batch["data"].to_pylist()
        chunks = [
            (
                row,
                start,
                shard_id,
                texts[row][
                    start : min(start + _WINDOWS_PER_CHUNK, run_end) + length - 1
                ],
            )
            for row, run_start, run_end, shard_id in _merge_runs_by_shard(
                batch["routes"]
            )
            for start in range(run_start, run_end, _WINDOWS_PER_CHUNK)
        ]
        row_indices, starts, shard_ids, data = map(list, zip(*chunks))
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "start": starts,
                "home": shard_ids,
                "piece": [hashlib.sha256(chunk).digest()[:16] for chunk in data],
                "data": data,
            }
        )


def _merge_runs_by_shard(routes: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """Merge adjacent runs with the same home shard into ``(row, start, end, home)`` tuples."""
    row_indices = routes.value_parent_indices().to_numpy()
    starts, ends, shard_ids = (field.to_numpy() for field in routes.flatten().flatten())
    is_boundary = (
        (row_indices[1:] != row_indices[:-1])
        | (shard_ids[1:] != shard_ids[:-1])
        | (starts[1:] > ends[:-1])
    )
    group_starts = np.flatnonzero(np.append(True, is_boundary))
    columns = (
        row_indices[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
        shard_ids[group_starts],
    )
    return zip(*(column.tolist() for column in columns))


def _find_duplicate_chunks(chunks: DataFrame, distinct_chunks: DataFrame) -> DataFrame:
    """Return a ``(key, start, end)`` span covering each chunk that has an exact duplicate."""
    duplicate_hashes = distinct_chunks.filter("copies > 1").select("piece")
    occurrences = chunks.select(
        "key", "size", "piece", F.xxhash64("key").alias("place")
    )
    occurrences = lookup(
        occurrences,
        duplicate_hashes,
        ["piece"],
        "place",
        duplicate_hashes.count() * _ROW_BYTES,
    )
    return occurrences.select(
        "key", F.lit(0).alias("start"), F.col("size").alias("end")
    )


def _find_skewed_shards(chunks: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(home, parts)`` for the home shards that need splitting, and the row count."""
    shard_sizes = chunks.groupBy("home").agg(F.sum("size").alias("size"))
    num_parts = F.ceil(F.col("size") / BUCKET_BYTES).alias("parts")
    skewed_shards = shard_sizes.filter(F.col("size") > MAX_HOME_BYTES).select(
        "home", num_parts
    )
    return materialize_with_count(skewed_shards, "crowded-homes")


def _search_buckets(chunks: DataFrame, num_buckets: int, length: int) -> DataFrame:
    """Bucket chunks by home shard and find repeats, salting skewed shards ``parts`` ways."""
    salt = F.pmod(F.xxhash64("piece"), "parts")
    bucket = F.pmod(F.xxhash64("home", salt), F.lit(num_buckets)).alias("bucket")
    bucketed = chunks.select(
        bucket, "key", "data", F.col("parts").isNotNull().alias("split")
    )
    schema = (
        f"{_KEY_SCHEMA}, spans {_SPANS_SCHEMA}, passed_on {_SPANS_SCHEMA}, data binary"
    )
    return map_groups(
        bucketed, ["bucket"], partial(_find_bucket_repeats, length), schema
    )


def _find_bucket_repeats(length: int, batches: Batches) -> Batches:
    """Find a bucket's repeated intervals and map them back to ``spans`` within its chunks.

    A window from a split home shard may also occur in another bucket, so its first occurrence is
    forwarded to the next round in ``passed_on``.
    """
    shards = list(split_batches(batches, "data", SHARD_BYTES))
    chunks = pa.concat_batches(shards)
    # Count each chunk's terminator so that runs in adjacent chunks stay separate.
    offsets = lengths_to_offsets(pc.binary_length(chunks["data"]).to_numpy() + 1)
    starts, equals_previous = _sort_windows(shards, offsets, length)
    spans = _build_span_lists(
        starts[equals_previous | np.roll(equals_previous, -1)], offsets, length
    )

    is_split = np.repeat(
        chunks["split"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )[starts]
    first_occurrences = np.minimum.reduceat(
        starts[is_split], np.flatnonzero(~equals_previous[is_split])
    )
    forwarded = _build_span_lists(first_occurrences, offsets, length)

    has_forwarded = np.diff(forwarded.offsets) > 0
    data = pc.if_else(has_forwarded, chunks["data"], None)
    columns = {
        "key": chunks["key"],
        "spans": spans,
        "passed_on": forwarded,
        "data": data,
    }
    yield pa.record_batch(columns).filter(has_forwarded | (np.diff(spans.offsets) > 0))


def _sort_windows(
    shards: list[pa.RecordBatch], offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window starts in merged BWT order, and a mask of windows equal to the previous one."""
    transforms = [bwt.Bwt.of(*byte_view(shard["data"])) for shard in shards]
    interleave, common_prefixes = bwt.merge(transforms, length)
    starts = []
    for transform, first_chunk in zip(
        transforms, lengths_to_offsets(list(map(len, shards)))
    ):
        chunk_indices, remaining = transform.locate()
        starts.append(
            np.where(
                remaining >= length,
                offsets[first_chunk + 1 :][chunk_indices] - 1 - remaining,
                -1,
            )
        )
    starts = np.concatenate(starts)[interleave]
    is_full_window = starts >= 0
    return starts[is_full_window], common_prefixes[is_full_window] >= length


def _build_span_lists(starts: np.ndarray, offsets: np.ndarray, length: int) -> pa.Array:
    """Build a span list per chunk, with one span per run of consecutive windows in ``starts``."""
    mask = np.zeros(offsets[-1], bool)
    mask[starts] = True
    run_starts, run_ends = find_true_runs(mask)
    chunk_starts = offsets[np.searchsorted(offsets, run_starts, "right") - 1]
    bounds = run_starts - chunk_starts, run_ends - chunk_starts + length - 1
    list_offsets = np.searchsorted(run_starts, offsets)
    return to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), list_offsets
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in batches:
        texts, removed, kept = batch["data"].to_pylist(), [], []
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            removed.append(_merge_spans(spans or []))
            bounds = [0, *(bound for span in removed[-1] for bound in span), len(text)]
            kept.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": list(map(len, texts)),
            "removed": pa.array(removed, _SPANS_ARROW_TYPE),
            "kept": kept,
        }
        if "word_spans" in batch.schema.names:
            word_spans = [
                _merge_spans(spans or []) for spans in batch["word_spans"].to_pylist()
            ]
            columns["repeated_words"] = pa.array(word_spans, _SPANS_ARROW_TYPE)
        yield pa.record_batch(columns)


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    merged = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _estimate_table_bytes(df: DataFrame, array_col: str) -> int:
    return (
        df.agg(F.sum(KEY_BYTES + _ROW_BYTES // 2 * F.size(array_col))).first()[0] or 0
    )
