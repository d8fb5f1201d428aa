"""Corpus-wide document frequencies for each document's shingles.

A corpus has about as many shingles as words, and most occur only once. Counting them with one row
per shingle would shuffle many times the size of the corpus. Instead, texts are stored in compressed
batches called packs. Each pack sends its distinct shingles to their owners (hash range partitions)
as raw arrays of four-byte fingerprints, and receives a one-byte rank for each. Counts are
pre-aggregated, so even a very common shingle is sent only once per pack.

The numbers of packs and owners both grow with the corpus, so at scale a pack would have only one or
two shingles per owner. Requests are then routed through relays, intermediate aggregators that merge
the requests of many packs. This reduces each sender's fan-out to the square root of the number of
owners and keeps the arrays large.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, map_batches, map_groups
from tocsin.llm.arrays import (
    to_binary_array,
    byte_view,
    coalesce_batches,
    run_offsets,
    split_batches,
)
from tocsin.llm.documents import row_key, sanitized_text
from tocsin.llm.shingles import shingle_sets
from tocsin.session import materialize

PACK_BYTES = 4 << 20
TEXT_BYTES_PER_OWNER = 8 << 20
MAX_OWNERS_WITHOUT_RELAYS = 1 << 15

# Frequencies are quantized to log-scale ranks: 0 for one document, plus four per doubling.
RANKS_PER_DOUBLING = 4

_RANK_REQUEST_SCHEMA = "owner int, pack bigint, fingerprints binary, counts binary"
_RANK_RESPONSE_SCHEMA = "owner int, pack bigint, ranks binary"

RankedSetMapper = Callable[
    [pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch
]


def map_ranked_sets(
    docs: DataFrame, width: int, mapper: RankedSetMapper, schema: str
) -> DataFrame:
    """Apply ``mapper(keys, shingles, ranks, offsets)`` to each pack and return the resulting rows.

    A shingle has the same rank in every document. Fingerprint collisions can inflate a rank but
    never lower it, so a shingle with rank 0 is guaranteed to be unique to its document.
    """
    packs = map_batches(
        docs.select(row_key(docs), sanitized_text()),
        _serialize_packs,
        "size bigint, rows binary",
    )
    packs = materialize(
        packs.withColumn("pack", F.monotonically_increasing_id()), "text-packs"
    )
    total_bytes = packs.agg(F.sum("size")).first()[0] or 0
    num_owners = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_bytes // TEXT_BYTES_PER_OWNER,
    )
    use_relays = num_owners > MAX_OWNERS_WITHOUT_RELAYS
    fan_out, fingerprint_dtype = (
        (math.isqrt(num_owners) + 1, np.uint64)
        if use_relays
        else (num_owners, np.uint32)
    )

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for pack, rows in zip(batch["pack"], batch["rows"]):
                shingles, _ = shingle_sets(_deserialize_pack(rows)["text"], width)
                shingles.sort()
                offsets = run_offsets(shingles)
                yield _build_rank_requests(
                    pack,
                    shingles[offsets[:-1]],
                    np.diff(offsets),
                    fan_out,
                    fingerprint_dtype,
                )

    def apply_mapper(batches: Batches) -> Batches:
        for batch in batches:
            for rows, pack_responses in zip(batch["rows"], batch["answers"]):
                texts = _deserialize_pack(rows)
                shingles, offsets = shingle_sets(texts["text"], width)
                ranks = byte_view(pack_responses.values)[0][
                    np.unique(shingles, return_inverse=True)[1]
                ]
                yield mapper(texts["key"], shingles, ranks, offsets)

    requests = map_batches(packs, build_requests, _RANK_REQUEST_SCHEMA)
    responses = (
        _lookup_ranks_via_relays(requests, fan_out)
        if use_relays
        else _lookup_ranks(requests)
    )
    ranks_by_owner = F.sort_array(F.collect_list(F.struct("owner", "ranks")))[
        "ranks"
    ].alias("answers")
    return map_batches(
        packs.join(responses.groupBy("pack").agg(ranks_by_owner), "pack"),
        apply_mapper,
        schema,
    )


def _serialize_packs(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in coalesce_batches(split_batches(batches, "text"), PACK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {"size": [batch.nbytes], "rows": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_pack(rows: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(rows.as_buffer(), options=options).read_next_batch()


def _build_rank_requests(
    pack: pa.Scalar,
    distinct_hashes: np.ndarray,
    counts: np.ndarray,
    num_owners: int,
    fingerprint: type,
) -> pa.RecordBatch:
    """Range-partition hashes by owner, so responses in owner order match the sorted shingles."""
    owner_ids = ((distinct_hashes >> 32) * num_owners >> 32).astype(np.int32)
    offsets = run_offsets(owner_ids)
    return pa.record_batch(
        {
            "owner": owner_ids[offsets[:-1]],
            "pack": pa.repeat(pack, len(offsets) - 1),
            "fingerprints": to_binary_array(
                distinct_hashes.astype(fingerprint), offsets
            ),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }
    )


def _lookup_ranks(requests: DataFrame) -> DataFrame:
    def compute_ranks(batches: Batches) -> Batches:
        totals = _FingerprintCounts(pa.concat_batches(list(batches)), np.uint32)
        yield totals.answers(
            np.rint(RANKS_PER_DOUBLING * np.log2(totals.counts)).astype(np.uint8)
        )

    return map_groups(requests, ["owner"], compute_ranks, _RANK_RESPONSE_SCHEMA)


def _lookup_ranks_via_relays(requests: DataFrame, fan_out: int) -> DataFrame:
    """Look up ranks via ``fan_out`` relays per 64-bit hash range, each querying owners as a pack."""

    def merge_requests(batches: Batches) -> Batches:
        totals = _FingerprintCounts(pa.concat_batches(list(batches)), np.uint64)
        relay_id = totals.questions["relay"][0]
        yield _build_rank_requests(
            relay_id, totals.distinct, totals.counts, fan_out**2, np.uint32
        )

    def scatter_responses(
        relay_requests: pa.Table, relay_responses: pa.Table
    ) -> pa.Table:
        ranks, _ = byte_view(relay_responses.sort_by("owner")["ranks"].combine_chunks())
        return pa.table(
            _FingerprintCounts(
                pa.concat_batches(relay_requests.to_batches()), np.uint64
            ).answers(ranks)
        )

    relay_id = F.col("owner") * fan_out + F.pmod(F.xxhash64("pack"), F.lit(fan_out))
    requests = requests.withColumn("relay", relay_id)
    responses = _lookup_ranks(
        map_groups(requests, ["relay"], merge_requests, _RANK_REQUEST_SCHEMA)
    )
    cogrouped = requests.groupBy("relay").cogroup(responses.groupBy("pack"))
    return cogrouped.applyInArrow(scatter_responses, _RANK_RESPONSE_SCHEMA)


class _FingerprintCounts:
    """The sorted ``distinct`` fingerprints in a batch of requests, with their summed ``counts``."""

    def __init__(self, requests: pa.RecordBatch, fingerprint: type):
        self.questions = requests
        data, offsets = byte_view(requests["fingerprints"])
        self.distinct, self._which = np.unique(
            data.view(fingerprint), return_inverse=True
        )
        self.counts = np.bincount(
            self._which, byte_view(requests["counts"])[0].view(np.uint32)
        )
        self._offsets = offsets // self.distinct.itemsize

    def answers(self, ranks: np.ndarray) -> pa.RecordBatch:
        """Build one response row per request, given the rank of each distinct fingerprint."""
        request_ranks = to_binary_array(ranks[self._which], self._offsets)
        return self.questions.select(["owner", "pack"]).append_column(
            "ranks", request_ranks
        )
