"""Exact deduplication by exchanging Golomb-coded fingerprints.

Implements the duplicate detection of Sanders, Schlag and Müller ("Communication efficient
algorithms for fundamental big data problems", 2013):

1. Each partition hashes its texts to short fingerprints and sends them, sorted and Golomb-coded,
   to the owner of each fingerprint range. This costs about twelve bits per document.
2. The owner responds to each message with a bitmap of the fingerprints it received more than once.
   Responses are written to shared storage, in one mailbox directory per sending partition.
3. In a second scan, each partition reads its own responses. A row whose bit is unset is guaranteed
   to be unique and is not shuffled. Only candidate duplicates are shuffled and grouped by their
   bytes, which also eliminates false positives from fingerprint collisions.

Nothing is broadcast. A partition sends each fingerprint at most twice, and candidates are partially
aggregated before the shuffle, so large duplicate groups do not cause skew.

A row with no response is treated as a candidate, so the result is correct even if the two scans
partition the rows differently, or if Arrow cannot access shared storage from the executors.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, map_batches, map_groups
from tocsin.llm import golomb
from tocsin.llm.arrays import (
    byte_view,
    coalesce_batches,
    lengths_to_offsets,
    run_offsets,
)
from tocsin.llm.documents import KEY_FIELD, filter_kept_rows, row_key, sanitized_text
from tocsin.operators.joins import salted_lookup
from tocsin.session import materialize, new_scratch_path
from tocsin.storage.files import Folder

Normalizer = Callable[[pa.Array], pa.Array]

FINGERPRINTS_PER_OWNER = 2_000_000
_SENDER_BYTES = 16 << 20
_MESSAGE_SCHEMA = "sender int, owner bigint, fingerprints binary"

# DuckDB equivalent of ``find_exact_duplicates``, assuming distinct IDs.
DUPLICATE_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters only."""
    return pc.ascii_lower(texts)


def find_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = lower_ascii, precision_bits: int = 10
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256, suspected, key)`` for every row.

    Texts are duplicates if they are byte-identical after ``normalize``; null and empty texts form
    one group. The row with the largest ID is kept, with null IDs ranked lowest. On a tie, exactly
    one row is kept. About one in ``2 ** precision_bits`` unique texts is flagged as ``suspected``
    as a false positive.
    """
    spark, num_docs = docs.sparkSession, docs.count()
    num_owners = max(
        spark.sparkContext.defaultParallelism, num_docs // FINGERPRINTS_PER_OWNER
    )
    response_dir = Folder(spark, new_scratch_path(spark, "duplicate-bitmaps"))
    sender = _FingerprintSender(
        normalize,
        num_owners,
        (num_docs // num_owners + 1) << precision_bits,
        response_dir.uri(),
    )

    keyed_df = docs.select(
        row_key(docs), sanitized_text(), F.spark_partition_id().alias("sender")
    )
    messages = map_batches(keyed_df, sender.send, _MESSAGE_SCHEMA)
    responses = map_groups(
        messages, ["owner"], _answer, f"{_MESSAGE_SCHEMA}, bitmap binary"
    )
    responses.repartition("sender").write.parquet(
        response_dir.path, partitionBy="sender"
    )
    flagged_df = map_batches(
        keyed_df,
        sender.sift,
        f"{KEY_FIELD}, digest binary, suspected boolean, text string",
    )
    flagged_df = materialize(
        flagged_df.withColumn("row", F.monotonically_increasing_id()), "sifted-texts"
    )

    candidates_df = flagged_df.filter("suspected")
    keep_priority = F.struct("key.doc_id", "row")
    groups_df = candidates_df.groupBy("digest", "text").agg(
        F.max(keep_priority).alias("last"), F.count("*").alias("group_size")
    )
    verified_df = salted_lookup(
        candidates_df.drop("text"), groups_df.drop("text"), ["digest"], "row"
    )
    unique_df = flagged_df.filter("NOT suspected").withColumns(
        {"last": keep_priority, "group_size": F.lit(1)}
    )
    return verified_df.unionByName(unique_df.drop("text")).select(
        "key.doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "suspected",
        "key",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = lower_ascii
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    duplicates_df = find_exact_duplicates(docs, normalize).filter("group_size > 1")
    return filter_kept_rows(
        docs, materialize(duplicates_df.select("key", "kept"), "copy-verdicts")
    )


@dataclass(frozen=True)
class _FingerprintSender:
    """The two per-partition steps of the fingerprint exchange.

    Each owner is assigned a range of ``span`` consecutive fingerprints.
    """

    normalize: Normalizer
    owners: int
    span: int
    mailboxes: str

    def send(self, batches: Batches) -> Batches:
        projected = (
            self._hashed(batch).select(["sender", "fingerprint"]) for batch in batches
        )
        for chunk in coalesce_batches(projected, _SENDER_BYTES):
            fingerprints = np.sort(chunk["fingerprint"].to_numpy())
            fingerprints = np.delete(
                fingerprints, np.flatnonzero(fingerprints[2:] == fingerprints[:-2])
            )
            owner_ids, remainders = np.divmod(fingerprints, self.span)
            offsets = run_offsets(owner_ids)
            payloads = [
                golomb.encode(remainders[start:end]) for start, end in pairwise(offsets)
            ]
            sender_ids = chunk["sender"][: len(payloads)]
            yield pa.record_batch(
                {
                    "sender": sender_ids,
                    "owner": owner_ids[offsets[:-1]],
                    "fingerprints": payloads,
                }
            )

    def sift(self, batches: Batches) -> Batches:
        """Yield every row with its digest; candidate duplicates also keep their normalized text."""
        known_unique = None
        for batch in map(self._hashed, batches):
            if known_unique is None:
                known_unique = self._unique_fingerprints(batch["sender"][0].as_py())
            fingerprints = batch["fingerprint"].to_numpy()
            is_candidate = (
                known_unique.take(
                    np.searchsorted(known_unique, fingerprints), mode="clip"
                )
                != fingerprints
            )
            candidate_columns = {
                "suspected": is_candidate,
                "text": pc.if_else(is_candidate, batch["text"], None),
            }
            yield pa.record_batch(
                {"key": batch["key"], "digest": batch["digest"], **candidate_columns}
            )

    def _hashed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = self.normalize(batch["text"])
        data, offsets = byte_view(texts)
        digests = [
            hashlib.sha256(data[start:end]).digest() for start, end in pairwise(offsets)
        ]
        fingerprints = np.frombuffer(b"".join(digests), "<i8")[::4] % (
            self.owners * self.span
        )
        columns = {"text": texts, "digest": digests, "fingerprint": fingerprints}
        return pa.record_batch(
            {"key": batch["key"], "sender": batch["sender"], **columns}
        )

    def _unique_fingerprints(self, sender: int) -> np.ndarray:
        """Return the sorted fingerprints that the owners reported as unique.

        A leading -1 sentinel ensures that the array is never empty.
        """
        unique_arrays = [np.array([-1])]
        try:
            responses = pq.read_table(
                f"{self.mailboxes}/sender={sender}", use_threads=False
            )
        except (OSError, pa.ArrowException) as exc:
            logging.getLogger(__name__).warning(
                "All rows of a partition are suspects: %s", exc
            )
            return unique_arrays[0]
        for response in responses.to_pylist():
            fingerprints = (
                golomb.decode(response["fingerprints"]) + response["owner"] * self.span
            )
            is_duplicate = np.unpackbits(
                np.frombuffer(response["bitmap"], np.uint8), count=len(fingerprints)
            )
            unique_arrays.append(fingerprints[is_duplicate == 0])
        return np.sort(np.concatenate(unique_arrays))


def _answer(batches: Batches) -> Batches:
    """Append a bitmap of duplicate fingerprints to each message received by one owner."""
    messages = pa.concat_batches(list(batches))
    decoded = [
        golomb.decode(payload) for payload in messages["fingerprints"].to_pylist()
    ]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    is_duplicate = counts[inverse] > 1
    offsets = lengths_to_offsets(list(map(len, decoded)))
    bitmaps = [
        np.packbits(is_duplicate[start:end]).tobytes()
        for start, end in pairwise(offsets)
    ]
    yield messages.append_column("bitmap", pa.array(bitmaps))
