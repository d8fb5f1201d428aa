"""Find long substrings shared by many pages of a host, using suffix arrays.

The pages' token streams are concatenated and their suffixes sorted. Each interval of suffixes with
a long common prefix is a repeat, and its support is the number of distinct pages it occurs on.

Large hosts are hash-partitioned into shards of bounded size. A substring that occurs on a given
fraction of a host's pages must reach that fraction in at least one shard (Savasere, Omiecinski and
Navathe, "An efficient algorithm for mining association rules in large databases", 1995). The shards
therefore yield a complete candidate set, which is then recounted over the whole host. Sharding
never changes the result.

With an absolute page count as the threshold, a repeat may occur on only one page per shard. In that
case the shards emit all their intervals, and the counts are summed by substring.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.batches import Batches, map_batches, map_groups
from tocsin.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    coalesce_batches,
    mix64,
    offsets_to_row_indices,
    run_start_mask,
    split_batches,
)
from tocsin.llm.suffixes import sort_suffixes
from tocsin.operators.joins import lookup
from tocsin.session import materialize, materialize_with_count

TOKEN_DTYPE = np.dtype(np.uint16)

# Target HTML size per shard. Shards are larger if a repeat could otherwise reach the ``share``
# threshold with fewer than _SHARD_SUPPORT pages, which many substrings would do by chance.
SHARD_BYTES = 128 << 10
_SHARD_SUPPORT = 20
_MAX_CHUNK_BYTES = 4 << 20
_HOST_BYTES = 64
_REPEAT_BYTES = 64

_COUNTS_SCHEMA = "host bigint, host_pages bigint, repeat bigint, pages bigint"


def find_repeats(pages: DataFrame, length: int, share: float) -> DataFrame:
    """Find substrings on at least two pages and at least a ``share`` fraction of a host's pages.

    Each row of ``pages`` has a ``host`` hash, a ``lot`` hash that distinguishes it from other
    pages, its ``size``, and its ``tokens`` as bytes. Returns ``(host, repeat, pages, share)``,
    where ``repeat`` is a hash from ``substring_hashes``. The number of repeats per host is at most
    its average token count per page divided by ``share``.
    """
    max_shards = F.greatest(F.floor(F.count("*") * share / _SHARD_SUPPORT), F.lit(1))
    shard_repeats = _search_shards(pages, length, share, max_shards)
    shard_repeats = materialize(shard_repeats, "shard-repeats")

    candidates = shard_repeats.filter("NOT is_final").groupBy("host", "host_pages")
    candidates = candidates.agg(F.collect_set("repeat").alias("repeats"))
    recounts_df = map_batches(
        join_host_repeats(pages, candidates, "lot"),
        partial(_count, length),
        _COUNTS_SCHEMA,
    )
    recounts_df = recounts_df.groupBy("host", "host_pages", "repeat").agg(
        F.sum("pages").alias("pages")
    )

    counts_df = (
        shard_repeats.filter("is_final").drop("is_final").unionByName(recounts_df)
    )
    counts_df = counts_df.withColumn(
        "share", F.col("pages") / F.col("host_pages")
    ).drop("host_pages")
    return counts_df.filter((F.col("pages") > 1) & (F.col("share") >= share))


def count_repeats(pages: DataFrame, length: int, min_pages: int) -> DataFrame:
    """Return ``(host, repeat, pages)`` for substrings on at least ``min_pages`` pages of a host.

    ``pages`` has the same schema as in ``find_repeats``. The threshold is independent of host
    size, so the number of repeats per host is unbounded.
    """
    shard_repeats = _search_shards(pages, length, 0, F.count("*"))
    shard_repeats = shard_repeats.filter(
        ~F.col("is_final") | (F.col("pages") >= min_pages)
    )
    counts_df = shard_repeats.groupBy("host", "repeat").agg(
        F.sum("pages").alias("pages")
    )
    return counts_df.filter(F.col("pages") >= min_pages)


def repeats_by_page(pages: DataFrame, repeats: DataFrame, length: int) -> DataFrame:
    """Return ``(row, repeats)`` for each page that contains any of the given repeats.

    ``pages`` has columns ``(row, host, tokens)`` and ``repeats`` has ``(host, repeat)``.
    """
    repeats, num_repeats = materialize_with_count(
        repeats.select("host", "repeat"), "repeats"
    )
    schema = "row bigint, host bigint, repeat bigint"
    substrings = map_batches(pages, partial(_extract_substrings, length), schema)
    matches = lookup(
        substrings, repeats, ["host", "repeat"], "row", num_repeats * _REPEAT_BYTES
    )
    return matches.groupBy("row").agg(F.collect_set("repeat").alias("repeats"))


def join_host_repeats(
    pages: DataFrame, hosts: DataFrame, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``pages`` to ``hosts`` on ``host``, estimating its size from the ``repeats`` arrays."""
    hosts = materialize(hosts, "host-repeats")
    size_bytes = hosts.agg(F.sum(_HOST_BYTES + 16 * F.size("repeats"))).first()[0] or 0
    return lookup(pages, hosts, ["host"], salt_col, size_bytes, how)


def substring_hashes(
    hosts: pa.Array, tokens: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length``-token window starting at each token, seeded with its page's host.

    The hash is 0 if and only if the window extends past the end of the page.
    """
    page_ids = offsets_to_row_indices(offsets)
    hashes = hosts.to_numpy().view(np.uint64)[page_ids]
    padded = np.pad(tokens, (0, length))
    for shift in range(length):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(tokens)]
    fits_in_page = np.arange(len(tokens)) + length <= offsets[page_ids + 1]
    return (mix64(hashes) | 1).view(np.int64) * fits_in_page


def _search_shards(
    pages: DataFrame, length: int, share: float, max_shards: Column
) -> DataFrame:
    """Shard the hosts that have more than one page, and search each shard for repeats."""
    num_shards = F.least(F.ceil(F.sum("size") / SHARD_BYTES), max_shards)
    hosts = pages.groupBy("host").agg(
        F.count("*").alias("host_pages"), num_shards.alias("shards")
    )
    hosts, num_hosts = materialize_with_count(hosts.filter("host_pages > 1"), "hosts")
    sharded_df = lookup(
        pages.drop("size"), hosts, ["host"], "lot", num_hosts * _HOST_BYTES
    )
    sharded_df = sharded_df.select(
        "host", F.pmod("lot", "shards").alias("shard"), "host_pages", "tokens"
    )
    search_fn = partial(_search_shard, length, share)
    return map_groups(
        sharded_df, ["host", "shard"], search_fn, f"{_COUNTS_SCHEMA}, is_final boolean"
    )


def _search_shard(length: int, share: float, batches: Batches) -> Batches:
    """Yield the repeats that reach ``share`` in a shard. Counts are final if it is the whole host."""
    # Very large pages just split the shard into more, smaller shards.
    for shard in coalesce_batches(batches, _MAX_CHUNK_BYTES):
        tokens, offsets = _token_view(shard)
        sentinels = np.arange(len(shard))
        stream = np.insert(
            tokens.astype(np.int64) + len(sentinels), offsets[1:], sentinels
        )
        suffix_array, intervals = sort_suffixes(stream, length)
        page_ids = offsets_to_row_indices(offsets + np.arange(len(offsets)))[
            suffix_array
        ]
        is_interval_start = run_start_mask(intervals)
        page_counts = np.bincount(
            intervals[is_interval_start | run_start_mask(page_ids)]
        )

        hashes = substring_hashes(shard["host"], tokens, offsets, length)
        repeats = np.insert(hashes, offsets[1:], 0)[suffix_array[is_interval_start]]
        is_frequent = (page_counts / len(shard) >= share) & (repeats != 0)
        host_pages = np.full(is_frequent.sum(), shard["host_pages"][0].as_py())
        yield pa.record_batch(
            {
                "host": pa.repeat(shard["host"][0], len(host_pages)),
                "host_pages": host_pages,
                "repeat": repeats[is_frequent],
                "pages": page_counts[is_frequent],
                "is_final": host_pages == len(shard),
            }
        )


def _count(length: int, batches: Batches) -> Batches:
    """Count the pages in each batch that contain each of their host's candidate ``repeats``."""
    for batch in batches:
        tokens, offsets = _token_view(batch)
        hashes = substring_hashes(batch["host"], tokens, offsets, length)
        positions = np.flatnonzero(np.isin(hashes, batch["repeats"].flatten().unique()))
        positions = positions[np.argsort(hashes[positions], kind="stable")]
        repeats = hashes[positions]
        page_ids = offsets_to_row_indices(offsets)[positions]
        is_run_start = run_start_mask(repeats)
        page_counts = np.bincount(
            np.cumsum(is_run_start)[is_run_start | run_start_mask(page_ids)] - 1
        )
        host_rows = batch.select(["host", "host_pages"]).take(page_ids[is_run_start])
        yield host_rows.append_column("repeat", repeats[is_run_start]).append_column(
            "pages", page_counts
        )


def _extract_substrings(length: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "tokens"):
        tokens, offsets = _token_view(batch)
        hashes = substring_hashes(batch["host"], tokens, offsets, length)
        positions = np.flatnonzero(hashes)
        page_keys = batch.select(["row", "host"]).take(
            offsets_to_row_indices(offsets)[positions]
        )
        yield page_keys.append_column("repeat", pa.array(hashes[positions]))


def _token_view(pages: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(pages["tokens"])
    return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize
