"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

Merging follows Holt and McMillan ("Merging of multi-string BWTs with applications", 2014) and needs
only the transforms. An interleave records the source shard of each row of the merged transform, and
each pass refines it to be correct for longer prefixes. The first pass that distinguishes two
adjacent rows bounds their longest common prefix (LCP; Egidi and Manzini, 2017). Here a pass either
extends the prefix by one symbol, as in those papers, or doubles it, so 400 symbols take ten passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tocsin.llm.arrays import lengths_to_offsets, run_start_mask
from tocsin.llm.suffixes import sort_suffixes


@dataclass(frozen=True)
class Bwt:
    """The last column of the sorted rotations of strings that each end in a unique sentinel.

    The sentinel of string ``i`` is the symbol ``i``, and byte ``b`` is encoded as ``strings + b``.
    """

    last: np.ndarray
    strings: int

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Bwt:
        """Build the BWT of the byte strings delimited by ``offsets``."""
        num_strings = len(offsets) - 1
        symbols = data.astype(np.min_scalar_type(num_strings + 256)) + num_strings
        sentinels = np.arange(num_strings)
        suffix_array, _ = sort_suffixes(np.insert(symbols, offsets[1:], sentinels))
        return cls(
            np.insert(symbols, offsets[:-1], sentinels)[suffix_array], num_strings
        )

    def successors(self) -> np.ndarray:
        """Map each row to the row of the rotation that starts one symbol later."""
        return np.argsort(self.last, kind="stable")

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string index and its distance in bytes to the end of that string."""
        jumps = self.successors()
        distances = np.ones(len(self.last), np.int32)
        jumps[: self.strings], distances[: self.strings] = np.arange(self.strings), 0
        while jumps.max() >= self.strings:
            distances += distances.take(jumps)
            jumps = jumps.take(jumps)
        return jumps, distances


class BwtMerge(NamedTuple):
    """The result of merging BWT shards.

    ``interleave`` lists the rows in merged order, numbered consecutively across all shards.

    ``common_prefixes`` holds each row's LCP with the previous row, rounded down to the prefix
    length of a pass. It equals the merge depth if and only if the true LCP is at least that long.
    """

    interleave: np.ndarray
    common_prefixes: np.ndarray


def merge(shards: Sequence[Bwt], depth: int) -> BwtMerge:
    """Interleave the rows of ``shards``, ordered by their first ``depth`` symbols."""
    row_offsets = lengths_to_offsets([len(shard.last) for shard in shards])
    sentinel_offsets = lengths_to_offsets([shard.strings for shard in shards])
    successors, first_column = np.empty((2, row_offsets[-1]), np.int64)
    for shard, start, sentinel_offset in zip(shards, row_offsets, sentinel_offsets):
        shard_successors = shard.successors()
        rows = slice(start, start + len(shard.last))
        successors[rows] = shard_successors + start
        first_column[rows] = shard.last[shard_successors] + (
            sentinel_offsets[-1] - shard.strings
        )
        first_column[rows][: shard.strings] = sentinel_offset + np.arange(shard.strings)

    merged = BwtMerge(
        np.arange(len(first_column)), np.zeros(len(first_column), np.int32)
    )
    prefix_len, jumps = 1, successors
    block_ids = _refine_interleave(merged, first_column, prefix_len)
    for bit in f"{depth:b}"[1:]:
        prefix_len *= 2
        block_ids = _refine_interleave(
            merged, block_ids << 32 | block_ids[jumps], prefix_len
        )
        jumps = jumps[jumps]
        if bit == "1":
            prefix_len += 1
            block_ids = _refine_interleave(
                merged, block_ids << 32 | first_column[jumps], prefix_len
            )
            jumps = successors[jumps]
    return merged


def _refine_interleave(
    merged: BwtMerge, keys: np.ndarray, prefix_len: int
) -> np.ndarray:
    """Sort the interleave in place by ``keys``, which represent prefixes of length ``prefix_len``.

    Keys are already sorted within each shard, so rows move only within their blocks and keep their
    per-shard order: NumPy's stable sort just merges runs. Returns each row's new block ID.
    """
    keys = keys[merged.interleave]
    order = np.argsort(keys, kind="stable")
    merged.interleave[:] = merged.interleave[order]
    is_block_start = run_start_mask(keys[order])
    np.putmask(merged.common_prefixes, ~is_block_start, prefix_len)
    block_ids = np.empty(len(keys), np.int64)
    block_ids[merged.interleave] = np.cumsum(is_block_start)
    return block_ids
