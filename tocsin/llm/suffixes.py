"""In-memory suffix array construction by generalized prefix doubling."""

from __future__ import annotations

import math

import numpy as np

from tocsin.llm.arrays import run_start_mask


def sort_suffixes(
    symbols: np.ndarray, depth: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of ``symbols``, comparing the first ``depth`` symbols of each suffix.

    Returns the suffix array and an interval ID for each entry. Suffixes that are equal up to
    ``depth`` share an interval and stay in text order within it. Symbols must be non-negative, and
    the last symbol must be unique.

    Each round packs the ranks of as many consecutive blocks as fit into a 64-bit sort key, so short
    strings need few rounds.
    """
    size = len(symbols)
    index_bits = (size - 1).bit_length()
    ranks, sorted_depth = symbols.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max(initial=0)).bit_length(), 1)
        num_blocks = max((64 - index_bits) // rank_bits, 2)
        target_depth = min(sorted_depth * num_blocks, depth)
        keys = ranks.copy()
        for block in range(1, num_blocks):
            shifted_ranks = ranks[
                min(block * sorted_depth, target_depth - sorted_depth) :
            ]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        if num_blocks * rank_bits + index_bits <= 64:
            keys = np.sort(keys << index_bits | np.arange(size, dtype=np.uint64))
            order = (keys & (1 << index_bits) - 1).view(np.int64)
            keys = keys >> index_bits
        else:
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
        interval_ids = np.cumsum(run_start_mask(keys)) - 1
        if target_depth == depth or size == 0 or interval_ids[-1] == size - 1:
            return order, interval_ids
        ranks[order], sorted_depth = interval_ids.view(np.uint64), target_depth
