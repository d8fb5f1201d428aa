"""Minimizer sampling: the anchor of each sliding window of a text is its smallest n-gram hash.

Identical windows have the same anchor, and adjacent windows usually share one. A few anchors per
window length are therefore enough to group all occurrences of any window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tocsin.llm.arrays import GOLDEN_GAMMA, run_start_mask, chunk_slices

_WINDOWS_PER_CHUNK = 1 << 16


class AnchorSampler:
    """Computes anchors from ``gram``-byte n-grams over sliding windows of ``length`` bytes."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram = length, gram
        size = _WINDOWS_PER_CHUNK + length
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
        self._powers = np.cumprod(np.full(size, GOLDEN_GAMMA))
        self._inverse_powers = np.cumprod(np.full(size, inverse))

    def runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield runs of consecutive windows sharing an ``anchor``, covering each window once.

        A run's windows begin at byte offsets ``[start, end)`` of text ``row``. A run can contain
        duplicate windows only if its anchor occurs more than once in it, flagged by ``recurs``.
        """
        boundaries = np.sort(np.concatenate([offsets, offsets - self.length + 1]))
        for chunk in chunk_slices(len(data), _WINDOWS_PER_CHUNK, self.length - 1):
            hashes = self._hashes(data[chunk])
            minima = _sliding_minima(hashes, self.length - self.gram + 1)
            is_run_start = run_start_mask(minima)
            in_chunk = slice(
                *np.searchsorted(boundaries, [chunk.start, chunk.start + len(minima)])
            )
            is_run_start[boundaries[in_chunk] - chunk.start] = True
            local_starts = np.flatnonzero(is_run_start)
            anchor_repeats = (hashes[-len(minima) :] == minima) & ~is_run_start

            starts = local_starts + chunk.start
            rows = np.searchsorted(offsets, starts, "right") - 1
            runs = {
                "row": rows,
                "start": starts - offsets[rows],
                "end": np.append(starts[1:], chunk.start + len(minima)) - offsets[rows],
                "anchor": minima[local_starts].view(np.int64),
                "recurs": np.logical_or.reduceat(anchor_repeats, local_starts),
            }
            within_row = starts + self.length <= offsets[rows + 1]
            yield {name: values[within_row] for name, values in runs.items()}

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        ngram_sums = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        return ngram_sums * self._inverse_powers[: len(ngram_sums)] * GOLDEN_GAMMA


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
