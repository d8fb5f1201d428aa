"""64-bit hashing of the words and word shingles in a text column."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tocsin.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_slices,
    run_start_mask,
)


def _build_translation_table(separators: str) -> bytes:
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase
    return bytes.maketrans(
        from_chars.encode(), to_chars.ljust(len(from_chars)).encode()
    )


# Translation tables that lowercase ASCII letters and map word separators to spaces.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


def word_hashes(
    texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in text order, and each text's offset into it."""
    data, offsets = byte_view(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(translation) + b" " * 8, np.uint8
    )
    in_word = normalized != ord(" ")
    is_continuation = in_word & np.roll(in_word, 1)
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation)
    lengths = np.flatnonzero(in_word[:-1] & ~is_continuation[1:]) + 1 - starts

    # Read each word in 8-byte blocks, shifting out any bytes past the end of the word.
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    remaining = (np.repeat(lengths, block_counts) - block_offsets).view(np.uint64)
    blocks = uint64_view[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + remaining), lengths_to_offsets(block_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(
    texts: pa.Array, width: int, translation: bytes = WHITESPACE_TRANSLATION
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, and per-text offsets.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no
    words yields none.
    """
    results = [
        _build_shingle_sets(texts[row_slice], width, translation)
        for row_slice in row_slices(texts)
    ]
    shingles, sizes = zip(*results or [_build_shingle_sets(texts, width, translation)])
    return np.concatenate(shingles), lengths_to_offsets(np.concatenate(sizes))


def _build_shingle_sets(
    texts: pa.Array, width: int, translation: bytes
) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = word_hashes(texts, translation)
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA + padded[i : i + len(rolling_hashes)]
        )

    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])
