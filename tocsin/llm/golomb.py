"""Golomb-Rice coding of sorted non-negative integers.

Each gap between consecutive values is divided by a power of two near the mean gap. The fixed-width
remainders are stored first, followed by the unary quotients, so that decoding both is vectorized.
Uniformly distributed values cost about ``log2(mean gap) + 1.5`` bits each.
"""

from __future__ import annotations

import struct

import numpy as np

# Value count and remainder width in bits.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode ascending values in the range 0 to 2**63. Duplicates are allowed."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    mean_gap = int(gaps.sum()) // max(len(gaps), 1)
    width = max(mean_gap.bit_length() - 1, 0)
    gap_bits = np.unpackbits(gaps.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
    unary_ends = np.cumsum((gaps >> width) + 1)
    quotient_bits = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotient_bits[unary_ends - 1] = 1
    bits = np.concatenate([gap_bits[:, 64 - width :].ravel(), quotient_bits])
    return struct.pack(_HEADER_FORMAT, len(gaps), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back to the original values."""
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (
        1 << np.arange(width)[::-1]
    )
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
