"""Golomb-Rice coding for sorted integers that are uniformly distributed over a range.

Each delta is divided by a power of two near the mean delta. All remainders are written first, in binary, followed by
the quotients, in unary. This takes about two bits per value more than the log of the mean delta, and allows vectorized
encoding and decoding.
"""

import math

import numpy as np


def encode(values: np.ndarray, range_size: int) -> bytes:
    """Encode a non-empty array of ascending ``values`` between 0 and ``range_size``."""
    deltas = np.diff(values, prepend=0).astype("<i8")
    width = _remainder_bits(len(values), range_size)
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(encoded: bytes, count: int, range_size: int) -> np.ndarray:
    """Decode the ``count`` integers written by :func:`encode`."""
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    width = _remainder_bits(count, range_size)
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :width] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)


def _remainder_bits(count: int, range_size: int) -> int:
    return max(0, round(math.log2(math.log(2) * range_size / count)))
