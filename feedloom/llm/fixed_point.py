"""Fixed-point vector quantization and exact squared distances from the mean."""

from dataclasses import replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.whitening import Moments, VectorColumn

SCALE_FACTOR = 1024
ZERO_POINT = 100_000
# Larger entries would overflow int64 once scaled.
_MAX_ENTRY = 9e15
# Digits of this bit width can be summed exactly as doubles, for up to 2^40 vectors.
_DIGIT_BITS = 13
_DIGIT_SHIFTS = range(0, 64, _DIGIT_BITS)


def to_fixed_point(entries: np.ndarray) -> np.ndarray:
    """Convert each entry to ``floor(1024 * entry) + 100000``, or NaN if the result could overflow int64."""
    return _quantize(entries) + ZERO_POINT


def scaled_deviation(df: DataFrame, moments: Moments) -> Column:
    """Sum ``(n * x - S)^2`` over the dimensions of each fixed-point vector x; S is the sum of all n vectors in ``df``.

    The result is exact, or null if it exceeds 38 digits or the vector is invalid. Writing ``S = n * center + remainder``
    lets the element-wise arithmetic use the small offsets ``x - center``, which fit in int64 even for much larger results.
    """
    vectors = replace(moments.vectors, convert=_quantize)
    count = moments.count
    sums = _exact_sums(df, vectors)
    center = (sums // count).astype(np.int64)
    remainders = (sums % count).astype(np.int64)
    remainder_sum_squares = sum((sums % count) ** 2)

    @F.arrow_udf("DECIMAL(38, 0)")
    def deviation(list_array: pa.Array) -> pa.Array:
        matrix, is_valid = vectors.sound(list_array)
        offset_bound = np.abs(matrix).max(initial=0) + np.abs(center).max(initial=0)
        fits_int64 = vectors.dimension * offset_bound * max(offset_bound, count) < 2**62
        offsets = (
            matrix.astype(np.int64).astype(np.int64 if fits_int64 else object) - center
        )
        sum_squares = (offsets * offsets).sum(axis=1).astype(object)
        dot_products = (offsets @ remainders).astype(object)
        deviations = (
            count * count * sum_squares
            - 2 * count * dot_products
            + remainder_sum_squares
        )
        values = np.full(len(list_array), None)
        values[is_valid] = [
            Decimal(value) if value < 10**38 else None for value in deviations
        ]
        return pa.array(values, pa.decimal128(38, 0))

    return deviation(vectors.doubles)


def _quantize(entries: np.ndarray) -> np.ndarray:
    """Scale and floor entries to exact doubles. Omits the zero point, which could round them and cancels in distances."""
    return np.floor(
        SCALE_FACTOR * np.where(np.abs(entries) < _MAX_ENTRY, entries, np.nan)
    )


def _exact_sums(df: DataFrame, vectors: VectorColumn) -> np.ndarray:
    """Sum each dimension digit by digit, returning exact Python integers. Only the most significant digit is signed."""

    def sum_digits(matrix: np.ndarray) -> np.ndarray:
        values, (*lower_shifts, top_shift) = matrix.astype(np.int64), _DIGIT_SHIFTS
        sums = [
            (values >> shift & (1 << _DIGIT_BITS) - 1).sum(axis=0)
            for shift in lower_shifts
        ]
        return np.vstack([*sums, (values >> top_shift).sum(axis=0)])

    digit_sums = vectors.total(df, sum_digits).astype(np.int64).astype(object)
    return sum(
        sums << shift for sums, shift in zip(digit_sums, _DIGIT_SHIFTS, strict=True)
    )
