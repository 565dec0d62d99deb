"""PCA whitening: centre embeddings, project them onto the top principal components, and scale to unit variance.

The mean and covariance are aggregated on the cluster in two passes, so vectors are centred before they are multiplied
and a large offset causes no loss of precision. Only a matrix sized by the vector dimension is collected to the driver,
which computes its leading eigenvectors and broadcasts them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.eigen import EPSILON, leading_eigenpairs
from feedloom.llm.frames import (
    SEGMENT_SCHEMA,
    matrix_to_list_array,
    split_into_segments,
    sum_segments,
    unwrap_struct,
)

# Larger entries could overflow a sum of squares.
_MAX_ENTRY_MAGNITUDE = 1e140

type Conversion = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class VectorColumn:
    """An array column read as vectors of length ``dimension``, with ``convert`` applied element-wise."""

    name: str
    convert: Conversion
    dimension: int = 0

    @property
    def doubles(self) -> Column:
        return F.expr(f"CAST({self.name} AS ARRAY<DOUBLE>)")

    def sound_lengths(self, lists: pa.Array) -> np.ndarray:
        """Return each list's length, or 0 if it is null or has a null, non-finite or out-of-range entry."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy().copy()
        invalid_indices = np.flatnonzero(
            ~(np.abs(self._entries(lists)) < _MAX_ENTRY_MAGNITUDE)
        )
        lengths[np.searchsorted(np.cumsum(lengths), invalid_indices, side="right")] = 0
        return lengths

    def sound(self, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix with one row per valid vector, and a validity mask over ``lists``."""
        is_valid = (
            pc.list_value_length(lists).fill_null(-1).to_numpy() == self.dimension
        )
        matrix = self._entries(lists.filter(is_valid)).reshape(
            is_valid.sum(), self.dimension
        )
        is_finite = (np.abs(matrix) < _MAX_ENTRY_MAGNITUDE).all(axis=1)
        is_valid[is_valid] = is_finite
        return matrix[is_finite], is_valid

    def total(
        self, df: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``batch_fn`` over all batches of valid vectors, pre-aggregating within each partition."""
        shape = batch_fn(np.zeros((0, self.dimension))).shape

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                total += batch_fn(self.sound(batch["vector"])[0])
            yield split_into_segments(total.ravel())

        partial_sums = df.select(self.doubles.alias("vector")).mapInArrow(
            sum_partition, SEGMENT_SCHEMA
        )
        return sum_segments(partial_sums, np.prod(shape)).reshape(shape)

    def _entries(self, lists: pa.Array) -> np.ndarray:
        return self.convert(pc.list_flatten(lists).to_numpy(zero_copy_only=False))


@dataclass(frozen=True)
class Moments:
    """The ``mean`` and population ``covariance`` of the ``count`` valid vectors in a column."""

    vectors: VectorColumn
    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform. ``components`` holds unit-length rows, sorted by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or overwrite the ``whitened`` column, preserving all rows and other columns.

        It is null for vectors that would be invalid for fitting. Rows are projected independently; ids are not used.
        """
        vectors = replace(self.moments.vectors, name=column)
        projection = self.components.T / np.sqrt(self.variances)
        broadcast_params = df.sparkSession.sparkContext.broadcast(
            (self.moments.mean, projection)
        )

        @F.arrow_udf("ARRAY<DOUBLE>")
        def whiten(lists: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            matrix, is_valid = vectors.sound(lists)
            return matrix_to_list_array((matrix - mean) @ projection).take(
                pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            )

        projected = df.select(
            F.expr("struct(*) AS row"), whiten(vectors.doubles).alias("whitened")
        )
        return unwrap_struct(projected, whitened="whitened")


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    *,
    components: int = 8,
    convert: Conversion = np.asarray,
) -> Whitening:
    """Fit a whitening transform on all valid vectors in ``column``, including duplicates.

    A vector is valid if it has the most common length (ties go to the longest) and no entry that is null, non-finite
    or beyond 1e140 in magnitude. Zero-variance directions cannot be scaled, so rank-deficient data yields fewer
    ``components``, and fewer than two vectors yield none. Tied variances get arbitrary orthogonal directions.

    ``convert`` is an element-wise function that decodes the stored values, both when fitting and when applying the fit.
    """
    moments = compute_moments(df, column, convert)
    variances, eigenvectors = leading_eigenpairs(moments.covariance, components)
    rounding_error = (
        EPSILON * variances.max(initial=0)
        + (EPSILON * np.abs(moments.mean).max(initial=0)) ** 2
    )
    above_tolerance = variances > 4 * len(moments.mean) * rounding_error
    return Whitening(moments, variances[above_tolerance], eigenvectors[above_tolerance])


def compute_moments(
    df: DataFrame, column: str, convert: Conversion = np.asarray
) -> Moments:
    """Compute the count, mean and covariance of the valid vectors in ``column``."""
    dimension, count = _most_common_length(df, VectorColumn(column, convert))
    vectors = VectorColumn(column, convert, dimension)
    if not count:
        return Moments(vectors, 0, np.zeros(0), np.zeros((0, 0)))
    approx_mean = vectors.total(df, lambda matrix: matrix.sum(axis=0)) / count

    def compute_centred_sums(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - approx_mean
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    # The residual mean of the centred vectors is the rounding error of the first pass.
    averages = vectors.total(df, compute_centred_sums) / count
    return Moments(
        vectors,
        count,
        approx_mean + averages[0],
        averages[1:] - np.outer(averages[0], averages[0]),
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance of ``column`` and the identity matrix."""
    covariance = compute_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _most_common_length(df: DataFrame, vectors: VectorColumn) -> tuple[int, int]:
    """Return the most common length among non-empty lists with no invalid entries, and its count."""

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, counts = np.unique(
                vectors.sound_lengths(batch["vector"]), return_counts=True
            )
            yield pa.record_batch({"length": lengths.astype(np.int64), "count": counts})

    partial_counts = df.select(vectors.doubles.alias("vector")).mapInArrow(
        count_lengths, "length BIGINT, count BIGINT"
    )
    counts = (
        partial_counts.where("length > 0")
        .groupBy("length")
        .agg(F.sum("count").alias("count"))
    )
    return counts.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0)
