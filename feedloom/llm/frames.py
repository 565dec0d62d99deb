"""DataFrame and Arrow conversion helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small enough for the arrays derived from one text slice to fit in the CPU cache.
SLICE_BYTES = 1 << 19

SEGMENT_SCHEMA = "segment INT, numbers ARRAY<DOUBLE>"
_SEGMENT_WIDTH = 64


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` in the ``text`` column."""
    for batch in batches:
        row_bytes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(row_bytes, dtype=np.int64) // SLICE_BYTES
        for start, end in iter_run_bounds(slice_ids):
            yield batch.slice(start, end - start)


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` indices of each run of equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return pairwise([0, *boundaries, len(values)] if len(values) else [])


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice of ``rows`` and build a DataFrame from the columns it returns."""
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in slice_text_batches(batches)
        ),
        schema,
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose n-th element is ``values[offsets[n]:offsets[n + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def split_into_segments(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's partial sum vector into fixed-width segments for :func:`sum_segments`."""
    segments = np.pad(
        vector.astype(np.float64), (0, -len(vector) % _SEGMENT_WIDTH)
    ).reshape(-1, _SEGMENT_WIDTH)
    return pa.record_batch(
        {
            "segment": np.arange(len(segments), dtype=np.int32),
            "numbers": matrix_to_list_array(segments),
        }
    )


def sum_segments(partial_sums: DataFrame, length: int) -> np.ndarray:
    """Sum the per-task vectors on the executors and collect only the result, a vector of ``length`` elements."""
    sum_expr = f"array({', '.join(f'sum(numbers[{i}])' for i in range(_SEGMENT_WIDTH))}) AS numbers"
    table = (
        partial_sums.groupBy("segment")
        .agg(F.expr(sum_expr))
        .toArrow()
        .sort_by("segment")
    )
    return (
        pc.list_flatten(table["numbers"]).to_numpy()[:length]
        if len(table)
        else np.zeros(length)
    )


def wrap_in_struct(rows: DataFrame, *expressions: str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and select ``expressions`` alongside it."""
    return rows.selectExpr("struct(*) AS row", *expressions)


def unwrap_struct(rows: DataFrame, **outputs: str) -> DataFrame:
    """Flatten the ``row`` struct. Each SQL expression in ``outputs`` replaces the same-named column or is appended."""
    original_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            original_columns
            | {name: F.expr(sql).alias(name) for name, sql in outputs.items()}
        ).values()
    )
