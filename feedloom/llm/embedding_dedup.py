"""Find near-duplicate vectors with an epsilon grid order join.

Unit vectors with a cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other, as do their
projections onto any orthonormal axes. Vectors are sorted by cell in a grid of that width over the leading
principal axes. Intervals of the sorted sequence are joined recursively, pruning pairs whose bounding boxes are more
than epsilon apart. Spark runs the recursion down to block level, and tasks continue it within each
candidate block pair. See Böhm, Braunmüller, Krebs and Kriegel, "Epsilon Grid Order" (SIGMOD 2001).

Adjacent blocks form a stripe, and the candidate pairs between two stripes form a tile. A task receives only the
addresses of a tile's blocks and reads each block once from the staged data. If the shared directory is accessible only
through Spark, blocks are shuffled instead, once per tile they belong to.
"""

import io
import math
from collections.abc import Iterator
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from feedloom.functions.sql import exprs
from feedloom.llm.addresses import StagedValues
from feedloom.llm.components import find_connected_components, union_sets
from feedloom.llm.frames import (
    SEGMENT_SCHEMA,
    matrix_to_list_array,
    iter_run_bounds,
    split_into_segments,
    sum_segments,
)
from feedloom.operators.joins import join_lookup
from feedloom.tuning import estimate_num_partitions
from feedloom.workspace import eager_shuffle_cleanup, stage, stage_with_metrics, unstage

# PCA uses at most this many leading dimensions, to bound the covariance matrix size. Cosine similarity uses them all.
_MAX_AXIS_LENGTH = 2048
_FAN_OUT = 32
_LEAF_VECTORS = 256
# A task holds two stripes in memory at a time.
_STRIPE_BYTES = 32 << 20
_TASKS_PER_STRIPE = 3
# Prevents rounding error in the projections from pruning a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.98,
    grid_axes: int = 12,
    block_vectors: int = 4096,
) -> DataFrame:
    """Match rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``min_cosine``.

    Returns each row's ``vec_id``, ``n_links`` (its match count), ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether that id is its own). The result is exact in double precision; ``grid_axes`` and
    ``block_vectors`` affect performance only. Identical vectors are deduplicated before the join and weighted by count.

    A row has no matches if its id or label is null, or its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different lengths never match. Duplicate rows count as extra copies, and the matches of
    different vectors with the same id are combined. Other columns are ignored. Empty input produces empty output.
    """
    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_TOLERANCE
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "label",
        "CAST(embedding AS ARRAY<DOUBLE>) AS embedding",
    ).selectExpr(
        "vec_id",
        "embedding",
        "xxhash64(size(embedding), label) AS kind",
        f"IF({_IS_VALID_VECTOR}, struct(xxhash64(1, label, embedding), xxhash64(2, label, embedding)), NULL) AS digest",
    )
    dedup_aggs = exprs(
        "min(vec_id) AS vec_id",
        "count(*) AS copies",
        "min(kind) AS kind",
        "first(embedding) AS embedding",
    )
    with eager_shuffle_cleanup(embeddings.sparkSession):
        distinct_vectors, (num_vectors, max_dimensions) = stage_with_metrics(
            vectors.where("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs),
            "distinct_vectors",
            "count(*)",
            "max(size(embedding))",
        )
        # Each task emits a full moment matrix, so give it enough vectors to amortise that cost.
        num_partitions = estimate_num_partitions(embeddings.sparkSession, num_vectors)
        points = distinct_vectors.drop("digest").coalesce(num_partitions)
        axes = _principal_axes(
            points, min(max_dimensions or 1, _MAX_AXIS_LENGTH), grid_axes
        )
        staged_blocks, (num_block_partitions, blocks_per_partition, block_bytes) = (
            stage_with_metrics(
                _build_blocks(
                    _sort_by_grid_cell(points, num_partitions, axes, epsilon),
                    axes,
                    block_vectors,
                ),
                "vector_blocks",
                "coalesce(max(part), 0) + 1",
                "coalesce(max(place), 0) + 1",
                "coalesce(max(length(vectors)), 1)",
                large_rows=True,
            )
        )
        block_store = StagedValues.of(staged_blocks, "vectors")
        blocks = staged_blocks.selectExpr(
            "*",
            f"part * {blocks_per_partition}L + place AS node",
            f"{block_store.handle} AS handle",
        )
        pairs = find_candidate_block_pairs(
            blocks, num_block_partitions * blocks_per_partition, axes.shape[1], epsilon
        )
        blocks_per_stripe = max(
            1,
            min(
                _STRIPE_BYTES // block_bytes,
                num_block_partitions * blocks_per_partition // num_partitions,
            ),
        )
        tiles = _group_into_tiles(
            blocks,
            pairs,
            num_block_partitions * blocks_per_partition,
            blocks_per_stripe,
        )
        matches = stage(
            _join_tiles(tiles, block_store, min_cosine, epsilon), "vector_links"
        )
        unstage(staged_blocks)
        components = find_connected_components(
            matches.selectExpr("vec_id AS a", "root_id AS b")
        )

    match_counts = matches.groupBy("vec_id").agg(*exprs("sum(n_links) AS n_links"))
    results_by_digest = (
        distinct_vectors.join(match_counts, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_links, 0) AS links",
            "coalesce(component_id, vec_id) AS lowest",
        )
    )
    return join_lookup(
        vectors.select("vec_id", "digest"), results_by_digest, ["digest"]
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(lowest, vec_id) AS component_id",
        "coalesce(lowest = vec_id, true) AS kept",
    )


def _iter_normalised_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each run of rows with the same vector dimension, together with its L2-normalised vectors."""
    for batch in batches:
        for start, end in iter_run_bounds(
            pc.list_value_length(batch["embedding"]).to_numpy()
        ):
            rows = batch.slice(start, end - start)
            matrix = rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
            # Rescale first, since squaring very large or small elements would overflow or underflow.
            matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
            yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]


def _principal_axes(points: DataFrame, dimensions: int, axis_count: int) -> np.ndarray:
    """Return the leading principal axes of the normalised vectors as columns."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dimensions + 1, dimensions + 1))
        for _, unit_vectors in _iter_normalised_batches(batches):
            augmented = np.column_stack(
                [np.ones(len(unit_vectors)), unit_vectors[:, :dimensions]]
            )
            moments[: augmented.shape[1], : augmented.shape[1]] += (
                augmented.T @ augmented
            )
        yield split_into_segments(moments.ravel())

    partial_sums = points.select("embedding").mapInArrow(sum_moments, SEGMENT_SCHEMA)
    totals = sum_segments(partial_sums, (dimensions + 1) ** 2).reshape(
        dimensions + 1, dimensions + 1
    )
    scatter = totals[1:, 1:] - np.outer(totals[0, 1:], totals[0, 1:]) / max(
        totals[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :axis_count].copy()


def _sort_by_grid_cell(
    points: DataFrame, num_partitions: int, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Sort by ``kind`` and grid cell. The id is the last sort key, so dense cells can be split across partitions."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, unit_vectors in _iter_normalised_batches(batches):
            yield rows.append_column(
                "cells",
                matrix_to_list_array(
                    (_project(unit_vectors, axes) // epsilon).astype(np.int32)
                ),
            )

    with_cells = points.mapInArrow(
        add_cells, f"{points.schema.toDDL()}, cells ARRAY<INT>"
    )
    sort_keys = ("kind", "cells", "vec_id")
    return with_cells.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)


def _build_blocks(
    sorted_points: DataFrame, axes: np.ndarray, block_vectors: int
) -> DataFrame:
    """Return one row per block, with its bounding box, partition id (``part``) and index within it (``place``)."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_indices = count()
        for rows, unit_vectors in _iter_normalised_batches(batches):
            scalar_columns = ("vec_id", "copies", "kind")
            vector_fields = [
                ("point", "f8", (axes.shape[1],)),
                ("unit", "f8", (unit_vectors.shape[1],)),
            ]
            records = np.empty(
                len(rows), [(name, "i8") for name in scalar_columns] + vector_fields
            )
            for name in scalar_columns:
                records[name] = rows[name].to_numpy()
            records["point"], records["unit"] = (
                _project(unit_vectors, axes),
                unit_vectors,
            )
            for block in np.array_split(
                records, math.ceil(len(records) / block_vectors)
            ):
                np.save(buffer := io.BytesIO(), block)
                block_row = {
                    "place": next(block_indices),
                    "dimensions": unit_vectors.shape[1],
                    "first_kind": block["kind"][0],
                    "last_kind": block["kind"][-1],
                    "low": block["point"].min(axis=0),
                    "high": block["point"].max(axis=0),
                    "vectors": buffer.getvalue(),
                }
                yield pa.RecordBatch.from_pylist([block_row])

    schema = """place BIGINT, dimensions BIGINT, first_kind BIGINT, last_kind BIGINT,
        low ARRAY<DOUBLE>, high ARRAY<DOUBLE>, vectors BINARY"""
    return sorted_points.mapInArrow(split_into_blocks, schema).selectExpr(
        "*", "spark_partition_id() AS part"
    )


def find_candidate_block_pairs(
    blocks: DataFrame, block_limit: int, axis_count: int, epsilon: float
) -> DataFrame:
    """Find block pairs ``a`` <= ``b`` that may contain a match, using a top-down self-join of a bounding-box tree.

    Blocks must be numbered in sort order by ``node``, in the range [0, ``block_limit``).
    """
    bbox_exprs = [
        f"array({', '.join(f'{agg_func}({corner}[{axis}])' for axis in range(axis_count))}) AS {corner}"
        for agg_func, corner in (("min", "low"), ("max", "high"))
    ]
    parent_aggs = exprs(
        "collect_list(struct(node, first_kind, last_kind, low, high)) AS parts",
        "min(first_kind) AS first_kind",
        "max(last_kind) AS last_kind",
        *bbox_exprs,
    )
    levels, intervals = [], blocks
    while _FAN_OUT ** len(levels) < block_limit:
        intervals = intervals.groupBy(*exprs(f"node DIV {_FAN_OUT} AS parent")).agg(
            *parent_aggs
        )
        intervals = intervals.withColumnRenamed("parent", "node")
        levels.append(intervals.select("node", "parts"))

    squared_gaps = (
        f"pow(greatest(x.low[{i}] - y.high[{i}], y.low[{i}] - x.high[{i}], 0), 2)"
        for i in range(axis_count)
    )
    is_candidate = f"x.node <= y.node AND y.first_kind <= x.last_kind AND {' + '.join(squared_gaps)} <= {epsilon**2}D"
    pairs = intervals.selectExpr("node AS a", "node AS b")
    for level in reversed(levels):
        with_children = pairs.join(level.toDF("a", "a_parts"), "a").join(
            level.toDF("b", "b_parts"), "b"
        )
        pairs = with_children.selectExpr("explode(a_parts) AS x", "b_parts").selectExpr(
            "x.node AS a", f"explode(filter(b_parts, y -> {is_candidate}).node) AS b"
        )
    return pairs


def _group_into_tiles(
    blocks: DataFrame, pairs: DataFrame, block_limit: int, blocks_per_stripe: int
) -> GroupedData:
    """Group blocks by tile, each with its ``handle`` and ``partners`` (the same or later blocks to compare it with)."""
    endpoints = pairs.selectExpr(
        f"a DIV {blocks_per_stripe} AS a_stripe",
        f"b DIV {blocks_per_stripe} AS b_stripe",
        "stack(2, a, b, b, NULL) AS (node, partner)",
    )
    tile_blocks = endpoints.groupBy("a_stripe", "b_stripe", "node").agg(
        *exprs("collect_list(partner) AS partners")
    )
    with_handles = tile_blocks.join(
        blocks.select("node", "dimensions", "handle"), "node"
    )
    # These rows are small but expensive to process, so Spark must not derive the partition count from their size.
    num_partitions = _TASKS_PER_STRIPE * math.ceil(block_limit / blocks_per_stripe)
    tile_key = ("a_stripe", "b_stripe", "dimensions")
    return with_handles.repartition(num_partitions, *tile_key).groupBy(*tile_key)


def _join_tiles(
    tiles: GroupedData, block_store: StagedValues, min_cosine: float, epsilon: float
) -> DataFrame:
    """Return one row per matched vector in each tile, with its match count and tile-local component root."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_pylist()
        records, intervals = _unpack_blocks(block_store.fetch(tile["handle"]))
        interval_by_node = dict(zip(nodes, intervals, strict=True))
        match_counts = np.zeros(len(records), np.int64)
        roots = np.arange(len(records))
        for interval, candidate_nodes in zip(
            intervals, tile["partners"].to_pylist(), strict=True
        ):
            for node in sorted(candidate_nodes):
                for a, b in _candidate_leaf_pairs(
                    records, interval, interval_by_node[node], epsilon
                ):
                    _link_similar_vectors(
                        records, a, b, min_cosine, match_counts, roots
                    )
        columns = {
            "vec_id": records["vec_id"],
            "n_links": match_counts,
            "root_id": records["vec_id"][roots],
        }
        return pa.table(
            {name: values[match_counts > 0] for name, values in columns.items()}
        )

    return tiles.applyInArrow(
        join_tile, "vec_id BIGINT, n_links BIGINT, root_id BIGINT"
    )


def _unpack_blocks(serialised_blocks: list[bytes]) -> tuple[np.ndarray, list[slice]]:
    """Deserialise blocks into a single record array and return it with each block's slice."""
    blocks = [np.load(io.BytesIO(block)) for block in serialised_blocks]
    offsets = accumulate(map(len, blocks), initial=0)
    return np.concatenate(blocks), [
        slice(start, end) for start, end in pairwise(offsets)
    ]


def _candidate_leaf_pairs(
    records: np.ndarray, a: slice, b: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield leaf interval pairs from ``a`` and ``b`` that may contain a match. ``b`` must equal or follow ``a``."""
    left = records["point"][a]
    right = records["point"][b]
    gaps = np.maximum(
        left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)
    ).clip(min=0)
    if (
        records["kind"][a.stop - 1] < records["kind"][b.start]
        or np.linalg.norm(gaps) > epsilon
    ):
        return
    if max(len(left), len(right)) <= _LEAF_VECTORS:
        yield a, b
        return
    for a_half in _split_interval(a):
        for b_half in _split_interval(b):
            if a_half.start <= b_half.start:
                yield from _candidate_leaf_pairs(records, a_half, b_half, epsilon)


def _split_interval(interval: slice) -> list[slice]:
    midpoint = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= _LEAF_VECTORS
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, midpoint), slice(midpoint, interval.stop)]
    )


def _link_similar_vectors(
    records: np.ndarray,
    a: slice,
    b: slice,
    min_cosine: float,
    match_counts: np.ndarray,
    roots: np.ndarray,
) -> None:
    """Find matches between two intervals and update ``match_counts`` and ``roots`` in place."""
    is_match = records["unit"][a] @ records["unit"][b].T >= min_cosine
    if a == b:
        is_match = np.triu(is_match, 1)
    if is_match.any():
        is_match &= records["kind"][a, None] == records["kind"][b]
        match_counts[a] += is_match @ records["copies"][b]
        match_counts[b] += records["copies"][a] @ is_match
        rows, columns = np.nonzero(is_match & (roots[a, None] != roots[b]))
        union_sets(roots, rows + a.start, columns + b.start)
