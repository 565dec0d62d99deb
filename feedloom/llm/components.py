"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014).
"""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs
from feedloom.operators.joins import join_lookup
from feedloom.workspace import stage, stage_with_metrics, unstage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), return each non-root ``node`` with its component's minimum node as ``component_id``.

    Neither step collects adjacency lists: each is a min aggregation with a map-side combine, plus a join that
    Spark can split. Once neither step changes an edge, each component is a star rooted at its minimum node.
    """
    edges = stage(
        input_edges.where("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ),
        "edges",
    )
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        previous_edges = edges
        edges, (changed_count,) = stage_with_metrics(
            next(steps)(edges.select("high", "low")), "edges", "count_if(moved)"
        )
        unstage(previous_edges)
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    return edges.selectExpr("high AS node", "low AS component_id")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*exprs("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"])
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    ).distinct()


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a[n]`` and ``b[n]`` in place. ``roots`` maps each item to its set's minimum member.

    This union-find lets a task emit one edge per item instead of every edge it found.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
